import datetime as dt

from gridfit.operators import paths as P

from .fixtures import demo_cells


def test_demo_paths(spark):
    cases = {1: ([8, 9, 10, 11, 7, 6, 2], None), 2: ([8, 11, 7, 6, 2], None),
             3: ([8, 10, 2], None), 4: ([8, 8, 0, 2], None), 5: ([9, 10, 2], "BAD_START"),
             6: ([8], "BAD_END"), 7: ([8, 2], "NOT_ALIGNED"), 8: ([8, 99, 2], "UNKNOWN_CELL")}
    t = dt.datetime(2026, 1, 1)
    rows = [("demo", pid, s, c, t) for pid, (cells, _) in cases.items() for s, c in enumerate(cells)]
    # Path 1 also gets one waypoint delivered twice; it still counts once.
    rows.append(("demo", 1, 0, 8, t + dt.timedelta(hours=1)))
    routes = spark.createDataFrame(rows, "maze_id string, path_id long, step int, cell_idx long, "
                                         "submitted_at timestamp")
    got = {r.path_id: r for r in P.validate_paths(routes, demo_cells(spark)).collect()}
    for pid, (cells, err) in cases.items():
        assert got[pid].error == err, pid
        assert got[pid].n_waypoints == len(cells)


def test_wrong_case_maze_is_unknown(spark):
    routes = spark.createDataFrame([("DEMO", 1, 0, 8, None)], "maze_id string, path_id long, "
                                   "step int, cell_idx long, submitted_at timestamp")
    assert P.validate_paths(routes, demo_cells(spark)).collect()[0].error == "UNKNOWN_CELL"


def test_corridor_blocks_give_the_same_answer(spark, sf001):
    """Splitting paths into tiny step blocks changes nothing."""
    from gridfit.plans.mazes import maze_cells
    from gridfit.plans.routes import read_routes

    resolved = P.resolve_paths(read_routes(spark, sf001), maze_cells(spark, sf001))
    cols = ["path_id", "step", "cell_idx", "aligned"]
    whole = P.check_corridors(resolved).select(*cols)
    split = P.check_corridors(resolved, block_steps=2).select(*cols)
    assert whole.count() == split.count()
    assert whole.exceptAll(split).count() == 0 and split.exceptAll(whole).count() == 0
