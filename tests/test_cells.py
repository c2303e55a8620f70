from pyspark.sql import functions as F

from gridfit.functions import cells as C
from gridfit.operators import cells as ops
from gridfit.operators import validate as V
from gridfit.plans.mazes import corpus_report

from .fixtures import demo_cells, demo_rows, cells_df


def test_demo_maze_report(spark):
    row = corpus_report(demo_cells(spark)).collect()[0]
    assert (row.width, row.height, row.n_cells) == (4, 3, 12)
    assert (row.corners, row.dead_ends, row.intersections) == (6, 1, 2)


def test_demo_endpoints(spark):
    e = ops.maze_endpoints(demo_cells(spark)).collect()[0]
    assert (e.entrance_pos, e.entrance_row, e.entrance_col) == (8, 2, 0)
    assert (e.exit_pos, e.exit_row, e.exit_col) == (2, 0, 2)


def test_all_masks_exhaustive(spark):
    df = spark.createDataFrame([(m,) for m in range(-1, 32)], "border int")
    got = {r.border: r.shape for r in df.select("border", C.shape("border").alias("shape")).collect()}
    for m in range(16):
        bits = bin(m).count("1")
        if m in (5, 6, 9, 10):
            assert got[m] == "corner"
        elif bits == 3:
            assert got[m] == "dead_end"
        elif bits < 2:
            assert got[m] == "intersection"
        else:
            assert got[m] == "none" and m in (3, 12, 15)
    assert got[-1] is None and got[16] is None


def test_all_bytes_round_trip(spark):
    df = spark.createDataFrame([(b,) for b in range(256)], "packed int")
    rows = ops.pack_cells(ops.unpack_cells(df).withColumnRenamed("packed", "orig")).collect()
    for r in rows:
        assert r.ok == (r.orig < 128)
        assert r.packed == r.orig
        assert 0 <= r.border <= 15


def test_wall_flags_bits(spark):
    df = spark.createDataFrame([(1, b) for b in [0, 1, 2, 4, 8, 15, -1, None]], "pos long, border int")
    out = {r.border: r for r in ops.wall_flags(df).collect()}
    assert out[15].has_top and out[15].has_right
    assert not out[0].has_top
    assert out[-1].has_left  # two's complement: every low bit is set
    assert out[None].has_top is None


def verdict(spark, rows):
    return {r.maze_id: r for r in V.validate_mazes(cells_df(spark, rows)).collect()}


def _edit(rows, pos, **changes):
    names = ["maze_id", "pos", "cell_idx", "row_idx", "col_idx", "border", "role"]
    out = []
    for r in rows:
        d = dict(zip(names, r))
        if d["pos"] == pos:
            d.update(changes)
        out.append(tuple(d[n] for n in names))
    return out


def test_invalid_grids(spark):
    base = demo_rows("x")
    cases = {
        "swap": ([(*r[:2], {0: 1, 1: 0}.get(r[2], r[2]), *r[3:]) for r in base], "BAD_INDEX"),
        "row": (_edit(base, 5, row_idx=0), "BAD_ROW"),
        "col": (_edit(base, 5, col_idx=2), "BAD_COLUMN"),
        "missing": ([r for r in base if r[1] != 11], "MISSING_CELL"),
        "two_e": (_edit(base, 0, role=3), "ENTRANCE_COUNT"),
        "no_x": (_edit(base, 2, role=0), "EXIT_COUNT"),
        "none": (_edit(_edit(base, 2, role=0), 8, role=0), "ENTRANCE_COUNT"),
        "border16": (_edit(base, 0, border=16), "BAD_VALUE"),
        "nullrole": (_edit(base, 3, role=None), "BAD_VALUE"),
    }
    rows = []
    for name, (rs, _) in cases.items():
        rows += [(name, *r[1:]) for r in rs]
    rows += [("surplus", *r[1:]) for r in base] + [("surplus", 12, 12, 0, 0, 0, 0)]
    got = verdict(spark, rows)
    for name, (_, err) in cases.items():
        assert got[name].error == err, name
        assert not got[name].valid
    assert got["row"].bad_pos == 5 and got["missing"].bad_pos == 11
    assert got["surplus"].valid and got["surplus"].surplus_cells == 1
    assert got["swap"].surplus_cells is None


def test_check_grid_general(spark):
    base = demo_rows("x")
    # Position 3 delivered twice, position 4 missing: the first failure is the gap.
    rows = [r for r in base if r[1] != 4] + [base[3]]
    g = V.check_grid(cells_df(spark, rows)).collect()[0]
    assert (g.error, g.bad_pos) == ("MISSING_CELL", 4)


def test_lookup_negative_positions(spark):
    cells = demo_cells(spark)
    keys = spark.createDataFrame([("demo", -1), ("demo", 2), ("demo", 99), ("nope", 0)],
                                 "maze_id string, k long")
    got = {(r.maze_id, r.k): r for r in ops.lookup_cells(cells, keys).collect()}
    assert got[("demo", -1)].pos == 11 and got[("demo", -1)].border == 10
    assert got[("demo", 2)].role == 4
    assert got[("demo", 99)].border is None and got[("nope", 0)].row_idx is None


def test_results_do_not_depend_on_partitioning(spark):
    cells = demo_cells(spark)
    many = cells.repartition(7, F.rand(3))
    a = sorted(V.validate_mazes(cells).collect())
    b = sorted(V.validate_mazes(many).collect())
    assert a == b


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_maze_joins_are_keyed_by_position_block(spark):
    """Joining per-maze facts back onto cells uses (maze_id, block), never maze_id alone."""
    assert "_block" in _plan(V.valid_cells(demo_cells(spark)))
    assert "_block" in _plan(V.check_grid(demo_cells(spark)))


def test_grid_check_by_implied_width_matches_general_check(spark, sf001):
    """For mazes with indices 0..n-1 the fast grid check equals the general one."""
    cells = spark.read.parquet(f"{sf001}/maze_cells.parquet")
    fast = V.maze_verdicts(cells).where(F.col("error").isin("MISSING_CELL", "BAD_ROW", "BAD_COLUMN"))
    general = V.check_grid(cells).select("maze_id", F.col("error").alias("g"),
                                         F.col("bad_pos").alias("gp"))
    joined = fast.join(general, "maze_id")
    assert joined.count() == fast.count() > 0
    assert joined.where((F.col("error") != F.col("g")) | (F.col("bad_pos") != F.col("gp"))).count() == 0


def test_far_positions_keep_their_facts(spark):
    from gridfit.operators.cells import locate_cells, lookup_cells

    far = 10 ** 18
    cells = spark.createDataFrame(
        [("m", pos, pos, 0, pos % 2, 0, 0) for pos in (0, 1, far)],
        "maze_id string, pos long, cell_idx long, row_idx long, col_idx long, border int, role int")
    found = {row.pos: (row.expected_row, row.expected_col) for row in locate_cells(cells).collect()}
    assert found == {0: (0, 0), 1: (0, 1), far: (far // 2, 0)}
    keys = spark.createDataFrame([("m", 1), ("m", -3), ("m", -2_000_000)], "maze_id string, k long")
    assert {(row.k, row.pos, row.col_idx) for row in lookup_cells(cells, keys).collect()} == {
        (1, 1, 1), (-3, 0, 0), (-2_000_000, 3 - 2_000_000, None)}


def test_day_is_utc_in_any_time_zone(spark):
    from gridfit.tables import utc_day

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.sql("SELECT timestamp_seconds(1767229200) AS t").select(utc_day("t").alias("day")).first()
        assert str(row.day) == "2026-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
