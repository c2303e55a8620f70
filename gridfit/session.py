"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are written for. AQE turns small per-maze tables into broadcast joins at
#: run time (after measuring them) and splits skewed join partitions, such as the one maze that
#: can hold a large share of all cells.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "gridfit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory.

    Jobs that cut lineage or stage intermediate tables write below it, so that a lost
    executor never takes data with it. A cluster session must name one
    (``spark.checkpoint.dir``); only a local-mode session without one gets a fresh
    folder of its own, since there every task shares the machine's disk.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile
        path = tempfile.mkdtemp(prefix="gridfit-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return (sc.getCheckpointDir() or path).rstrip("/")


def stage(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` below the session's shared folder and read it back, so that no lineage builds up."""
    path = f"{work_dir(frame.sparkSession)}/{name}-{uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
