"""Reading the input tables of a data folder, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def utc_day(column: str) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone is."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(column) / F.lit(86_400_000_000)).cast("int"))
