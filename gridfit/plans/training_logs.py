"""Jobs over the per-iteration log of training runs (``fit_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridfit.operators import training_logs as TL
from gridfit.tables import read_table


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fit_log")


def summarize_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.summarize_training(read_log(spark, data_dir))


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.run_outcomes(read_log(spark, data_dir))


def loss_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.loss_rises(read_log(spark, data_dir))
