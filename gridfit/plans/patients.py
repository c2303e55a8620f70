"""Jobs over heart-risk patient records: typed load with quarantine, profile, risk fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfit.functions.linalg import dot_literal
from gridfit.operators import triangular
from gridfit.schemas import PATIENT_MEASURES, PATIENTS
from gridfit.session import work_dir
from gridfit.sources.patients import check_patients
from gridfit.tables import table_path


def read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient table read with its declared integer schema."""
    return spark.read.schema(PATIENTS).parquet(table_path(data_dir, "patients"))


def load_patient_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per patient with ``reason`` (null if clean); writes clean and rejected rows."""
    out = (out_dir or f"{work_dir(spark)}/load_patient_records").rstrip("/")
    checked = check_patients(read_patients(spark, data_dir))
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    result = spark.read.parquet(f"{out}/checked")
    result.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/clean")
    result.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return result


def patient_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measured column: min, max, distinct values, sum and nulls, as delivered.

    The columns are unpivoted into (column_name, value) rows; distinct values are counted
    in two aggregation levels instead of a distinct aggregate per column.
    """
    rows = read_patients(spark, data_dir).dropDuplicates(["patient_id"])
    long = rows.unpivot("patient_id", PATIENT_MEASURES, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("k"))
    return per_value.groupBy("column_name").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count("value").alias("n_distinct"),
        F.sum(F.col("value").cast("bigint") * F.col("k")).alias("total"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("k"))), F.lit(0)).alias("n_null"))


FEATURES = [c for c in PATIENT_MEASURES if c != "target"]


def patient_target_fit(spark: SparkSession, data_dir: str, test_mod: int = 5,
                       threshold: float = 0.5) -> DataFrame:
    """Least-squares risk score of target on ten measures plus a constant, fitted on rows
    with patient_id mod 5 <> 0; mse and accuracy (score >= 0.5 predicts 1) per split."""
    clean = check_patients(read_patients(spark, data_dir)).where(F.col("reason").isNull())
    rows = clean.select(
        F.when(F.pmod("patient_id", F.lit(test_mod)) == 0, "test").otherwise("train").alias("split"),
        F.array(*[F.col(c).cast("double") for c in FEATURES], F.lit(1.0)).alias("features"),
        F.col("target").cast("double").alias("label"))
    fit = triangular.fit_least_squares(rows.where(F.col("split") == "train"), dim=len(FEATURES) + 1).collect()[0]
    if fit["theta"] is None:
        raise ValueError("singular design on the training split")
    score = dot_literal(fit["theta"])
    r = F.col("label") - score
    pred = F.when(score >= threshold, 1.0).otherwise(0.0)
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(r * r).alias("mse"),
        F.avg((pred == F.col("label")).cast("double")).alias("accuracy"))


def risk_factors(clean: DataFrame) -> DataFrame:
    """How well each measurement alone tells patients with target 1 from those with target 0.

    ``auc`` is the share of pairs of one patient of each kind in which the one with target 1 has
    the higher value, equal values counting half; null without such pairs. Patients are counted per
    value first, and clean values lie in small ranges, so the ordered part is short.
    """
    counts = (clean.unpivot("target", FEATURES, "factor", "value").groupBy("factor", "value")
              .agg(F.count_if(F.col("target") == 1).alias("ill"), F.count_if(F.col("target") == 0).alias("well")))
    by_value = Window.partitionBy("factor").orderBy("value")
    higher = F.col("ill").cast("double") * (F.sum("well").over(by_value) - F.col("well") / 2)
    sums = counts.withColumn("higher", higher).groupBy("factor").agg(
        F.sum("higher").alias("higher"), F.sum("ill").alias("positives"), F.sum("well").alias("negatives"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    names = clean.sparkSession.createDataFrame([(x,) for x in FEATURES], "factor string")
    return names.join(sums, "factor", "left").select(
        "factor", F.when(pairs > 0, F.col("higher") / F.nullif(pairs, F.lit(0.0))).alias("auc"),
        *[F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("positives", "negatives")])


def patient_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_factors(check_patients(read_patients(spark, data_dir)).where(F.col("reason").isNull()))
