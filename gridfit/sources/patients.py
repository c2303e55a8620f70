"""Patient records: the delivered CSV layout and the range checks of a clean record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridfit.schemas import PATIENT_MEASURES

#: Column names of the delivered CSV file, spelling kept, in file order.
CSV_COLUMNS = ["Age", "Sex", "CP_Type", "BloodPressure", "Cholestrol", "BloodSugar", "ECG",
               "MaxHeartRate", "ExerciseAngia", "FamilyHistory", "Target"]
CSV_SCHEMA = T.StructType([T.StructField(c, T.IntegerType()) for c in CSV_COLUMNS])

#: Allowed inclusive range of every measured column, in check order.
RANGES = {"age": (1, 120), "sex": (0, 1), "cp_type": (0, 3), "blood_pressure": (1, 300),
          "cholestrol": (1, 1000), "blood_sugar": (0, 1), "ecg": (0, 2),
          "max_heart_rate": (1, 300), "exercise_angia": (0, 1), "family_history": (0, 5),
          "target": (0, 1)}


def read_patient_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of all CSV files of a folder (or of one file), with the files' column names.

    Every file must begin with the expected header, and every line must have eleven fields,
    each an integer or empty (null). Anything else fails the load, whichever columns a query
    asks for. Blank lines are passed over, as usual in CSV.
    """
    texts = T.StructType([T.StructField(name, T.StringType()) for name in CSV_COLUMNS])
    lines = spark.read.schema(texts).option("columnPruning", "false").csv(
        path, header=True, mode="FAILFAST", enforceSchema=False)
    fields = F.array(*CSV_COLUMNS)
    sound = F.forall(fields, lambda x: x.isNull() | (x.rlike("^[+-]?[0-9]+$") & x.try_cast("int").isNotNull()))
    # As a filter, the check reads every field, even for a mere count.
    failed = F.raise_error(F.concat(F.lit("not an integer: "), F.array_join(fields, ",", ""))).cast("boolean")
    return lines.where(F.when(sound, True).otherwise(failed)).select(*[F.col(x).try_cast("int").alias(x) for x in CSV_COLUMNS])


def csv_to_table(df: DataFrame) -> DataFrame:
    """Rename the CSV columns to the table's snake-case names (same order)."""
    return df.select(*[F.col(c).alias(n) for c, n in zip(CSV_COLUMNS, PATIENT_MEASURES)])


def check_patients(rows: DataFrame) -> DataFrame:
    """One row per patient_id with ``reason``: the first column that is null or out of range."""
    rows = rows.dropDuplicates(["patient_id"])
    reason = None
    for name in PATIENT_MEASURES:
        lo, hi = RANGES[name]
        c = F.col(name)
        cond = c.isNull() | (c < lo) | (c > hi)
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return rows.withColumn("reason", reason)
