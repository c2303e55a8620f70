"""Explicit schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

CELLS = T.StructType([
    T.StructField("maze_id", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("cell_idx", T.LongType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("col_idx", T.LongType()),
    T.StructField("border", T.IntegerType()),
    T.StructField("role", T.IntegerType()),
])

CELL_COLUMNS = [f.name for f in CELLS.fields]

MAZE_FILES = T.StructType([
    T.StructField("maze_id", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

ROUTES = T.StructType([
    T.StructField("maze_id", T.StringType()),
    T.StructField("path_id", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("cell_idx", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
])

POINTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("grp", T.StringType()),
])

FIT_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("iteration", T.IntegerType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("grad_norm", T.DoubleType()),
    T.StructField("theta", T.ArrayType(T.DoubleType())),
    T.StructField("logged_at", T.TimestampType()),
])

PATIENT_MEASURES = ["age", "sex", "cp_type", "blood_pressure", "cholestrol", "blood_sugar",
                    "ecg", "max_heart_rate", "exercise_angia", "family_history", "target"]

PATIENTS = T.StructType(
    [T.StructField("patient_id", T.LongType())]
    + [T.StructField(name, T.IntegerType()) for name in PATIENT_MEASURES])
