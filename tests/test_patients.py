import os

import pytest

from gridfit.plans import patients
from gridfit.sources.patients import CSV_COLUMNS, check_patients, csv_to_table, read_patient_csv

from .conftest import data_root


def test_csv_reader_keeps_spelling_and_types(spark, tmp_dir):
    # Invented values, none of them a person's: they only count upwards.
    lines = [",".join(CSV_COLUMNS), "11,12,13,14,15,16,17,18,19,20,1", "21,22,23,24,25,26,27,28,29,30,0"]
    path = f"{tmp_dir}/patients.csv"
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_patient_csv(spark, path)
    assert df.columns == CSV_COLUMNS
    assert dict(df.dtypes)["Cholestrol"] == "int"
    rows = df.collect()
    assert [r.Age for r in rows] == [11, 21] and sum(r.Target for r in rows) == 1


def test_csv_reader_fails_fast_on_bad_rows(spark, tmp_dir):
    path = f"{tmp_dir}/bad.csv"
    with open(path, "w") as fh:
        fh.write(",".join(CSV_COLUMNS) + "\n11,12,13,14,abc,16,17,18,19,20,1\n")
    with pytest.raises(Exception):
        read_patient_csv(spark, path).collect()


HEADER = ",".join(CSV_COLUMNS)


@pytest.mark.parametrize("lines", [[HEADER, "1,2,3,4,5,6,7,8,9,10"], [HEADER, "1,2,3,4,5,6,7,8,9,10,11,12"],
                                   [HEADER, "1,2,3,4,5,6,7,8,9,10,1.5"], [HEADER, "1,2,3,4,5,6,7,8,9,10,99999999999"],
                                   [HEADER, HEADER], ["1,2,3,4,5,6,7,8,9,10,11"], [HEADER.replace("Sex", "Size")]])
def test_malformed_files_fail_even_a_count(spark, tmp_dir, lines):
    # Made-up files, each broken in one way, beside a sound one.
    for name, content in (("a", [HEADER, "1,2,3,4,5,6,7,8,9,10,11", ",,,,,,,,,,"]), ("b", lines)):
        with open(f"{tmp_dir}/{name}.csv", "w") as file:
            file.write("\n".join(content) + "\n")
    assert read_patient_csv(spark, f"{tmp_dir}/a.csv").count() == 2
    with pytest.raises(Exception):
        read_patient_csv(spark, tmp_dir).count()


def test_first_failing_column_is_the_reason(spark):
    cols = ["patient_id", "age", "sex", "cp_type", "blood_pressure", "cholestrol", "blood_sugar",
            "ecg", "max_heart_rate", "exercise_angia", "family_history", "target"]
    # Made-up records: clean, impossible age, zero blood pressure, null target, repeated row.
    rows = [(1, 50, 1, 0, 120, 200, 0, 1, 150, 0, 1, 1), (2, 999, 1, 0, 0, 200, 0, 1, 150, 0, 1, 1),
            (3, 50, 1, 0, 0, 200, 0, 1, 150, 0, 1, 1), (4, 50, 1, 0, 120, 200, 0, 1, 150, 0, 1, None),
            (1, 50, 1, 0, 120, 200, 0, 1, 150, 0, 1, 1)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'patient_id' else 'int'}"
                                               for c in cols))
    got = {r.patient_id: r.reason for r in check_patients(df).collect()}
    assert got == {1: None, 2: "age", 3: "blood_pressure", 4: "target"}
    renamed = csv_to_table(spark.createDataFrame([tuple(range(11))], ", ".join(f"`{c}` int" for c in CSV_COLUMNS)))
    assert renamed.columns == cols[1:]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_risk_factors_equal_all_pairs(spark, name):
    path = os.path.join(data_root(), name)
    clean = check_patients(patients.read_patients(spark, path)).where("reason is null").toPandas()
    ill, well = clean[clean.target == 1], clean[clean.target == 0]
    found = {r.factor: r for r in patients.patient_risk_factors(spark, path).collect()}
    assert list(found) and set(found) == set(patients.FEATURES)
    for factor, row in found.items():
        a, b = ill[factor].to_numpy()[:, None], well[factor].to_numpy()
        assert (row.positives, row.negatives) == (len(ill), len(well))
        assert row.auc == pytest.approx(((a > b) + (a == b) / 2).mean(), abs=1e-12)
    none = patients.risk_factors(check_patients(patients.read_patients(spark, path).where("target = 1"))).collect()
    assert all(r.auc is None and r.negatives == 0 for r in none) and len(none) == 10
