"""Export round trips and ingest with a quarantine."""

import os
import tempfile

from cohortlens import presets as P
from cohortlens.sources import io


def _learners(spark):
    # Made-up learner rows, including awkward Status text and a NaN grade.
    base = [None] * len(P.LEARNER_COLUMNS)
    names = [n for n, _ in P.LEARNER_COLUMNS]
    rows = []
    statuses = ["Dropout", ' Grad;uate', 'En"rolled', "line\nbreak", None, "graduate\t", ""]
    for i, s in enumerate(statuses):
        r = list(base)
        r[names.index("learner_id")] = i
        r[names.index("Age_at_enrollment")] = [20, 99, 30, None, 18, 16, 40][i]
        r[names.index("Curricular_units_1st_sem_grade")] = [12.5, 10.0, float("nan"), 21.0, 3.0, 0.0, 5.0][i]
        r[names.index("Status")] = s
        rows.append(tuple(r))
    rows.append(rows[0])
    return spark.createDataFrame(rows, P.learner_schema())


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple("nan" if isinstance(v, float) and v != v else v for v in r))
    return sorted(out, key=str)


def test_round_trip_both_formats(spark):
    df = _learners(spark)
    for fmt in ("parquet", "delimited"):
        path = os.path.join(tempfile.mkdtemp(prefix="export-"), "t")
        io.export_table(df, path, fmt)
        back = io.read_back(spark, path, df.schema, fmt)
        assert back.schema == df.schema
        assert _norm(back.collect()) == _norm(df.collect())


def test_ingest_splits_rows(spark):
    df = _learners(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "t")
    io.export_table(df, path, "delimited")
    out = tempfile.mkdtemp(prefix="ingest-")
    accepted = io.ingest_delimited(spark, path, os.path.join(out, "x"))
    quarantine = spark.read.parquet(os.path.join(out, "x", "quarantine"))
    assert accepted.count() + quarantine.count() == df.count()
    assert sorted(r["Status"] for r in accepted.collect()) == ["Dropout", "Dropout", "Graduate"]
    reasons = {r["learner_id"]: r["reasons"] for r in quarantine.collect()}
    assert reasons[1] == ["status", "age"] and reasons[3] == ["status", "sem1_grade"]
