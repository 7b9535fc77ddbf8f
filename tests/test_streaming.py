"""Form stream: results equal the batch answer, also across a stop and restart."""

import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.operators import forms as FO
from cohortlens.plans import forms as FP
from cohortlens.streaming import forms as S
from oracle import assert_same


def _landing(spark, base, parts=6):
    """Write the form table as arrival-ordered files of a landing folder."""
    root = tempfile.mkdtemp(prefix="landing-")
    forms = spark.read.parquet(os.path.join(base, "intake_forms.parquet"))
    ranked = forms.withColumn("_chunk", F.ntile(parts).over(
        Window.orderBy("received_at", "form_id", "revision")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(root, f"chunk{i}")
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(p)
        paths.append(p)
    return root, paths


def _copy_into(spark, src, dest_dir, name):
    """Drop the chunk's data file into the landing folder under a new name."""
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    shutil.copyfile(os.path.join(src, part), os.path.join(dest_dir, f"{name}.parquet"))


def test_latest_revisions_stream_with_restart(spark, sf0001):
    root, chunks = _landing(spark, sf0001)
    landing = tempfile.mkdtemp(prefix="incoming-")
    work = tempfile.mkdtemp(prefix="stream-")
    for i, c in enumerate(chunks[:3]):
        _copy_into(spark, c, landing, f"part{i}")
    S.latest_revisions_job(spark, landing, f"{work}/log", f"{work}/ck", files_per_trigger=1)
    for i, c in enumerate(chunks[3:], start=3):
        _copy_into(spark, c, landing, f"part{i}")
    S.latest_revisions_job(spark, landing, f"{work}/log", f"{work}/ck", files_per_trigger=1)
    got = S.current_from_log(S.read_log(spark, f"{work}/log"))
    want = FO.latest_revisions(spark.read.parquet(os.path.join(sf0001, "intake_forms.parquet")))
    cols = want.columns
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_job_resumes_in_its_target_folder(spark, sf0001):
    _, chunks = _landing(spark, sf0001, parts=2)
    base, target = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="target-")
    table = os.path.join(base, "intake_forms.parquet")
    os.mkdir(table)
    for i, chunk in enumerate(chunks):
        _copy_into(spark, chunk, table, f"part{i}")
        got = S.stream_latest_form_revisions(spark, base, target)
        assert len([d for d in os.listdir(f"{target}/log") if d.startswith("batch_id=")]) == i + 1
        assert_same(got, base, FP.LATEST_FORM_REVISIONS_SQL.replace("FROM intake_forms", f"FROM read_parquet('{table}/*.parquet')"))
    assert S.read_log(spark, f"{target}/log").count() < spark.read.parquet(table).count()


def test_form_volume_matches_sql(spark, sf0001):
    assert_same(S.form_volume_by_day(spark, sf0001), sf0001, FP.FORM_VOLUME_BY_DAY_SQL)
