"""Intake forms as a stream: submission log, current revisions and live scores.

Forms arrive as files in a landing folder.  Each micro-batch is reduced
(copies collapsed, the highest revision per form kept) and written to a new
``batch_id=N/attempt=...`` folder of an append-only log; nothing is ever
deleted.  The checkpoint records which files each batch consumed, so a stop
and restart at any point loses no form, and a batch replayed after a failure
only adds an identical copy, which every reader collapses: readers merge the
log on read, and the row with the highest revision per form wins, whatever
order the batches arrived in.
``compact`` folds a log into one snapshot when it grows long.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forms as FO, models as M
from ..plans import scoring
from ..session import new_folder


def form_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                name: str = "intake_forms") -> DataFrame:
    """Stream the Parquet files of a landing folder, or of the table
    ``<path>/<name>.parquet``, be it one file or a folder of part files."""
    table = f"{path.rstrip('/')}/{name}.parquet"
    at = spark._jvm.org.apache.hadoop.fs.Path(table)
    store = at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if store.exists(at) and store.getFileStatus(at).isDirectory():
        path = table
        reader = spark.readStream.schema(spark.read.parquet(table).schema)
    elif store.exists(at):
        schema = spark.read.parquet(table).schema
        reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    else:
        schema = spark.read.parquet(path).schema
        reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run_to_log(stream: DataFrame, reduce, log_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Write ``reduce(batch)`` of every micro-batch to ``log_dir/batch_id=N``.

    Returns the started query; with ``available_now`` it processes what is
    there and stops."""
    def write(batch: DataFrame, batch_id: int):
        attempt = uuid.uuid4().hex[:12]
        reduce(batch).write.mode("errorifexists").parquet(f"{log_dir}/batch_id={batch_id}/attempt={attempt}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.parquet(log_dir).drop("batch_id", "attempt")


def current_from_log(log: DataFrame) -> DataFrame:
    """Highest revision per form over all logged batches."""
    return FO.latest_revisions(log)


def compact(spark: SparkSession, log_dir: str, out_dir: str) -> str:
    """Fold a log into one snapshot holding only the current revision per form."""
    snapshot = f"{out_dir}/batch_id=0/attempt=snapshot"
    current_from_log(read_log(spark, log_dir)).write.mode("errorifexists").parquet(snapshot)
    return out_dir


def submissions_log_job(spark: SparkSession, source: str, log_dir: str, checkpoint_dir: str,
                        files_per_trigger: int | None = None) -> None:
    """Log the distinct submissions ``(form_id, revision, submitted_at, channel)``."""
    def reduce(batch: DataFrame) -> DataFrame:
        return FO.submissions(batch).select("form_id", "revision", "submitted_at", "channel")

    stream = form_stream(spark, source, files_per_trigger)
    run_to_log(stream, reduce, log_dir, checkpoint_dir).awaitTermination()


def form_volume_by_day(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Daily submissions and new forms per channel, counted from the form stream;
    late arrivals land in the day they were submitted.  With the same ``target``
    folder, a later call goes on where the last one stopped."""
    root = target or new_folder(spark, "form-volume")
    submissions_log_job(spark, base, f"{root}/log", f"{root}/checkpoint")
    subs = FO.submissions(read_log(spark, f"{root}/log"))
    return FO.daily_volume(subs)


def latest_revisions_job(spark: SparkSession, source: str, log_dir: str, checkpoint_dir: str,
                         files_per_trigger: int | None = None) -> None:
    """Log each batch's current revision per form (the upsert input)."""
    stream = form_stream(spark, source, files_per_trigger)
    run_to_log(stream, FO.latest_revisions, log_dir, checkpoint_dir).awaitTermination()


def stream_latest_form_revisions(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The current revision of every form, maintained from the form stream.

    With the same ``target`` folder, a later call reads only forms that arrived since."""
    root = target or new_folder(spark, "form-revisions")
    latest_revisions_job(spark, base, f"{root}/log", f"{root}/checkpoint")
    return current_from_log(read_log(spark, f"{root}/log"))


def scores_job(spark: SparkSession, source: str, package: str, log_dir: str, checkpoint_dir: str,
               files_per_trigger: int | None = None) -> None:
    """Validate and score each batch's current revision per form.

    Every logged row carries its validity; invalid forms keep their
    violations and no score."""
    model = M.load_package(spark, package)

    def reduce(batch: DataFrame) -> DataFrame:
        cur = FO.current_checked(batch)
        bound = FO.bind_features(cur.where("valid"), keep=["learner_id"])
        scored = scoring.score(model, bound, keep=["form_id", "revision", "learner_id"]).drop("action_plan")
        invalid = cur.where(~F.col("valid")).select("form_id", "revision", "learner_id", "violations")
        return scored.withColumn("violations", F.lit(None).cast("array<string>")).unionByName(
            invalid, allowMissingColumns=True)

    stream = form_stream(spark, source, files_per_trigger)
    run_to_log(stream, reduce, log_dir, checkpoint_dir).awaitTermination()


def current_scores(log: DataFrame):
    """``(scores, quarantine)`` from a score log: the highest revision per form."""
    cur = FO.latest_revisions(log)
    scores = cur.where(F.col("violations").isNull()).drop("violations")
    quarantine = cur.where(F.col("violations").isNotNull()).select("form_id", "revision", "learner_id", "violations")
    return scores, quarantine


def stream_score_intake_forms(spark: SparkSession, base: str, package: str | None = None,
                              target: str | None = None) -> DataFrame:
    """Scores of every valid current form, kept up to date from the form stream.

    With the same ``target`` folder, a later call scores only forms that arrived
    since; give it the same ``package`` too.  Each call writes the current
    invalid forms to a folder of their own below ``quarantine``."""
    path = package or scoring.build_package(spark, base)
    root = target or new_folder(spark, "form-scores")
    scores_job(spark, base, path, f"{root}/log", f"{root}/checkpoint")
    scores, quarantine = current_scores(read_log(spark, f"{root}/log"))
    quarantine.write.mode("errorifexists").parquet(f"{root}/quarantine/run={uuid.uuid4().hex[:12]}")
    return scores.select("form_id", "revision", "learner_id", "predicted", *M.PROB_NAMES, "risk_tier", "risk_band")
