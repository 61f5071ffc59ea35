"""Jobs over recorded answers of the metrics server: validation, retries, decoding, stores, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrapelake.functions import json as J
from scrapelake.operators import align
from scrapelake.operators.hour_table import HourTable
from scrapelake.operators.joins import checked_broadcast
from scrapelake.plans.history import export_wide
from scrapelake.sources import responses as R
from scrapelake.sources.tables import read_responses
from scrapelake.sources.topic import as_messages, topic_sink
from scrapelake.workspace import materialize, new_folder

EXPORT_JOB = "orders-jvm"
REQUEST_KEY = ("batch_id", "kind", "query", "range_start", "range_end")
LATEST = ("requested_at", "response_id")


def response_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded answer classified as usable or not, with the reason and its series count."""
    return R.with_status(read_responses(spark, tables_dir)).select("response_id", "status", "series")


def response_latest_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request (retries included): the attempts and the one answer that counts."""
    rated = R.with_status(read_responses(spark, tables_dir))
    counted = F.when(F.col("status").isin(R.OK, R.EMPTY), F.struct(*LATEST))
    per_request = rated.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"), F.max(counted).alias("_pick")
    )
    return per_request.select(*REQUEST_KEY, "attempts", F.col("_pick.response_id").alias("response_id"))


def decode_range_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range answers unpacked into one row per series sample."""
    answers = R.usable(read_responses(spark, tables_dir), "range")
    return R.decode_range(answers)


def decode_instant_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instant answers unpacked into one row per series with its current value."""
    answers = R.usable(read_responses(spark, tables_dir), "instant")
    return R.decode_instant(answers).select(
        "response_id", "series_pos", "batch_id", "query", "metric", "labels", "ts", "value"
    )


def _range_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    answers = R.usable(read_responses(spark, tables_dir), "range")
    rows = R.decode_range(answers, keep=["response_id", "requested_at"])
    return rows.withColumn("series", R.series_name(F.col("metric"), F.col("labels")))


ANSWERED_SAMPLES = "series string, ts timestamp, best struct<requested_at:timestamp,response_id:bigint,metric:string,value:string>, response_ids array<bigint>"


def _latest_answers(rows: DataFrame) -> DataFrame:
    """One row per (series, ts): the latest answer's value, and the set of answers that hold the sample."""
    ids = F.array_distinct(F.flatten(F.collect_list("response_ids")))
    return rows.groupBy("series", "ts").agg(F.max("best").alias("best"), ids.alias("response_ids"))


def merge_answers(spark: SparkSession, answers: DataFrame, store: str) -> DataFrame:
    """Merge the samples of range answers into a store keyed by (series, ts), and return the store.

    The value of the latest answer (requested_at, then response_id) wins.
    Merging the same answers again changes nothing, and a merge that is stopped
    leaves the store as it was.
    """
    rows = R.decode_range(R.usable(answers, "range"), keep=["response_id", "requested_at"])
    series = R.series_name(F.col("metric"), F.col("labels")).alias("series")
    best = F.struct(*LATEST, "metric", "value").alias("best")
    table = HourTable(spark, store, T.StructType.fromDDL(ANSWERED_SAMPLES), _latest_answers)
    table.merge(rows.select(series, "ts", best, F.array("response_id").alias("response_ids")))
    return table.read()


def response_samples_merge(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Samples of all range answers merged into a stored table without the slice overlap.

    ``store`` names the table's folder, which may hold earlier answers; by default a new one is used.
    """
    merged = merge_answers(spark, read_responses(spark, tables_dir), store or new_folder(spark, "response_store"))
    return merged.select(
        "series",
        "ts",
        F.col("best.metric").alias("metric"),
        F.col("best.value").alias("value"),
        F.size("response_ids").cast("bigint").alias("responses"),
    )


def history_export_from_responses(
    spark: SparkSession, tables_dir: str, job: str = EXPORT_JOB, out: str | None = None
) -> DataFrame:
    """The chain-aligned history built from recorded range answers, written as headerless CSV."""
    decoded = _range_samples(spark, tables_dir).select(
        "metric", "series", F.col("labels")["job"].alias("job"), "ts", "value", *LATEST, "series_pos"
    )
    # Parsed once: the first-series choice and the kept rows both read this copy.
    samples = materialize(spark, decoded, "response_range_samples")
    firsts = samples.groupBy("metric").agg(
        F.min_by(F.struct("series", "job"), F.struct("response_id", "series_pos")).alias("_first")
    )
    kept = firsts.where(F.col("_first.job") == F.lit(job)).select("metric", F.col("_first.series").alias("series"))
    rows = samples.join(checked_broadcast(kept, "response_kept_series"), ["metric", "series"], "left_semi")
    one = rows.groupBy("metric", "ts").agg(F.max_by("value", F.struct(*LATEST)).alias("value"))
    one = materialize(spark, one, "response_history")
    return export_wide(spark, one, align.CHAIN, header=False, out=out or new_folder(spark, "history_export_from_responses"))


def snapshot_publish_from_polls(
    spark: SparkSession, tables_dir: str, job: str = EXPORT_JOB, topic_path: str | None = None
) -> DataFrame:
    """One snapshot message per recorded poll, from its instant answers; published to the topic stand-in."""
    rated = R.with_status(read_responses(spark, tables_dir).where(F.col("kind") == "instant"))
    valid = rated.where(F.col("status").isin(R.OK, R.EMPTY))
    counted = valid.groupBy("batch_id", "query").agg(F.max_by("response_id", F.struct(*LATEST)).alias("response_id"))
    # Decode before joining so only the small element-0 rows are shuffled, never whole bodies.
    first = R.decode_instant(valid).where(F.col("series_pos") == 0)
    first = first.join(counted, ["batch_id", "query", "response_id"], "left_semi")
    accepted = first.where(F.col("labels")["job"] == F.lit(job))
    polls = accepted.groupBy("batch_id").agg(
        F.min_by("_time_text", "query").alias("_time_text"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("metric", "value")))).alias("values"),
    )
    ts = F.col("_time_text").try_cast(J.STREAM_TYPES["decimal(13,3)"])
    out = polls.select("batch_id", ts.alias("timestamp"), J.encode_snapshot(ts, F.col("values")).alias("payload"))
    out = materialize(spark, out, "poll_snapshots")
    topic_sink(as_messages(out, "metric-snapshots", "payload"), path=topic_path or new_folder(spark, "snapshot_topic"))
    return out
