"""Selecting samples: de-duplication, time ranges, first series, job filter.

The canonical input is the long sample table
``(metric, labels, series_idx, ts, value, ingested_at)`` where a series is
``(metric, series_idx)`` and lower ``series_idx`` means the server returned it
first.  All operators here are lazy DataFrame transformations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrapelake.functions.time import epoch_seconds
from scrapelake.operators.joins import DEFAULT_MAX_ROWS, checked_broadcast

SERIES_KEY = ("metric", "series_idx")
SAMPLE_KEY = ("metric", "series_idx", "ts")

Instant = int | dt.datetime | Column
Span = int | dt.timedelta


def label(name: str, labels: str = "labels") -> Column:
    """One label's value; null when the labels map is null or lacks the key."""
    return F.try_element_at(F.col(labels), F.lit(name))


def instant(at: Instant) -> Column:
    """A timestamp literal from epoch microseconds, a datetime (naive = UTC) or a Column."""
    if isinstance(at, Column):
        return at
    if isinstance(at, dt.datetime):
        if at.tzinfo is None:
            at = at.replace(tzinfo=dt.timezone.utc)
        delta = at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        at = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(int(at)))


def micros(span: Span) -> int:
    """A duration in microseconds."""
    if isinstance(span, dt.timedelta):
        return (span.days * 86_400 + span.seconds) * 1_000_000 + span.microseconds
    return int(span)


def latest_sample_micros(samples: DataFrame) -> int:
    """Latest sample time in epoch microseconds, 0 without samples; reads only the ``ts`` column."""
    return samples.agg(F.max(F.unix_micros("ts"))).first()[0] or 0


def deal_by_key(samples: DataFrame) -> DataFrame:
    """Samples dealt out by key to all shuffle partitions of the session.

    The number is given, as adaptive execution would otherwise merge partitions
    into one large share per core, which each task then sorts in memory.
    """
    partitions = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return samples.repartition(partitions, *SAMPLE_KEY)


def dedup_samples(samples: DataFrame, copies: bool = False, labels_present: Column | None = None) -> DataFrame:
    """One row per (metric, series_idx, ts): the latest delivery, then the greatest value text.

    Exact repeats and re-deliveries collapse; a copy that carries labels wins
    a full tie.  Without ``copies`` this is ``row_number() = 1`` over the
    sample key: Spark keeps the top row per key within each input partition
    before the shuffle (a partial group limit), so even a sample repeated a
    huge number of times is reduced map-side and never reaches one task whole.
    With ``copies`` all rows of a key meet in one task, which counts them; nothing
    is sorted before the shuffle, where a task's input has no bound.
    Afterwards a series holds at most one row per scrape, which keeps later
    per-series windows (lead, lag) bounded.

    Callers that projected the labels map away (to shuffle less) pass
    ``labels_present`` for the tie-break; the other columns pass through.
    """
    if labels_present is None:
        labels_present = F.col("labels").isNotNull()
    order = [F.col("ingested_at").desc(), F.col("value").desc(), labels_present.desc()]
    repeats = Window.partitionBy(*SAMPLE_KEY).orderBy(*order)
    rank = F.row_number().over(repeats)
    if copies:
        whole = repeats.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        samples = deal_by_key(samples).withColumns({"_rank": rank, "copies": F.count(F.lit(1)).over(whole)})
        return samples.where(F.col("_rank") == 1).select(*SAMPLE_KEY, "labels", "value", "ingested_at", "copies")
    kept = samples.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
    if "labels" in samples.columns:
        return kept.select(*SAMPLE_KEY, "labels", "value", "ingested_at")
    return kept


def _window_start(end: Instant, lookback: Span) -> Column:
    if isinstance(end, Column):
        return end - F.make_dt_interval(secs=F.lit(micros(lookback) / 1_000_000.0))
    if isinstance(end, dt.datetime):
        return instant(end - dt.timedelta(microseconds=micros(lookback)))
    return instant(int(end) - micros(lookback))


def time_range(samples: DataFrame, end: Instant, lookback: Span = dt.timedelta(days=1)) -> DataFrame:
    """Samples with ts in [end - lookback, end], both ends included.

    With literal bounds the filter reaches the Parquet scan as pushed filters.
    """
    return samples.where((F.col("ts") >= _window_start(end, lookback)) & (F.col("ts") <= instant(end)))


def lookback_window(samples: DataFrame, at: Instant, lookback: Span) -> DataFrame:
    """Samples with ts in (at - lookback, at]: the current-value window of an instant query."""
    return samples.where((F.col("ts") > _window_start(at, lookback)) & (F.col("ts") <= instant(at)))


def first_series_keys(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(metric, *by, series_idx) of each metric's lowest series_idx present in ``samples``."""
    return samples.groupBy("metric", *by).agg(F.min("series_idx").alias("series_idx"))


def first_series(samples: DataFrame, by: Sequence[str] = (), broadcast_max_rows: int | None = None) -> DataFrame:
    """Keep only the rows of each metric's first series (lowest series_idx).

    ``by`` names extra grouping columns (a job or instance column) so each group
    chooses its own first series.  The semi-join is keyed by the series, not the
    metric, so a metric holding most rows still spreads over many tasks.  The
    key side has one row per metric and group.  With ``broadcast_max_rows`` it
    is computed once and broadcast when its counted size is within the bound,
    so the samples are never shuffled for this step; otherwise the planner
    (and adaptive execution) choose.
    """
    keys = first_series_keys(samples, by)
    if broadcast_max_rows is not None:
        keys = checked_broadcast(keys, "first_series_keys", broadcast_max_rows)
    return samples.join(keys, ["metric", *by, "series_idx"], "left_semi").select(*samples.columns)


def job_filter(samples: DataFrame, job: str) -> DataFrame:
    """Rows whose ``job`` label equals ``job`` exactly; null labels or no job never match."""
    return samples.where(label("job") == F.lit(job))


def select_job_metrics(
    samples: DataFrame,
    job: str,
    end: Instant,
    lookback: Span = dt.timedelta(days=1),
) -> DataFrame:
    """The export's selection: time range, then first series per metric, then the job test.

    The job is tested after the first series is chosen, so a metric whose first
    series belongs to another job is dropped even when a later series matches.
    Repeated samples count once.  Returns (metric, series_idx, labels, ts, value).
    """
    windowed = time_range(samples, end, lookback)
    firsts = first_series(windowed, broadcast_max_rows=DEFAULT_MAX_ROWS)
    kept = job_filter(dedup_samples(firsts), job)
    return kept.select("metric", "series_idx", "labels", "ts", "value")


def series_table(samples: DataFrame, metric: str, time_col: str = "time") -> DataFrame:
    """One metric's rows as a two-column table (time in epoch seconds, value named after the metric)."""
    return samples.where(F.col("metric") == F.lit(metric)).select(
        epoch_seconds(F.col("ts")).alias(time_col), F.col("value").alias(metric)
    )


def latest_per_series(samples: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Each series' latest sample (labels as stored), repeats resolved by latest delivery.

    One partial aggregate: the winner is the row with the greatest
    (ts, ingested_at, value).
    """
    order = F.struct(F.col("ts"), F.col("ingested_at"), F.col("value"), F.col("labels").isNotNull())
    out = samples.groupBy(*by).agg(F.max_by(F.struct("labels", "ts", "value"), order).alias("_row"))
    return out.select(*by, "_row.labels", "_row.ts", "_row.value")


def instant_scan(samples: DataFrame, at: Instant, lookback: Span = dt.timedelta(minutes=5)) -> DataFrame:
    """The current value of every series at ``at``: its latest sample in (at - lookback, at]."""
    return latest_per_series(lookback_window(samples, at, lookback)).select(
        "metric", "series_idx", "labels", "ts", "value"
    )
