"""Target health from the samples: down scrapes, restarts, scrape gaps, series inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrapelake.functions.time import MICROS_PER_HOUR
from scrapelake.functions.values import parse_value
from scrapelake.operators import samples as S
from scrapelake.operators.joins import checked_broadcast


def per_series_ordered(deduped: DataFrame):
    return Window.partitionBy(*S.SERIES_KEY).orderBy("ts")


def target_down_times(deduped: DataFrame, metric: str = "up") -> DataFrame:
    """Scrapes at which a target reported itself down (``up`` is exactly '0')."""
    return deduped.where((F.col("metric") == metric) & (F.col("value") == "0")).select(
        "series_idx", "ts", S.label("job").alias("job"), S.label("instance").alias("instance")
    )


def process_restarts(deduped: DataFrame, metric: str = "process_start_time_seconds") -> DataFrame:
    """Samples at which a series' reported process start time changes from the previous sample."""
    rows = deduped.where(F.col("metric") == metric).withColumn("_num", parse_value(F.col("value")))
    prev = F.lag("_num").over(per_series_ordered(rows))
    changed = rows.withColumn("_prev", prev).where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_num")))
    return changed.select(
        "series_idx",
        "ts",
        S.label("instance").alias("instance"),
        F.col("_prev").alias("previous_start"),
        F.col("_num").alias("new_start"),
    )


def scrape_gaps(deduped: DataFrame, longer_than: dt.timedelta = dt.timedelta(seconds=30), metric: str = "up") -> DataFrame:
    """Stretches between consecutive scrapes of a target longer than ``longer_than``."""
    rows = deduped.where(F.col("metric") == metric)
    nxt = F.lead("ts").over(per_series_ordered(rows))
    gaps = rows.withColumn("gap_end", nxt).where(F.col("gap_end").isNotNull())
    seconds = (F.unix_micros("gap_end") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return gaps.withColumn("seconds", seconds).where(
        F.col("seconds") > F.lit(S.micros(longer_than) / 1_000_000.0)
    ).select(
        "series_idx",
        F.col("ts").alias("gap_start"),
        "gap_end",
        S.label("instance").alias("instance"),
        "seconds",
    )


def series_spans(samples: DataFrame) -> DataFrame:
    """First and last time of each series, and its numbers of times and rows.

    Samples are dealt out by key before they are counted, so that a task holds
    the times of its own share only.
    """
    per_time = S.deal_by_key(samples.select(*S.SAMPLE_KEY)).groupBy(*S.SAMPLE_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    return per_time.groupBy(*S.SERIES_KEY).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("samples"),
        F.sum("_rows").alias("rows"),
    )


def series_inventory(samples: DataFrame) -> DataFrame:
    """One row per series: labels at its earliest sample, job, instance, span and counts.

    Labels are read in a second scan, from the earliest samples alone.
    """
    per_series = checked_broadcast(series_spans(samples), "series_spans")
    same = [F.col(f"s.{a}").eqNullSafe(F.col(f"p.{b}")) for a, b in zip(S.SAMPLE_KEY, (*S.SERIES_KEY, "first_ts"), strict=True)]
    earliest = samples.alias("s").join(per_series.alias("p"), same).select("p.*", "s.labels", "s.ingested_at")
    labelled = earliest.groupBy(*per_series.columns).agg(F.max_by("labels", "ingested_at").alias("labels"))
    return labelled.select(
        "metric",
        "series_idx",
        "labels",
        S.label("job").alias("job"),
        S.label("instance").alias("instance"),
        "first_ts",
        "last_ts",
        F.col("samples").cast("bigint"),
        F.col("rows").cast("bigint"),
    )


def scrape_health(samples: DataFrame) -> DataFrame:
    """Per target and UTC hour: scrapes, the share that found it up, and the longest time between two scrapes.

    Every hour from a target's first scrape to its last has a row.  A gap that
    crosses hours counts in each with the part inside it.  ``job`` and
    ``instance`` are the greatest of the target's labels, should its rows differ.
    """
    rows = samples.where(F.col("metric") == "up")
    names = rows.groupBy("series_idx").agg(*(F.max(S.label(name)).alias(name) for name in ("job", "instance")))
    slim = rows.select(*S.SAMPLE_KEY, "value", "ingested_at")
    scrapes = S.dedup_samples(slim, labels_present=F.lit(True)).select("series_idx", F.unix_micros("ts").alias("at"), "value")
    following = F.lead("at").over(Window.partitionBy("series_idx").orderBy("at"))
    scrapes = scrapes.withColumn("next", F.coalesce(following, "at"))

    def hour(micros: str) -> Column:
        return F.floor(F.col(micros) / MICROS_PER_HOUR).cast("bigint") * MICROS_PER_HOUR

    # Each scrape stands in its own hour and reaches up to the next one.
    parts = scrapes.withColumn("hour", F.explode(F.sequence(hour("at"), hour("next"), F.lit(MICROS_PER_HOUR))))
    inside = F.least("next", F.col("hour") + MICROS_PER_HOUR) - F.greatest("at", "hour")
    own = F.col("hour") == hour("at")
    hours = parts.groupBy("series_idx", "hour").agg(
        F.count(F.when(own, True)).alias("scrapes"),
        F.count(F.when(own & (F.col("value") == "1"), True)).alias("up"),
        F.max(inside).alias("gap"),
    )
    return hours.join(names, "series_idx").select(
        "series_idx", F.timestamp_micros("hour").alias("hour"), "job", "instance", "scrapes",
        F.try_divide("up", "scrapes").alias("up_share"), (F.col("gap") / 1_000_000).alias("longest_gap_seconds"),
    )
