"""Snapshots: the current value of each accepted metric, collapsed into one record per poll.

A snapshot (tick) maps metric name -> value text and carries the time of its
bytewise-first accepted metric, the way the producer stamps each poll.  A
rejected metric is an absent key, never a null.

``periodic_snapshots`` cuts samples into ticks every ``every`` that look back
``lookback``: tick T covers ts in (T - lookback, T].  Rather than copying each
sample into every window that holds it (lookback / every copies), each sample
is sent only to the ticks at which it is its series' latest sample: from its
own time up to the next sample of the series, capped by the lookback.  That is
one or two ticks per sample at a 15 s scrape and 10 s ticks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrapelake.operators import samples as S


def snapshot(accepted: DataFrame, by: Sequence[str] = ("tick",)) -> DataFrame:
    """Collapse accepted (metric, ts, value) rows into one record per ``by`` group.

    ``timestamp`` is the sample time of the bytewise-first metric; ``values``
    maps metric -> value text with keys in bytewise order.  A group holds at
    most one row per metric.
    """
    return accepted.groupBy(*by).agg(
        F.min_by("ts", "metric").alias("timestamp"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("metric", "value")))).alias("values"),
    )


def accept_first_series(latest: DataFrame, job: str, by: Sequence[str] = ()) -> DataFrame:
    """Per (by, metric): the lowest series_idx present; keep it when its job equals ``job``.

    ``latest`` holds one row per series and group (its current value), with
    either a labels map or an already extracted ``job`` column.
    """
    job_col = F.col("job") if "job" in latest.columns else S.label("job")
    pick = latest.groupBy(*by, "metric").agg(
        F.min_by(F.struct(job_col.alias("job"), "ts", "value"), "series_idx").alias("_first")
    )
    return pick.where(F.col("_first.job") == F.lit(job)).select(
        *by, "metric", F.col("_first.ts").alias("ts"), F.col("_first.value").alias("value")
    )


def current_snapshot(samples: DataFrame, job: str, at, lookback=dt.timedelta(minutes=5)) -> DataFrame:
    """One poll at ``at``: accepted metric -> current value, with the poll's timestamp on every row."""
    latest = S.instant_scan(samples, at, lookback)
    accepted = accept_first_series(latest, job)
    record = snapshot(accepted.withColumn("tick", F.lit(0)), by=["tick"])
    return record.select(F.explode("values").alias("metric", "value"), "timestamp")


def ticks_of_latest(deduped: DataFrame, every: dt.timedelta, lookback: dt.timedelta, series=S.SERIES_KEY) -> DataFrame:
    """Assign each sample to the ticks at which it is its series' latest sample in the window.

    Input has one row per (series, ts).  A sample at ts is the latest of its
    series for ticks T with ts <= T < min(next ts of the series, ts + lookback).
    Ticks are epoch multiples of ``every``.  ``lookback`` must be a multiple of
    ``every``.
    """
    every_us = S.micros(every)
    look_us = S.micros(lookback)
    if look_us % every_us:
        raise ValueError("lookback must be a multiple of the tick period")
    ts_us = F.unix_micros("ts")
    nxt = F.lead(ts_us).over(Window.partitionBy(*series).orderBy("ts"))
    first_tick = F.ceil(ts_us / F.lit(every_us)).cast("bigint") * F.lit(every_us)
    stop = F.least(F.coalesce(nxt, ts_us + F.lit(look_us)), ts_us + F.lit(look_us))
    with_range = deduped.withColumn("_t0", first_tick).withColumn("_stop", stop)
    ticks = F.when(
        F.col("_t0") < F.col("_stop"),
        F.sequence(F.col("_t0"), F.col("_stop") - F.lit(1), F.lit(every_us)),
    ).otherwise(F.array().cast("array<bigint>"))
    exploded = with_range.withColumn("_tick", F.explode(ticks))
    return exploded.withColumn("tick", F.timestamp_micros("_tick")).drop("_t0", "_stop", "_tick")


def periodic_snapshots(
    samples: DataFrame,
    job: str,
    every: dt.timedelta = dt.timedelta(seconds=10),
    lookback: dt.timedelta = dt.timedelta(minutes=5),
    by: Sequence[str] = (),
) -> DataFrame:
    """Snapshots at every tick: per tick (and ``by`` group), accepted metric -> latest value.

    Per tick, metric and group the first series is the lowest series_idx with
    a sample in the tick's window; the metric is accepted when that series'
    job equals ``job``.  Values carry forward between scrapes, so consecutive
    ticks may repeat values.  Returns (tick, *by, timestamp, values).
    """
    # Only the job and grouping labels are read below: shuffle them as plain columns, not the map.
    slim = samples.select(
        *S.SAMPLE_KEY,
        "value",
        "ingested_at",
        F.col("labels").isNotNull().alias("_labelled"),
        *[S.label(n).alias(n) for n in dict.fromkeys(("job", *by))],
    )
    deduped = S.dedup_samples(slim, labels_present=F.col("_labelled"))
    for b in by:
        deduped = deduped.where(F.col(b).isNotNull())
    latest = ticks_of_latest(deduped, every, lookback)
    accepted = accept_first_series(latest, job, by=["tick", *by])
    return snapshot(accepted, by=["tick", *by])
