"""Periodic snapshots over a sample stream in event time, emitted as ticks close.

Tick T covers ts in (T - lookback, T].  Spark windows are [start, end), so each
sample is windowed at ``ts - 1 microsecond`` and a window's end is its tick.
Three chained windowed aggregations run in append mode under one watermark:

1. per (tick, series): the series' latest sample in the window (repeats
   resolved by latest delivery, then greatest text);
2. per (tick, metric): the lowest series_idx present, kept when its job matches;
3. per tick: the snapshot record.

A tick is emitted once the watermark (latest sample time seen minus
``lateness``) passes it; samples later than that are dropped, which is the
price of bounded state.  For a finite input the last ticks stay open; the
staged publisher in ``streaming.publish`` covers that case.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrapelake.operators import samples as S


def _interval(span: dt.timedelta) -> str:
    return f"{int(span.total_seconds() * 1_000_000)} microseconds"


def periodic_snapshots_stream(
    samples: DataFrame,
    job: str,
    every: dt.timedelta = dt.timedelta(seconds=10),
    lookback: dt.timedelta = dt.timedelta(minutes=5),
    lateness: dt.timedelta = dt.timedelta(minutes=10),
) -> DataFrame:
    """Streaming (tick, timestamp, values) rows, one per closed tick with an accepted metric."""
    if S.micros(lookback) % S.micros(every):
        raise ValueError("lookback must be a multiple of the tick period")
    shifted = samples.withColumn("_at", F.col("ts") - F.expr("INTERVAL 1 MICROSECOND")).withWatermark(
        "_at", _interval(lateness)
    )
    window = F.window("_at", _interval(lookback), _interval(every))
    order = F.struct(F.col("ts"), F.col("ingested_at"), F.col("value"), F.col("labels").isNotNull())
    latest = shifted.groupBy(window.alias("w"), "metric", "series_idx").agg(
        F.max_by(F.struct(S.label("job").alias("job"), "ts", "value"), order).alias("_s")
    )
    first = latest.groupBy("w", "metric").agg(F.min_by("_s", "series_idx").alias("_f"))
    accepted = first.where(F.col("_f.job") == F.lit(job)).select(
        "w", "metric", F.col("_f.ts").alias("ts"), F.col("_f.value").alias("value")
    )
    ticks = accepted.groupBy("w").agg(
        F.min_by("ts", "metric").alias("timestamp"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("metric", "value")))).alias("values"),
    )
    return ticks.select(F.col("w.end").alias("tick"), "timestamp", "values")
