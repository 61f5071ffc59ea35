"""Samples from raw range answers fetched in time slices.

Positions inside different answers are not comparable, so series are
identified by their full label set and numbered by rank of that label set
within the metric; the overlap between slices collapses to one row per
series and time (the latest answer wins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrapelake.sources import responses as R

LATEST = ("requested_at", "response_id")


def samples_from_range_answers(answers: DataFrame) -> DataFrame:
    """Canonical samples (metric, labels, series_idx, ts, value, ingested_at) from range answers."""
    rows = R.decode_range(R.usable(answers, "range"), keep=["response_id", "requested_at"])
    rows = rows.withColumn("series", R.series_name(F.col("metric"), F.col("labels")))
    one = rows.groupBy("metric", "series", "ts").agg(
        F.max_by(F.struct("labels", "value", "requested_at"), F.struct(*LATEST)).alias("_r")
    )
    ranks = (
        one.select("metric", "series")
        .distinct()
        .withColumn("series_idx", (F.dense_rank().over(Window.partitionBy("metric").orderBy("series")) - 1).cast("int"))
    )
    return one.join(ranks, ["metric", "series"]).select(
        "metric",
        F.col("_r.labels").alias("labels"),
        "series_idx",
        "ts",
        F.col("_r.value").alias("value"),
        F.col("_r.requested_at").alias("ingested_at"),
    )
