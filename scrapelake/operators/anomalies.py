"""Live snapshot values compared with what the stored history of their metric shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrapelake.functions import json as J
from scrapelake.functions.values import parse_value
from scrapelake.operators.joins import checked_broadcast
from scrapelake.operators.messages import MESSAGE_ID


def history_statistics(history: DataFrame) -> DataFrame:
    """Mean and population deviation of each metric's finite values: ``metric``, ``mean``, ``deviation``."""
    number = parse_value(F.col("value"))
    finite = history.select("metric", number.alias("number")).where(F.abs("number") < float("inf"))
    figures = finite.groupBy("metric").agg(
        F.avg("number").alias("mean"), F.stddev_pop("number").alias("deviation"), F.min("number").alias("low"), F.max("number").alias("high")
    )
    # Rounding must not give equal values a deviation.
    constant = F.col("low") == F.col("high")
    return figures.select(
        "metric",
        F.when(constant, F.col("low")).otherwise(F.col("mean")).alias("mean"),
        F.when(constant, 0.0).otherwise(F.col("deviation")).alias("deviation"),
    )


def snapshot_anomalies(messages: DataFrame, statistics: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Values more than ``deviations`` standard deviations from their metric's mean, one row per message and metric.

    ``messages`` may be a table or a stream: each is judged on its own.  ``score`` is
    null for a metric whose history never changed.
    """
    text = J.payload_text(F.col("value"))
    live = messages.select(*MESSAGE_ID, F.explode(J.object_members(text)).alias("metric", "text"))
    live = live.withColumn("value", parse_value(F.col("text"))).where(F.abs("value") < float("inf"))
    found = live.join(checked_broadcast(statistics, "history_statistics"), "metric")
    distance = F.col("value") - F.col("mean")
    far = found.where(F.abs(distance) > deviations * F.col("deviation"))
    return far.select(*MESSAGE_ID, "metric", "value", "mean", F.try_divide(distance, F.col("deviation")).alias("score"))
