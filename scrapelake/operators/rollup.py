"""Hourly figures per series, small enough to keep when the raw samples are gone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrapelake.functions.time import epoch_hour
from scrapelake.functions.values import parse_value
from scrapelake.operators import samples as S


def hourly_rollup(samples: DataFrame) -> DataFrame:
    """Per series and UTC hour: samples, how many are finite numbers, their range and mean, first and last value text."""
    slim = samples.select(*S.SAMPLE_KEY, "value", "ingested_at")
    number = parse_value(F.col("value"))
    rows = S.dedup_samples(slim, labels_present=F.lit(True)).withColumn("number", number)
    finite = F.when(F.abs("number") < float("inf"), F.col("number"))
    return rows.groupBy("metric", "series_idx", epoch_hour(F.col("ts")).alias("hour")).agg(
        F.count("*").alias("samples"),
        F.count(finite).alias("numbers"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
        F.avg(finite).alias("mean_value"),
        F.min_by("value", "ts").alias("first_value"),
        F.max_by("value", "ts").alias("last_value"),
    )
