"""The metric list: order, coverage against the server's catalog, name clashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrapelake.operators import samples as S


def metric_catalog(samples: DataFrame) -> DataFrame:
    """Every sampled metric name with its 1-based bytewise position (the column and join order).

    The distinct names are few (one per metric), so ranking them in one
    window is cheap.
    """
    names = samples.select("metric").distinct()
    return names.select("metric", F.row_number().over(Window.orderBy("metric")).cast("int").alias("position"))


def catalog_coverage(catalog: DataFrame, samples: DataFrame) -> DataFrame:
    """Catalog vs samples per metric: listed, declared for decoding, series and sample-time counts."""
    per_series = samples.groupBy(*S.SERIES_KEY).agg(F.countDistinct("ts").alias("_times"))
    per_metric = per_series.groupBy("metric").agg(
        F.count(F.lit(1)).alias("series"), F.sum("_times").alias("sample_times")
    )
    listed = catalog.select(
        "metric", F.lit(True).alias("in_catalog"), F.col("stream_type").isNotNull().alias("declared")
    )
    both = listed.join(per_metric, "metric", "full_outer")
    return both.select(
        "metric",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("declared", F.lit(False)).alias("declared"),
        F.coalesce("series", F.lit(0)).cast("bigint").alias("series"),
        F.coalesce("sample_times", F.lit(0)).cast("bigint").alias("sample_times"),
    )


def name_clashes(names: DataFrame) -> DataFrame:
    """Names that differ only in letter case, grouped by their lower-case form."""
    distinct = names.select("metric").where(F.col("metric").isNotNull()).distinct()
    folded = distinct.withColumn("folded", F.lower("metric"))
    size = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return folded.withColumn("names", size.cast("int")).where(F.col("names") >= 2)
