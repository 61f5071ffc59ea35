"""Growth of counters from sample to sample, and latency quantiles from histogram buckets.

A counter only grows until its process restarts; a fall therefore means that it
began again at 0 and has since grown by its whole value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrapelake.functions.time import epoch_hour
from scrapelake.functions.values import parse_value
from scrapelake.operators import samples as S

COUNTER_NAMES = r"(?i)(_total|_count|_sum|_bucket)$"
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
ROUTE = ("job", "method", "uri")
INFINITY = float("inf")


def countable(value: Column) -> Column:
    """Whether a number can be a count: finite and not negative."""
    return (value >= 0) & (value < INFINITY)


def with_growth(counts: DataFrame, series: Sequence[str]) -> DataFrame:
    """Add ``previous_ts``, ``increase`` and ``fell`` to numbers of counters (``ts``, ``number``); null at a series' first.

    Holds one row per series and time; an equal number is no fall.
    """
    order = Window.partitionBy(*series).orderBy("ts")
    previous = F.lag("number").over(order)
    counts = counts.withColumn("previous", previous).withColumn("previous_ts", F.lag("ts").over(order))
    fell = F.col("number") < F.col("previous")
    increase = F.when(fell, F.col("number")).otherwise(F.col("number") - F.col("previous"))
    return counts.withColumn("fell", fell).withColumn("increase", increase).drop("previous")


def series_rates(samples: DataFrame) -> DataFrame:
    """Each counter sample's growth since the series' previous one: seconds, increase, rate, and the run it belongs to.

    Runs are numbered from 1 and end where the counter falls.  Samples that
    can't be counts are passed over.
    """
    slim = samples.where(F.col("metric").rlike(COUNTER_NAMES)).select(*S.SAMPLE_KEY, "value", "ingested_at")
    numbers = S.dedup_samples(slim, labels_present=F.lit(True)).withColumn("number", parse_value(F.col("value")))
    growth = with_growth(numbers.where(countable(F.col("number"))), S.SERIES_KEY)
    run = 1 + F.sum(F.coalesce(F.col("fell").cast("int"), F.lit(0))).over(Window.partitionBy(*S.SERIES_KEY).orderBy("ts"))
    seconds = (F.unix_micros("ts") - F.unix_micros("previous_ts")) / 1_000_000
    rates = growth.select(*S.SAMPLE_KEY, run.cast("int").alias("run"), seconds.alias("seconds"), "increase")
    return rates.where(F.col("seconds").isNotNull()).withColumn("rate", F.col("increase") / F.col("seconds"))


def bucket_growth(samples: DataFrame, metric: str) -> DataFrame:
    """Requests per route, UTC hour and upper bound ``le`` of a cumulative latency histogram: ``n``.

    A series is a distinct label set.  Rows without a job, method, uri or numeric
    bound are left out.
    """
    le = parse_value(S.label("le"))
    rows = samples.where(F.col("metric") == metric).select(
        *(S.label(name).alias(name) for name in ROUTE), le.alias("le"),
        F.array_sort(F.map_entries("labels")).alias("series"), "ts", "value", "ingested_at",
    )
    rows = rows.dropna(subset=[*ROUTE, "le"]).where(~F.isnan("le"))
    newest = F.row_number().over(Window.partitionBy("series", "ts").orderBy(F.col("ingested_at").desc(), F.col("value").desc()))
    rows = rows.withColumn("place", newest).where("place = 1").withColumn("number", parse_value(F.col("value")))
    growth = with_growth(rows.where(countable(F.col("number"))), ["series"])
    return growth.groupBy(*ROUTE, epoch_hour(F.col("ts")).alias("hour"), "le").agg(F.sum("increase").alias("n"))


def latency_quantiles(buckets: DataFrame, quantiles: dict[str, float] = QUANTILES) -> DataFrame:
    """Number of requests and latency quantiles per route and hour, from ``bucket_growth``.

    A quantile lies in the lowest bucket that reaches its share of the requests,
    at the place that share has between the bucket's bounds.  In the last bucket,
    which has no upper bound, it is the highest finite bound.
    """
    group = [*ROUTE, "hour"]
    order, whole = Window.partitionBy(*group).orderBy("le"), Window.partitionBy(*group)
    # A bucket without growth counts like one with none.
    rows = buckets.withColumn("n", F.coalesce("n", F.lit(0.0)))
    rows = rows.withColumns({
        "requests": F.max(F.when(F.col("le") == INFINITY, F.col("n"))).over(whole),
        "highest": F.max(F.when(F.col("le") < INFINITY, F.col("le"))).over(whole),
        "lower": F.lag("le", 1, 0.0).over(order),
        "below": F.lag("n", 1, 0.0).over(order),
    }).where("requests > 0")

    def quantile(name: str, share: float) -> Column:
        wanted = F.col("requests") * share
        part = F.try_divide(wanted - F.col("below"), F.col("n") - F.col("below"))
        inside = F.col("lower") + (F.col("le") - F.col("lower")) * part
        value = F.when(F.col("le") == INFINITY, F.col("highest")).otherwise(inside)
        return F.min_by(value, F.when(F.col("n") >= wanted, F.col("le"))).alias(name)

    return rows.groupBy(*group).agg(F.first("requests").alias("requests"), *(quantile(*q) for q in quantiles.items()))
