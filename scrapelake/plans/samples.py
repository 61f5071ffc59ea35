"""Jobs over the stored samples: scans, de-duplication, value parsing, target health, catalog checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapelake.functions.values import parse_value
from scrapelake.operators import catalog as C
from scrapelake.operators import health as Hl
from scrapelake.operators import rates as Rt
from scrapelake.operators import rollup as Ru
from scrapelake.operators import samples as S
from scrapelake.operators import snapshots as Sn
from scrapelake.operators import store as St
from scrapelake.operators.joins import DEFAULT_MAX_ROWS
from scrapelake.sources.tables import read_catalog, read_samples
from scrapelake.workspace import new_folder

ORDERS_JOB = "orders-jvm"
RANGE_SCAN_METRICS = ("up", "process_cpu_seconds_total", "http_server_requests_seconds_bucket")


def _samples_and_end(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    samples = read_samples(spark, tables_dir)
    return samples, S.latest_sample_micros(samples)


def time_range_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row of the trailing day that ends at the latest sample, repeats kept."""
    samples, end = _samples_and_end(spark, tables_dir)
    return S.time_range(samples, end, dt.timedelta(days=1))


def first_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row of each metric's first series (lowest series_idx), whatever its labels."""
    return S.first_series(read_samples(spark, tables_dir), broadcast_max_rows=DEFAULT_MAX_ROWS)


def job_filter(spark: SparkSession, tables_dir: str, job: str = ORDERS_JOB) -> DataFrame:
    """Every stored row whose job label is exactly ``job``."""
    return S.job_filter(read_samples(spark, tables_dir), job)


def range_scan(
    spark: SparkSession,
    tables_dir: str,
    metrics=RANGE_SCAN_METRICS,
    lookback: dt.timedelta = dt.timedelta(hours=6),
) -> DataFrame:
    """Raw samples of chosen metrics over the trailing range, all series, repeats resolved."""
    samples, end = _samples_and_end(spark, tables_dir)
    chosen = samples.where(F.col("metric").isin(list(metrics)))
    rows = S.dedup_samples(S.time_range(chosen, end, lookback))
    return rows.select("metric", "labels", "series_idx", "ts", "value")


def instant_scan(
    spark: SparkSession,
    tables_dir: str,
    lookback: dt.timedelta = dt.timedelta(minutes=5),
    at: dt.datetime | None = None,
) -> DataFrame:
    """The current value of every series at ``at`` (default: the latest sample time)."""
    samples = read_samples(spark, tables_dir)
    return S.instant_scan(samples, at or S.latest_sample_micros(samples), lookback)


def current_snapshot(
    spark: SparkSession, tables_dir: str, job: str = ORDERS_JOB, at: dt.datetime | None = None
) -> DataFrame:
    """One producer poll at ``at`` (default: the latest sample time): each accepted metric's current value."""
    samples = read_samples(spark, tables_dir)
    at = at or S.latest_sample_micros(samples)
    return Sn.current_snapshot(samples, job, at).select("metric", "value", "timestamp")


def sample_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (metric, series_idx, ts) with the number of stored copies."""
    out = S.dedup_samples(read_samples(spark, tables_dir), copies=True)
    return out.select("metric", "series_idx", "ts", "labels", "value", "ingested_at", F.col("copies").cast("bigint"))


def sample_values_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated samples with their value text parsed to a double (special values kept)."""
    rows = S.dedup_samples(read_samples(spark, tables_dir))
    return rows.select("metric", "series_idx", "ts", "value", parse_value(F.col("value")).alias("value_num"))


def _metric_deduped(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    rows = read_samples(spark, tables_dir).where(F.col("metric") == metric)
    return S.dedup_samples(rows)


def target_down_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scrapes at which a target was down, as its ``up`` series reports."""
    return Hl.target_down_times(_metric_deduped(spark, tables_dir, "up"))


def process_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples at which the reported process start time changes."""
    return Hl.process_restarts(_metric_deduped(spark, tables_dir, "process_start_time_seconds"))


def scrape_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches longer than two scrape intervals (30 s) with no scrape of a target."""
    return Hl.scrape_gaps(_metric_deduped(spark, tables_dir, "up"))


def series_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored series with labels, span and counts."""
    return Hl.series_inventory(read_samples(spark, tables_dir))


def metric_catalog_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sampled metric name with its bytewise position."""
    return C.metric_catalog(read_samples(spark, tables_dir))


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The server's catalog compared with the metrics actually sampled."""
    return C.catalog_coverage(read_catalog(spark, tables_dir), read_samples(spark, tables_dir))


def metric_name_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric names (sampled or catalogued) that differ only in letter case."""
    names = read_samples(spark, tables_dir).select("metric").unionByName(
        read_catalog(spark, tables_dir).select("metric")
    )
    return C.name_clashes(names).select("metric", "folded", "names")


def sample_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the de-duplicated sample store by merging hourly ingestion batches in order."""
    path = new_folder(spark, "sample_store")
    St.upsert_hourly(spark, read_samples(spark, tables_dir), path)
    return St.read_store(spark, path)


def scrape_health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape target and hour: the share of scrapes that found it up and the longest gap between scrapes."""
    return Hl.scrape_health(read_samples(spark, tables_dir))


def series_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of every counter series from sample to sample, restarts handled."""
    return Rt.series_rates(read_samples(spark, tables_dir))


def request_latency_quantiles(spark: SparkSession, tables_dir: str, metric: str = "http_server_requests_seconds_bucket") -> DataFrame:
    """Median, 95th and 99th percentile of request latency per job, route and hour."""
    return Rt.latency_quantiles(Rt.bucket_growth(read_samples(spark, tables_dir), metric))


def sample_hourly_rollup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Hourly figures per series, written as a table that outlives the raw samples; fails if ``out`` exists."""
    path = out or new_folder(spark, "hourly_rollup")
    rollup = Ru.hourly_rollup(read_samples(spark, tables_dir))
    rollup.write.parquet(path)
    return spark.read.schema(rollup.schema).parquet(path)
