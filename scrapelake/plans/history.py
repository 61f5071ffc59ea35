"""History export jobs: the last day of one job's metrics, aligned on time.

The export keeps, per metric, the first series the server returns, tests its
job, and aligns the kept metrics into one wide table (a column per metric, in
bytewise name order) that is written as CSV.  Jobs here return the exported
table in long form, one (time, metric, value) row per cell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrapelake.operators import align, samples as S
from scrapelake.operators.joins import DEFAULT_MAX_ROWS
from scrapelake.sources import csv as csv_io
from scrapelake.sources.tables import read_samples
from scrapelake.workspace import materialize, new_folder

EXPORT_JOB = "orders-jvm"
ONE_DAY = dt.timedelta(days=1)


def selected_history(
    spark: SparkSession, tables_dir: str, job: str = EXPORT_JOB, end: dt.datetime | None = None
) -> DataFrame:
    """The export's selected samples over the trailing day that ends at ``end``.

    ``end`` defaults to the latest sample time, which costs a scan of the
    ``ts`` column; a scheduled export passes its own end (such as now) instead.
    The selection is materialised once into the shared checkpoint folder: the
    metric list, the wide table and the written CSV all reuse it instead of
    scanning the samples again.
    """
    samples = read_samples(spark, tables_dir)
    if end is None:
        end = S.latest_sample_micros(samples)
    return materialize(spark, S.select_job_metrics(samples, job, end, ONE_DAY), "selected_history")


def series_table(spark: SparkSession, tables_dir: str, metric: str = "process_cpu_seconds_total") -> DataFrame:
    """One metric's first series (whatever its job) as a two-column table named after the metric."""
    rows = read_samples(spark, tables_dir).where(F.col("metric") == metric)
    return S.series_table(S.dedup_samples(S.first_series(rows)), metric)


def attach_series(
    spark: SparkSession, tables_dir: str, left: str = "jvm_threads_current", right: str = "up"
) -> DataFrame:
    """Right outer join of one metric's series table onto another's on the exact time."""
    samples = read_samples(spark, tables_dir)

    def table(metric: str) -> DataFrame:
        rows = samples.where(F.col("metric") == metric)
        return S.series_table(S.dedup_samples(S.first_series(rows)), metric)

    return align.attach_series(table(left), table(right))


def align_wide_chain(spark: SparkSession, tables_dir: str, job: str = "billing-jvm") -> DataFrame:
    """The chain-aligned wide history of one job: time, then a column per kept metric."""
    return align.align_wide(selected_history(spark, tables_dir, job), mode=align.CHAIN)


def align_wide_outer(spark: SparkSession, tables_dir: str, job: str = EXPORT_JOB) -> DataFrame:
    """Lossless history in long form: every time of any kept metric, no masking."""
    return align.align_long(selected_history(spark, tables_dir, job), mode=align.OUTER)


def export_wide(spark: SparkSession, selected: DataFrame, mode: str, header: bool, out: str) -> DataFrame:
    """Align selected samples, write the wide table as CSV to a new folder and return it in long form."""
    metrics = align.metric_names(selected)
    columns = align.positions(metrics)
    wide = materialize(spark, align.align_wide(selected, metrics, mode=mode, columns=columns), "history_wide")
    csv_io.csv_sink(wide, out, header=["time", *metrics] if header else False)
    return align.wide_to_long(wide, metrics)


def _export(
    spark: SparkSession,
    tables_dir: str,
    mode: str,
    header: bool,
    out: str | None,
    job: str,
    end: dt.datetime | None,
) -> DataFrame:
    selected = selected_history(spark, tables_dir, job, end)
    return export_wide(spark, selected, mode, header, out or new_folder(spark, "history_export"))


def history_export(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    job: str = EXPORT_JOB,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Export the chain-aligned day of history as headerless wide CSV; return it in long form.

    ``out`` names the CSV folder (the export fails if it exists); by default a
    fresh folder under the session's checkpoint folder is used.
    """
    return _export(spark, tables_dir, align.CHAIN, header=False, out=out, job=job, end=end)


def history_export_outer_csv(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    job: str = EXPORT_JOB,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Export the lossless day of history as wide CSV with a header line; return it in long form."""
    return _export(spark, tables_dir, align.OUTER, header=True, out=out, job=job, end=end)


def history_csv_read_back(spark: SparkSession, tables_dir: str, job: str = EXPORT_JOB) -> DataFrame:
    """Write the export, read every headerless part back by the metric list, and unpivot it."""
    selected = selected_history(spark, tables_dir, job)
    metrics = align.metric_names(selected)
    path = new_folder(spark, "history_export")
    columns = align.positions(metrics)
    csv_io.csv_sink(align.align_wide(selected, metrics, mode=align.CHAIN, columns=columns), path, header=False)
    wide = csv_io.read_wide_csv(spark, path, columns)
    return align.wide_to_long(wide, metrics)


def _grouped_history(spark: SparkSession, samples: DataFrame, end: int, by: str) -> DataFrame:
    """Per-group selection (each group's own first series per metric), written once and read back."""
    windowed = S.time_range(samples, end, ONE_DAY).withColumn(by, S.label(by)).where(F.col(by).isNotNull())
    firsts = S.first_series(windowed, by=[by], broadcast_max_rows=DEFAULT_MAX_ROWS)
    deduped = S.dedup_samples(firsts).withColumn(by, S.label(by)).where(F.col(by).isNotNull())
    return materialize(spark, deduped.select(by, "metric", "ts", "value"), f"history_by_{by}")


def history_export_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain-aligned history of every job at once, each job choosing its own first series."""
    samples = read_samples(spark, tables_dir)
    end = S.latest_sample_micros(samples)
    selected = _grouped_history(spark, samples, end, "job")
    return align.chain_cells(selected, ["job"], broadcast_max_rows=DEFAULT_MAX_ROWS).select(
        "job", "time", "metric", "value"
    )


def history_export_per_instance(spark: SparkSession, tables_dir: str, job: str = EXPORT_JOB) -> DataFrame:
    """Chain-aligned history of each instance of one job, each instance choosing its own first series."""
    samples = read_samples(spark, tables_dir)
    end = S.latest_sample_micros(samples)
    selected = _grouped_history(spark, S.job_filter(samples, job), end, "instance")
    return align.chain_cells(selected, ["instance"], broadcast_max_rows=DEFAULT_MAX_ROWS).select(
        "instance", "time", "metric", "value"
    )


def stream_schema_from_history(spark: SparkSession, tables_dir: str, job: str = EXPORT_JOB) -> DataFrame:
    """The snapshot decoder's declared fields, derived from the metrics the export keeps."""
    metrics = selected_history(spark, tables_dir, job).select(F.col("metric").alias("field")).distinct()
    fields = metrics.select(
        F.row_number().over(Window.orderBy("field")).cast("int").alias("position"),
        "field",
        F.lit("string").alias("data_type"),
    )
    head = spark.range(1).select(
        F.lit(0).alias("position"), F.lit("timestamp").alias("field"), F.lit("decimal(13,3)").alias("data_type")
    )
    return head.unionByName(fields)


def export_metric_selection(spark: SparkSession, tables_dir: str, job: str = EXPORT_JOB) -> DataFrame:
    """Per metric in the window: its first series, that series' job, and whether the export keeps it."""
    samples = read_samples(spark, tables_dir)
    end = S.latest_sample_micros(samples)
    windowed = S.time_range(samples, end, ONE_DAY)
    # Reduced to the few different labels first: a greatest text can only be found by sorting, which would hold all samples.
    labelled = windowed.select("metric", "series_idx", S.label("job").alias("job")).distinct()
    per_metric = labelled.groupBy("metric").agg(
        F.max(F.struct(-F.col("series_idx"), "series_idx", "job")).alias("_first"),
        F.count(F.when(F.col("job") == F.lit(job), True)).alias("job_series"),
    )
    first_job = F.col("_first.job")
    reason = (
        F.when(first_job == F.lit(job), F.lit("kept"))
        .when(first_job.isNull(), F.lit("no_job_label"))
        .otherwise(F.lit("other_job"))
    )
    return per_metric.select(
        "metric",
        F.col("_first.series_idx").alias("series_idx"),
        first_job.alias("first_job"),
        reason.alias("reason"),
        F.col("job_series").cast("bigint").alias("job_series"),
    )
