"""A de-duplicated sample store maintained by merging batches, late rows included.

A merge adds a batch to the hours it touches.  There is one row per
(metric, series_idx, ts), chosen by the same rule as in ``dedup_samples`` (latest
delivery, then greatest text).  A merge is idempotent, so re-applying a batch changes nothing,
and a merge that was stopped has no effect (see ``hour_table``).  The table's log
names the batches applied, so a stopped run resumes at the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrapelake.functions.time import MICROS_PER_HOUR, epoch_hour
from scrapelake.operators import samples as S
from scrapelake.operators.hour_table import HourTable
from scrapelake.sources.tables import SAMPLES_SCHEMA

STORE_COLUMNS = ["metric", "series_idx", "ts", "labels", "value", "ingested_at"]


def _table(spark: SparkSession, store: str) -> HourTable:
    return HourTable(spark, store, T.StructType([SAMPLES_SCHEMA[name] for name in STORE_COLUMNS]), S.dedup_samples)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The store's rows (empty if nothing has been merged yet)."""
    return _table(spark, store).read()


def merge_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: int | None = None) -> None:
    """Merge one batch of sample rows into the store."""
    _table(spark, store).merge(batch, batch_id)


def upsert_hourly(spark: SparkSession, samples: DataFrame, store: str, stop_after: int | None = None) -> int:
    """Apply the samples to the store in hourly ingestion batches, in time order.

    Batches already applied are skipped, so calling this again after a stop
    resumes at the next one.  ``stop_after`` applies at most that many batches in
    this call.  Returns the number applied.
    """
    hour = F.unix_micros(epoch_hour(F.col("ingested_at")))
    batches = [r[0] for r in samples.select(hour.alias("h")).distinct().orderBy("h").collect()]
    done = _table(spark, store).batches()
    due = [batch_id for batch_id in batches if batch_id not in done][:stop_after]
    for batch_id in due:
        # A literal range (not a computed hour) so the scan skips other hours' row groups.
        start, end = S.instant(batch_id), S.instant(batch_id + MICROS_PER_HOUR)
        merge_batch(spark, store, samples.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end)), batch_id)
    return len(due)
