"""A stored table that is merged into hour by hour and never shows half a merge.

A merge combines its rows and writes them by hour, into a folder of its own, as a
further part of each hour it touches.  A line per hour in the table's log, written
last and as a single file, then makes them current.  A run that stops before that
leaves files that nobody reads, and the hours stay as they were.

Reading combines the parts of an hour.  An hour that has reached ``MOST_PARTS`` is
written whole again by the next merge that touches it.  So rows that arrive late,
a few in each merge, don't cause their hours to be rewritten every time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrapelake.functions.time import MICROS_PER_HOUR
from scrapelake.workspace import path_exists

LOG = "number bigint, hour bigint, merge string, batch bigint, whole boolean"
HOUR = "table_hour"
MOST_PARTS = 16


@dataclass
class HourTable:
    """A table at ``path`` with the given columns, kept by the hour of its ``ts`` column (null counts as an hour).

    ``combine`` reduces rows of the same key to one.  It must give the same for
    rows that it has already combined in part.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    combine: Callable[[DataFrame], DataFrame]

    def log(self) -> DataFrame:
        """Finished merges: a row per hour that each has written."""
        if not path_exists(self.spark, f"{self.path}/log"):
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).parquet(f"{self.path}/log")

    def batches(self) -> set[int]:
        """The batches merged so far, as named by the caller."""
        return {row.batch for row in self.log().select("batch").distinct().collect()} - {None}

    def _parts(self) -> dict[int, list[str]]:
        """The folders that hold the current rows of each hour."""
        parts: dict[int, list[str]] = {}
        for row in sorted(self.log().collect(), key=lambda row: row.number):
            before = [] if row.whole else parts.get(row.hour, [])
            parts[row.hour] = [*before, f"{self.path}/data/merge={row.merge}/{HOUR}={row.hour}"]
        return parts

    def _rows(self, hours: list[list[str]]) -> DataFrame:
        folders = [folder for parts in hours for folder in parts]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """Current rows."""
        hours = self._parts().values()
        single, several = [p for p in hours if len(p) == 1], [p for p in hours if len(p) > 1]
        if not several:
            return self._rows(single)
        combined = self.combine(self._rows(several)).select(*self.schema.names)
        return combined.unionByName(self._rows(single)) if single else combined

    def merge(self, rows: DataFrame, batch: int | None = None) -> None:
        """Add new rows to those of their hours and switch to the result."""
        hour = F.coalesce(F.floor(F.unix_micros("ts") / MICROS_PER_HOUR).cast("bigint"), F.lit(-1))
        rows = rows.select(*self.schema.names)
        hours = [row[0] for row in rows.select(hour).distinct().collect()]
        if not hours:
            return
        number = (self.log().agg(F.max("number")).first()[0] or 0) + 1
        merge = uuid.uuid4().hex
        parts = self._parts()
        full = {h for h in hours if len(parts.get(h, [])) >= MOST_PARTS}
        if full:
            rows = rows.unionByName(self._rows([parts[h] for h in full]))
        self.combine(rows).select(*self.schema.names, hour.alias(HOUR)).write.partitionBy(HOUR).parquet(f"{self.path}/data/merge={merge}")
        done = [(number, h, merge, batch, h in full) for h in hours]
        self.spark.createDataFrame(done, LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
