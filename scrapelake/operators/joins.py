"""Broadcasting a join side only when its size is proven.

Per-metric or per-group key tables are tiny in practice, but the planner
estimates an aggregate's output from its input, so on a large table it would
plan a shuffle join and move every sample across the network.  Here the small
side is written once to the shared folder, its rows are counted (a cheap read
of Parquet metadata), and it is broadcast only below ``max_rows``; above that
the ordinary shuffle join runs, with adaptive execution still free to
re-plan it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrapelake.workspace import materialize

DEFAULT_MAX_ROWS = 1_000_000


def checked_broadcast(side: DataFrame, purpose: str, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``side`` materialised once; marked for broadcast when it holds at most ``max_rows`` rows."""
    written = materialize(side.sparkSession, side, purpose)
    if written.count() <= max_rows:
        return F.broadcast(written)
    return written
