"""Conversions between Spark timestamps and the epoch numbers the server and messages use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot times travel as epoch seconds with a millisecond fraction.
EPOCH_DECIMAL = "decimal(13,3)"
MICROS_PER_HOUR = 3_600_000_000


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds as a double; exact for millisecond times (the nearest double)."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def epoch_decimal(ts: Column) -> Column:
    """Epoch seconds as decimal(13,3), the form snapshot messages carry.

    Computed from exact microseconds; a sub-millisecond time rounds half up
    to the nearest millisecond.
    """
    return (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast(EPOCH_DECIMAL)


def from_epoch_text(text: Column) -> Column:
    """Timestamp from epoch-seconds text such as '1709510411.186' or '1.709510411186E9'.

    Goes through decimal(20,6) so microseconds are kept exactly; text that is
    not a number gives null.
    """
    seconds = text.try_cast("decimal(20,6)")
    return F.timestamp_micros((seconds * F.lit(1_000_000)).cast("bigint"))


def epoch_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)).cast("bigint") * F.lit(MICROS_PER_HOUR))
