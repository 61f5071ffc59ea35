"""Parsing of sample value texts.

The server prints sample values as text: integers, decimals, exponent numbers,
``NaN`` and signed infinities.  Values stay text everywhere (so exports keep
them byte for byte) and are parsed only on request.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or exponent number, optional sign: the numeric forms accepted as values.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_value(text: Column) -> Column:
    """Sample value text -> double.

    Numbers parse to the nearest double; 'NaN' is NaN, 'Inf'/'+Inf' are +infinity
    and '-Inf' is -infinity, case ignored; surrounding white space is ignored.
    Any other text gives null.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    word = F.lower(t)
    return (
        F.when(word == "nan", F.lit(float("nan")))
        .when(word.isin("inf", "+inf"), F.lit(float("inf")))
        .when(word == "-inf", F.lit(float("-inf")))
        .when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    )
