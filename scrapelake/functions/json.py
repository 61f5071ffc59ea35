"""Snapshot messages as JSON: encoding, decoding against a declared field list, key inspection.

A snapshot message is a flat UTF-8 JSON object: ``timestamp`` as epoch seconds
(a number), then metric name -> value text.  Decoding parses every declared
field as text first and casts afterwards, so a quoted number still reaches an
integer field and one bad field never blanks the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrapelake.functions.time import EPOCH_DECIMAL

TIMESTAMP_FIELD = "timestamp"

# Declared stream types as the metric catalog names them, and the Spark type each decodes to.
STREAM_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "decimal(13,3)": T.DecimalType(13, 3)}

# A JSON number, or a string holding one: what counts as a usable snapshot time.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def encode_snapshot(timestamp: Column, values: Column) -> Column:
    """JSON text of one snapshot: ``timestamp`` first, then the values map's entries.

    ``timestamp`` is epoch seconds as a decimal (see ``epoch_decimal``), so it
    prints exactly rather than in exponent form.

    ``values`` is a map<string,string>; its entries keep their order and
    ``to_json`` escapes names and texts.
    """
    head = F.concat(F.lit('{"timestamp": '), timestamp.cast(EPOCH_DECIMAL).cast("string"))
    entries = F.to_json(values)
    tail = F.when(F.coalesce(F.size(values), F.lit(0)) > 0, F.concat(F.lit(", "), entries.substr(F.lit(2), F.length(entries))))
    return F.concat(head, F.coalesce(tail, F.lit("}")))


def payload_text(value: Column) -> Column:
    """A message payload (binary) as text, byte for byte; null stays null."""
    return value.cast("string")


# Strict JSON: Spark's parser is lenient about quotes and non-numbers unless told otherwise.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_corrupt"}


def is_object(text: Column) -> Column:
    """Whether a text is one whole JSON object; null for null.

    The parser stops where its value ends, so the text is read as the member of
    an object and of an array in an object: anything that follows it breaks one
    of the two.
    """

    def whole(before: str, after: str) -> Column:
        member = F.concat(F.lit(before), text, F.lit(after))
        return F.from_json(member, "_other string, _corrupt string", _STRICT)["_corrupt"].isNull()

    return text.rlike(r"^[ \t\r\n]*\{") & whole('{"x":', "}") & whole('{"x":[', "]}")


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object; null when the text is not one whole JSON object."""
    return F.when(is_object(text), F.json_object_keys(text))


def object_members(text: Column) -> Column:
    """Members of a JSON object as a map from name to text, without nulls; null when it is not one whole object.

    Names are kept exactly, also those that differ only in case.
    """
    members = F.from_json(text, "map<string,string>", _STRICT)
    return F.when(is_object(text), F.map_filter(members, lambda _, value: value.isNotNull()))


def json_timestamp(text: Column) -> Column:
    """The ``timestamp`` member as text when it is a number or a numeric string, else null."""
    raw = F.get_json_object(text, "$.timestamp")
    return F.when(raw.rlike(NUMERIC_TEXT), F.trim(raw))


def field_list(fields: Iterable[tuple[str, str]] | Sequence[str]) -> list[tuple[str, T.DataType]]:
    """Normalise a declared field list: names alone mean text fields; types by name or Spark type."""
    out = []
    for f in fields:
        name, kind = (f, "string") if isinstance(f, str) else f
        dtype = STREAM_TYPES[kind] if isinstance(kind, str) else kind
        out.append((name, dtype))
    return out


def snapshot_schema(metrics: Sequence, with_timestamp: bool = True) -> T.StructType:
    """The declared decoding schema: ``timestamp`` decimal(13,3), then one field per metric."""
    fields = field_list(metrics)
    head = [T.StructField(TIMESTAMP_FIELD, T.DecimalType(13, 3))] if with_timestamp else []
    return T.StructType(head + [T.StructField(n, t) for n, t in fields])


def decode_snapshot(text: Column, schema: T.StructType) -> Column:
    """Parse a message against a declared schema; one struct per message, never dropped.

    Missing keys, keys absent from the schema, malformed text, ``{}`` and null
    payloads give null fields.  Every field is read as text and then cast
    with ``try_cast``, so a quoted ``"7"`` decodes into an integer field.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    parsed = F.from_json(text, as_text)
    return F.struct(*[parsed[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields])
