"""Declared schemas of the stored monitoring tables and their readers.

Reading with a declared schema (rather than inferring it) keeps the column
types stable across files and lets Spark prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scrapelake.workspace import table_path

# One row per scraped sample; a series is (metric, series_idx).
SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
        T.StructField("series_idx", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# One row per recorded exchange with the metrics server's query API.
RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("range_start", T.TimestampType()),
        T.StructField("range_end", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# A captured message topic, in the column layout of Spark's Kafka source.
MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The server's metric list with metadata and the decoder's declared field type.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("help", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("stream_type", T.StringType()),
    ]
)

SCHEMAS = {
    "metric_samples": SAMPLES_SCHEMA,
    "api_responses": RESPONSES_SCHEMA,
    "snapshot_messages": MESSAGES_SCHEMA,
    "metric_catalog": CATALOG_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; the four monitoring tables use their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_messages")


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_catalog")
