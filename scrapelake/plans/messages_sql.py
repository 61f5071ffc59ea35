"""Reference SQL (DuckDB dialect) for the jobs in ``scrapelake.plans.messages``."""

from scrapelake.plans.history_sql import ALIGN_WIDE_OUTER_SQL

# One row per (partition, offset) with the payload as text.
_MESSAGES = """
m AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", kafka_ts, value,
             CASE WHEN value IS NOT NULL THEN decode(value) END AS t
      FROM snapshot_messages),
j AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN json_keys(t) END AS keys
      FROM m),
d AS (SELECT metric AS name FROM metric_catalog WHERE stream_type IS NOT NULL UNION SELECT 'timestamp')
"""

_NUMBER = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"

TOPIC_PAYLOAD_TEXT_SQL = """
SELECT DISTINCT ON ("partition", "offset") "partition", "offset",
       CASE WHEN value IS NOT NULL THEN decode(value) END AS payload
FROM snapshot_messages
"""

MESSAGE_VALIDATION_SQL = (
    "WITH "
    + _MESSAGES
    + f"""
, c AS (SELECT list(name) AS names FROM d)
SELECT "partition", "offset",
  CASE WHEN t IS NULL THEN 'null' WHEN keys IS NULL THEN 'malformed' WHEN len(keys) = 0 THEN 'empty'
       WHEN NOT coalesce(regexp_full_match(json_extract_string(t, '$.timestamp'), {_NUMBER}), false) THEN 'bad_timestamp'
       ELSE 'ok' END AS status,
  CAST(len(keys) AS INTEGER) AS keys,
  CAST(len(list_filter(keys, lambda k: NOT list_contains(c.names, k))) AS INTEGER) AS unknown_keys
FROM j, c
"""
)

MESSAGE_KEY_AUDIT_SQL = (
    "WITH "
    + _MESSAGES
    + """
, k AS (SELECT unnest(list_distinct(keys)) AS key FROM j WHERE keys IS NOT NULL)
SELECT key, count(*) AS messages, key IN (SELECT name FROM d) AS declared,
       CASE WHEN key NOT IN (SELECT name FROM d)
            THEN (SELECT min(name) FROM d WHERE lower(d.name) = lower(k.key)) END AS case_twin
FROM k GROUP BY key
"""
)

MESSAGE_DELIVERY_LAG_SQL = (
    "WITH "
    + _MESSAGES
    + f"""
, o AS (SELECT *, trim(json_extract_string(t, '$.timestamp')) AS ts_text FROM j WHERE keys IS NOT NULL),
s AS (SELECT "partition", "offset", kafka_ts,
             make_timestamp(CAST(round(CAST(ts_text AS DECIMAL(20, 6)) * 1000) AS BIGINT) * 1000) AS snapshot_time
      FROM o WHERE regexp_full_match(ts_text, {_NUMBER}))
SELECT "partition", "offset", snapshot_time,
       CAST(trunc((epoch_us(kafka_ts) - epoch_us(snapshot_time)) / 1000.0) AS BIGINT) AS lag_ms
FROM s
"""
)

MESSAGE_DEDUP_SQL = """
WITH m AS (SELECT DISTINCT ON ("partition", "offset") * FROM snapshot_messages WHERE value IS NOT NULL)
SELECT "partition", "offset", kafka_ts, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY value) AS copies,
         row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") AS rn
  FROM m) WHERE rn = 1
"""

SNAPSHOT_STREAM_TABLE_SQL = (
    "WITH "
    + _MESSAGES
    + f"""
, e AS (SELECT "partition", "offset", unnest(keys) AS key, t FROM j),
v AS (SELECT "partition", "offset", map_from_entries(list((key, json_extract_string(t, '$."' || key || '"')))) AS "values" FROM e
      WHERE key IN (SELECT name FROM d) AND key != 'timestamp' AND json_extract_string(t, '$."' || key || '"') IS NOT NULL GROUP BY ALL)
SELECT j."partition", j."offset",
       CASE WHEN keys IS NOT NULL AND regexp_full_match(json_extract_string(t, '$.timestamp'), {_NUMBER})
            THEN CAST(trim(json_extract_string(t, '$.timestamp')) AS DECIMAL(13, 3)) END AS timestamp,
       coalesce("values", map_from_entries([]::STRUCT(k VARCHAR, v VARCHAR)[])) AS "values"
FROM j LEFT JOIN v ON v."partition" = j."partition" AND v."offset" = j."offset"
"""
)

SNAPSHOT_ANOMALIES_SQL = (
    "WITH "
    + _MESSAGES
    + f"""
, h AS (SELECT metric, try_cast(value AS DOUBLE) AS x FROM ({ALIGN_WIDE_OUTER_SQL})),
g AS (SELECT metric, CASE WHEN min(x) = max(x) THEN min(x) ELSE avg(x) END AS mean,
             CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS deviation
      FROM h JOIN metric_catalog USING (metric) WHERE type = 'gauge' AND isfinite(x) GROUP BY metric),
e AS (SELECT "partition", "offset", unnest(keys) AS metric, t FROM j),
l AS (SELECT "partition", "offset", metric, try_cast(json_extract_string(t, '$."' || metric || '"') AS DOUBLE) AS value FROM e)
SELECT "partition", "offset", metric, value, mean, CASE WHEN deviation > 0 THEN (value - mean) / deviation END AS score
FROM l JOIN g USING (metric) WHERE isfinite(value) AND abs(value - mean) > 3 * deviation
"""
)
