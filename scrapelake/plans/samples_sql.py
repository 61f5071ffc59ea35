"""Reference SQL (DuckDB dialect) for the jobs in ``scrapelake.plans.samples``."""

# Repeats of one sample resolved to the latest delivery, then the greatest text.
_DEDUP = """
d AS (SELECT * FROM metric_samples QUALIFY row_number() OVER (
        PARTITION BY metric, series_idx, ts ORDER BY ingested_at DESC, value DESC, labels IS NULL) = 1)
"""

TIME_RANGE_WINDOW_SQL = """
SELECT s.* FROM metric_samples s
WHERE s.ts BETWEEN (SELECT max(ts) FROM metric_samples) - INTERVAL 1 DAY AND (SELECT max(ts) FROM metric_samples)
"""

FIRST_SERIES_SQL = """
SELECT * FROM metric_samples
QUALIFY series_idx = min(series_idx) OVER (PARTITION BY metric)
"""

JOB_FILTER_SQL = "SELECT * FROM metric_samples WHERE labels['job'] = 'orders-jvm'"

RANGE_SCAN_SQL = (
    "WITH "
    + _DEDUP
    + """
SELECT metric, labels, series_idx, ts, value FROM d
WHERE metric IN ('up', 'process_cpu_seconds_total', 'http_server_requests_seconds_bucket')
  AND ts BETWEEN (SELECT max(ts) FROM metric_samples) - INTERVAL 6 HOUR AND (SELECT max(ts) FROM metric_samples)
"""
)

INSTANT_SCAN_SQL = (
    "WITH "
    + _DEDUP
    + """
, w AS (SELECT * FROM d WHERE ts > (SELECT max(ts) FROM metric_samples) - INTERVAL 5 MINUTE
                          AND ts <= (SELECT max(ts) FROM metric_samples))
SELECT metric, series_idx, labels, ts, value FROM w
QUALIFY row_number() OVER (PARTITION BY metric, series_idx ORDER BY ts DESC) = 1
"""
)

CURRENT_SNAPSHOT_SQL = (
    "WITH "
    + _DEDUP
    + """
, w AS (SELECT * FROM d WHERE ts > (SELECT max(ts) FROM metric_samples) - INTERVAL 5 MINUTE
                          AND ts <= (SELECT max(ts) FROM metric_samples)),
l AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY metric, series_idx ORDER BY ts DESC) = 1),
f AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY metric ORDER BY series_idx) = 1),
a AS (SELECT metric, value, ts FROM f WHERE labels['job'] = 'orders-jvm')
SELECT metric, value, (SELECT ts FROM a ORDER BY metric LIMIT 1) AS timestamp FROM a
"""
)

SAMPLE_DEDUP_SQL = """
SELECT metric, series_idx, ts, labels, value, ingested_at, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY metric, series_idx, ts) AS copies,
         row_number() OVER (PARTITION BY metric, series_idx, ts ORDER BY ingested_at DESC, value DESC, labels IS NULL) AS rn
  FROM metric_samples) WHERE rn = 1
"""

SAMPLE_VALUES_NUMERIC_SQL = (
    "WITH "
    + _DEDUP
    + r"""
, t AS (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS tv FROM d)
SELECT metric, series_idx, ts, value,
  CASE WHEN lower(tv) = 'nan' THEN 'NaN'::DOUBLE
       WHEN lower(tv) IN ('inf', '+inf') THEN 'Infinity'::DOUBLE
       WHEN lower(tv) = '-inf' THEN '-Infinity'::DOUBLE
       WHEN regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tv AS DOUBLE)
  END AS value_num
FROM t
"""
)

TARGET_DOWN_TIMES_SQL = (
    "WITH "
    + _DEDUP
    + """
SELECT series_idx, ts, labels['job'] AS job, labels['instance'] AS instance FROM d
WHERE metric = 'up' AND value = '0'
"""
)

PROCESS_RESTARTS_SQL = (
    "WITH "
    + _DEDUP
    + """
, s AS (SELECT series_idx, ts, labels['instance'] AS instance, TRY_CAST(value AS DOUBLE) AS v,
               lag(TRY_CAST(value AS DOUBLE)) OVER (PARTITION BY series_idx ORDER BY ts) AS p
        FROM d WHERE metric = 'process_start_time_seconds')
SELECT series_idx, ts, instance, p AS previous_start, v AS new_start FROM s WHERE p IS NOT NULL AND p <> v
"""
)

SCRAPE_GAP_REPORT_SQL = (
    "WITH "
    + _DEDUP
    + """
, s AS (SELECT series_idx, ts, labels['instance'] AS instance,
               lead(ts) OVER (PARTITION BY series_idx ORDER BY ts) AS nxt
        FROM d WHERE metric = 'up')
SELECT series_idx, ts AS gap_start, nxt AS gap_end, instance, (epoch_us(nxt) - epoch_us(ts)) / 1e6 AS seconds
FROM s WHERE nxt IS NOT NULL AND (epoch_us(nxt) - epoch_us(ts)) > 30000000
"""
)

SERIES_INVENTORY_SQL = """
WITH f AS (SELECT * FROM metric_samples QUALIFY row_number() OVER (
             PARTITION BY metric, series_idx ORDER BY ts, ingested_at DESC) = 1),
a AS (SELECT metric, series_idx, min(ts) AS first_ts, max(ts) AS last_ts,
             count(DISTINCT ts) AS samples, count(*) AS rows FROM metric_samples GROUP BY ALL)
SELECT a.metric, a.series_idx, f.labels, f.labels['job'] AS job, f.labels['instance'] AS instance,
       a.first_ts, a.last_ts, a.samples, a.rows
FROM a JOIN f USING (metric, series_idx)
"""

METRIC_CATALOG_LIST_SQL = """
SELECT metric, CAST(row_number() OVER (ORDER BY metric) AS INTEGER) AS position
FROM (SELECT DISTINCT metric FROM metric_samples)
"""

CATALOG_COVERAGE_SQL = """
WITH s AS (SELECT metric, count(DISTINCT series_idx) AS series, count(DISTINCT (series_idx, ts)) AS sample_times
           FROM metric_samples GROUP BY metric)
SELECT coalesce(c.metric, s.metric) AS metric, c.metric IS NOT NULL AS in_catalog,
       coalesce(c.stream_type IS NOT NULL, false) AS declared,
       coalesce(s.series, 0) AS series, coalesce(s.sample_times, 0) AS sample_times
FROM metric_catalog c FULL OUTER JOIN s ON c.metric = s.metric
"""

METRIC_NAME_CLASHES_SQL = """
WITH n AS (SELECT metric FROM metric_samples UNION SELECT metric FROM metric_catalog),
g AS (SELECT metric, lower(metric) AS folded, CAST(count(*) OVER (PARTITION BY lower(metric)) AS INTEGER) AS names
      FROM n WHERE metric IS NOT NULL)
SELECT * FROM g WHERE names >= 2
"""

SAMPLE_STORE_UPSERT_SQL = "WITH " + _DEDUP + "SELECT metric, series_idx, ts, labels, value, ingested_at FROM d"

# Value texts read as numbers: null for other texts.
_NUMBERS = """
v AS (SELECT * REPLACE (trim(value, ' \t\n\r\x0B\f') AS value), value AS text FROM d),
x AS (SELECT * EXCLUDE (value), CASE WHEN lower(value) = 'nan' THEN 'nan'::DOUBLE
        WHEN lower(value) IN ('inf', '+inf') THEN 'inf'::DOUBLE WHEN lower(value) = '-inf' THEN '-inf'::DOUBLE
        WHEN regexp_full_match(value, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(value AS DOUBLE) END AS x FROM v)
"""

SAMPLE_HOURLY_ROLLUP_SQL = (
    "WITH " + _DEDUP + "," + _NUMBERS
    + """
SELECT metric, series_idx, date_trunc('hour', ts) AS hour, count(*) AS samples, count(x) FILTER (isfinite(x)) AS numbers,
       min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value,
       avg(x) FILTER (isfinite(x)) AS mean_value, min_by(text, ts) AS first_value, max_by(text, ts) AS last_value
FROM x GROUP BY ALL
"""
)

SERIES_RATES_SQL = (
    "WITH " + _DEDUP + "," + _NUMBERS
    + """
, c AS (SELECT metric, series_idx, ts, x, lag(x) OVER s AS was, lag(ts) OVER s AS since FROM x
        WHERE regexp_matches(lower(metric), '(_total|_count|_sum|_bucket)$') AND isfinite(x) AND x >= 0
        WINDOW s AS (PARTITION BY metric, series_idx ORDER BY ts)),
r AS (SELECT metric, series_idx, ts, (1 + sum(CASE WHEN x < was THEN 1 ELSE 0 END) OVER (
             PARTITION BY metric, series_idx ORDER BY ts))::INT AS run,
             (epoch_us(ts) - epoch_us(since)) / 1e6 AS seconds, CASE WHEN x < was THEN x ELSE x - was END AS increase FROM c)
SELECT *, increase / seconds AS rate FROM r WHERE seconds IS NOT NULL
"""
)

SCRAPE_HEALTH_SUMMARY_SQL = (
    "WITH " + _DEDUP
    + """
, u AS (SELECT series_idx, ts, value, lead(ts) OVER (PARTITION BY series_idx ORDER BY ts) AS following FROM d WHERE metric = 'up'),
l AS (SELECT series_idx, max(labels['job']) AS job, max(labels['instance']) AS instance
      FROM metric_samples WHERE metric = 'up' GROUP BY series_idx),
h AS (SELECT series_idx, unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS hour
      FROM u GROUP BY series_idx),
s AS (SELECT h.series_idx, hour, count(u.ts) AS scrapes, avg(CASE WHEN value = '1' THEN 1.0 WHEN value IS NOT NULL THEN 0 END) AS up_share
      FROM h LEFT JOIN u ON u.series_idx = h.series_idx AND date_trunc('hour', u.ts) = hour GROUP BY ALL),
g AS (SELECT h.series_idx, hour, max(epoch_us(least(following, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, hour))) / 1e6 AS gap
      FROM h JOIN u ON u.series_idx = h.series_idx AND ts < hour + INTERVAL 1 HOUR AND following > hour GROUP BY ALL)
SELECT series_idx, hour, job, instance, scrapes, up_share, coalesce(gap, 0) AS longest_gap_seconds
FROM s JOIN l USING (series_idx) LEFT JOIN g USING (series_idx, hour)
"""
)

REQUEST_LATENCY_QUANTILES_SQL = (
    "WITH "
    + _DEDUP.replace("metric, series_idx, ts ORDER", "metric, labels, ts ORDER")
    + "," + _NUMBERS
    + """
, b AS (SELECT labels, labels['job'] AS job, labels['method'] AS method, labels['uri'] AS uri, date_trunc('hour', ts) AS hour,
             try_cast(labels['le'] AS DOUBLE) AS le, x, lag(x) OVER (PARTITION BY labels ORDER BY ts) AS was FROM x
        WHERE metric = 'http_server_requests_seconds_bucket' AND isfinite(x) AND x >= 0),
n AS (SELECT job, method, uri, hour, le, coalesce(sum(CASE WHEN x < was THEN x ELSE x - was END), 0) AS n FROM b
      WHERE job IS NOT NULL AND method IS NOT NULL AND uri IS NOT NULL AND le IS NOT NULL GROUP BY ALL),
q AS (SELECT *, max(n) FILTER (isinf(le)) OVER g AS requests, max(le) FILTER (isfinite(le)) OVER g AS highest,
             lag(le, 1, 0) OVER (g ORDER BY le) AS lo, lag(n, 1, 0) OVER (g ORDER BY le) AS below
      FROM n WINDOW g AS (PARTITION BY job, method, uri, hour)),
p AS (SELECT q.*, share, CASE WHEN isinf(le) THEN highest ELSE lo + (le - lo) * (share * requests - below) / (n - below) END AS value
      FROM q, (VALUES (0.5::DOUBLE), (0.95), (0.99)) s(share) WHERE requests > 0 AND n >= share * requests)
SELECT job, method, uri, hour, any_value(requests) AS requests, min_by(value, le) FILTER (share = 0.5) AS p50,
       min_by(value, le) FILTER (share = 0.95) AS p95, min_by(value, le) FILTER (share = 0.99) AS p99
FROM p GROUP BY ALL
"""
)
