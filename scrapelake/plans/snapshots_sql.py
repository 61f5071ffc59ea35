"""Reference SQL (DuckDB dialect) for the jobs in ``scrapelake.plans.snapshots``.

Stated the direct way: every sample is copied into each of the 30 ten-second
ticks whose five-minute window (T - 5 min, T] holds it.
"""

_DEDUP = """
d0 AS (SELECT * FROM metric_samples QUALIFY row_number() OVER (
        PARTITION BY metric, series_idx, ts ORDER BY ingested_at DESC, value DESC, labels IS NULL) = 1),"""

_TICKS_FROM = """
x AS (SELECT d.*, make_timestamp((ceil(epoch_us(ts) / 10000000.0)::BIGINT + k) * 10000000) AS tick
      FROM d, range(30) r(k)),
w AS (SELECT * FROM x WHERE ts > tick - INTERVAL 5 MINUTE AND ts <= tick),
l AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY tick, metric, series_idx ORDER BY ts DESC) = 1)
"""

_TICKS = _DEDUP + "d AS (SELECT * FROM d0)," + _TICKS_FROM

PERIODIC_SNAPSHOTS_SQL = (
    "WITH "
    + _TICKS
    + """
, f AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY tick, metric ORDER BY series_idx) = 1),
a AS (SELECT tick, metric, ts, value FROM f WHERE labels['job'] = 'orders-jvm')
SELECT tick, arg_min(ts, metric) AS timestamp, map_from_entries(list((metric, value) ORDER BY metric)) AS "values"
FROM a GROUP BY tick
"""
)

PERIODIC_SNAPSHOTS_BY_INSTANCE_SQL = (
    "WITH "
    + _DEDUP
    + "d AS (SELECT * FROM d0 WHERE labels['instance'] IS NOT NULL),"
    + _TICKS_FROM
    + """
, i AS (SELECT *, labels['instance'] AS instance FROM l),
f AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY tick, instance, metric ORDER BY series_idx) = 1),
a AS (SELECT tick, instance, metric, ts, value FROM f WHERE labels['job'] = 'orders-jvm')
SELECT tick, instance, arg_min(ts, metric) AS timestamp,
       map_from_entries(list((metric, value) ORDER BY metric)) AS "values"
FROM a GROUP BY tick, instance
"""
)

SNAPSHOT_ROUND_TRIP_SQL = (
    "WITH "
    + _TICKS
    + """
, f AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY tick, metric ORDER BY series_idx) = 1),
a AS (SELECT tick, metric, ts, value FROM f WHERE labels['job'] = 'orders-jvm'),
s AS (SELECT tick, arg_min(ts, metric) AS first_ts FROM a GROUP BY tick)
SELECT a.tick, a.metric,
       CAST(CAST(CAST(round(epoch_us(s.first_ts) / 1000.0) AS BIGINT) AS DECIMAL(16, 0)) * 0.001 AS DECIMAL(13, 3))
         AS timestamp, a.value
FROM a JOIN s USING (tick)
"""
)
