"""Reference SQL (DuckDB dialect) for the history export jobs.

Each constant states, over the stored tables registered as views under their
own names, what the job of the same name in ``scrapelake.plans.history``
returns.  The tests run both and compare the rows.  The chain rule is stated
here the slow, obvious way: every (time, metric) pair is formed and the cell
is kept only when no later metric is missing at that time.
"""

# Deduplicated samples of the trailing day ending at the latest sample.
_WINDOW = """
WITH e AS (SELECT max(ts) AS end_ts FROM metric_samples),
w AS (SELECT s.* FROM metric_samples s, e WHERE s.ts BETWEEN e.end_ts - INTERVAL 1 DAY AND e.end_ts),
d AS (SELECT * FROM w QUALIFY row_number() OVER (
        PARTITION BY metric, series_idx, ts ORDER BY ingested_at DESC, value DESC, labels IS NULL) = 1),
f AS (SELECT metric, min(series_idx) AS series_idx FROM w GROUP BY metric)
"""


def _kept(job: str) -> str:
    return f"""
, k AS (SELECT d.metric, d.ts, d.value FROM d JOIN f USING (metric, series_idx)
        WHERE d.labels['job'] = '{job}'),
m AS (SELECT metric, row_number() OVER (ORDER BY metric) AS i, count(*) OVER () AS n
      FROM (SELECT DISTINCT metric FROM k))
"""


_CHAIN_LONG = """
, t AS (SELECT DISTINCT k.ts FROM k JOIN m USING (metric) WHERE m.i = m.n),
p AS (SELECT t.ts, m.i, m.metric, k.value FROM t CROSS JOIN m
      LEFT JOIN k ON k.ts = t.ts AND k.metric = m.metric),
g AS (SELECT ts, max(CASE WHEN value IS NULL THEN i ELSE 0 END) AS gap FROM p GROUP BY ts),
chain AS (SELECT epoch(p.ts) AS time, p.metric, CASE WHEN p.i > g.gap THEN p.value END AS value
          FROM p JOIN g USING (ts))
"""

_OUTER_LONG = """
, t AS (SELECT DISTINCT ts FROM k),
outer_rows AS (SELECT epoch(t.ts) AS time, m.metric, k.value FROM t CROSS JOIN m
               LEFT JOIN k ON k.ts = t.ts AND k.metric = m.metric)
"""

HISTORY_EXPORT_SQL = _WINDOW + _kept("orders-jvm") + _CHAIN_LONG + "SELECT time, metric, value FROM chain"

HISTORY_CSV_READ_BACK_SQL = HISTORY_EXPORT_SQL

ALIGN_WIDE_OUTER_SQL = _WINDOW + _kept("orders-jvm") + _OUTER_LONG + "SELECT time, metric, value FROM outer_rows"

HISTORY_EXPORT_OUTER_CSV_SQL = ALIGN_WIDE_OUTER_SQL

ALIGN_WIDE_CHAIN_SQL = (
    _WINDOW
    + _kept("billing-jvm")
    + _CHAIN_LONG
    + "SELECT * FROM (PIVOT chain ON metric USING first(value) GROUP BY time)"
)

SERIES_TABLE_SQL = """
WITH s AS (SELECT * FROM metric_samples WHERE metric = 'process_cpu_seconds_total'),
d AS (SELECT * FROM s WHERE series_idx = (SELECT min(series_idx) FROM s)
      QUALIFY row_number() OVER (PARTITION BY ts ORDER BY ingested_at DESC, value DESC, labels IS NULL) = 1)
SELECT epoch(ts) AS time, value AS process_cpu_seconds_total FROM d
"""

ATTACH_SERIES_SQL = """
WITH a AS (SELECT * FROM metric_samples WHERE metric = 'jvm_threads_current'),
b AS (SELECT * FROM metric_samples WHERE metric = 'up'),
da AS (SELECT * FROM a WHERE series_idx = (SELECT min(series_idx) FROM a)
       QUALIFY row_number() OVER (PARTITION BY ts ORDER BY ingested_at DESC, value DESC, labels IS NULL) = 1),
db AS (SELECT * FROM b WHERE series_idx = (SELECT min(series_idx) FROM b)
       QUALIFY row_number() OVER (PARTITION BY ts ORDER BY ingested_at DESC, value DESC, labels IS NULL) = 1)
SELECT epoch(db.ts) AS time, da.value AS jvm_threads_current, db.value AS up
FROM da RIGHT JOIN db ON da.ts = db.ts
"""


def _grouped_chain(group: str, where: str) -> str:
    return f"""
WITH e AS (SELECT max(ts) AS end_ts FROM metric_samples),
w AS (SELECT s.*, s.labels['{group}'] AS grp FROM metric_samples s, e
      WHERE s.ts BETWEEN e.end_ts - INTERVAL 1 DAY AND e.end_ts AND {where}),
f AS (SELECT grp, metric, min(series_idx) AS series_idx FROM w WHERE grp IS NOT NULL GROUP BY grp, metric),
d AS (SELECT w.* FROM w JOIN f USING (grp, metric, series_idx)
      QUALIFY row_number() OVER (PARTITION BY w.metric, w.series_idx, w.ts
                                 ORDER BY w.ingested_at DESC, w.value DESC, w.labels IS NULL) = 1),
k AS (SELECT grp, metric, ts, value FROM d WHERE labels['{group}'] IS NOT NULL),
m AS (SELECT grp, metric, row_number() OVER (PARTITION BY grp ORDER BY metric) AS i,
             count(*) OVER (PARTITION BY grp) AS n FROM (SELECT DISTINCT grp, metric FROM k)),
t AS (SELECT DISTINCT k.grp, k.ts FROM k JOIN m USING (grp, metric) WHERE m.i = m.n),
p AS (SELECT t.grp, t.ts, m.i, m.metric, k.value FROM t JOIN m USING (grp)
      LEFT JOIN k ON k.grp = t.grp AND k.ts = t.ts AND k.metric = m.metric),
g AS (SELECT grp, ts, max(CASE WHEN value IS NULL THEN i ELSE 0 END) AS gap FROM p GROUP BY grp, ts)
SELECT p.grp AS {group}, epoch(p.ts) AS time, p.metric, p.value
FROM p JOIN g USING (grp, ts) WHERE p.i > g.gap
"""


HISTORY_EXPORT_PER_JOB_SQL = _grouped_chain("job", "TRUE")

HISTORY_EXPORT_PER_INSTANCE_SQL = _grouped_chain("instance", "s.labels['job'] = 'orders-jvm'")

STREAM_SCHEMA_FROM_HISTORY_SQL = (
    _WINDOW
    + _kept("orders-jvm")
    + """
SELECT 0 AS position, 'timestamp' AS field, 'decimal(13,3)' AS data_type
UNION ALL SELECT CAST(i AS INTEGER), metric, 'string' FROM m
"""
)

EXPORT_METRIC_SELECTION_SQL = """
WITH e AS (SELECT max(ts) AS end_ts FROM metric_samples),
w AS (SELECT s.* FROM metric_samples s, e WHERE s.ts BETWEEN e.end_ts - INTERVAL 1 DAY AND e.end_ts),
ser AS (SELECT metric, series_idx, max(labels['job']) AS job,
               bool_or(coalesce(labels['job'] = 'orders-jvm', false)) AS is_job
        FROM w GROUP BY metric, series_idx),
f AS (SELECT * FROM ser QUALIFY row_number() OVER (PARTITION BY metric ORDER BY series_idx) = 1)
SELECT f.metric, f.series_idx, f.job AS first_job,
       CASE WHEN f.job = 'orders-jvm' THEN 'kept' WHEN f.job IS NULL THEN 'no_job_label' ELSE 'other_job' END AS reason,
       (SELECT count(*) FROM ser WHERE ser.metric = f.metric AND ser.is_job) AS job_series
FROM f
"""
