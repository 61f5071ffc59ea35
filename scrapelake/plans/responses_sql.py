"""Reference SQL (DuckDB dialect) for the jobs in ``scrapelake.plans.responses``."""

# Each answer with its status, stated step by step over DuckDB's JSON functions.
_RATED = """
r AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                     THEN CAST(body AS JSON) END AS j FROM api_responses),
rated AS (SELECT *,
  CASE WHEN http_status IS NULL OR body IS NULL THEN 'no_response'
       WHEN http_status <> 200 THEN 'http_error'
       WHEN j IS NULL THEN 'malformed'
       WHEN coalesce(json_extract_string(j, '$.status') <> 'success', true) THEN 'api_error'
       WHEN json_type(j, '$.data.result') = 'ARRAY' AND json_array_length(j, '$.data.result') = 0 THEN 'empty_result'
       ELSE 'ok' END AS status
  FROM r)
"""

# Series of usable answers, one row per (answer, position), labels without __name__.
_SERIES = (
    _RATED
    + """
, u AS (SELECT * FROM rated WHERE status IN ('ok', 'empty_result') AND json_type(j, '$.data.result') = 'ARRAY'),
s AS (SELECT u.*, CAST(p.i AS INTEGER) AS series_pos, json_extract(j, '$.data.result[' || p.i || ']') AS sj
      FROM u, LATERAL (SELECT unnest(range(CAST(json_array_length(j, '$.data.result') AS BIGINT))) AS i) p),
sl AS (SELECT *, json_extract_string(sj, '$.metric.__name__') AS metric,
              map_from_entries(list_transform(
                  list_filter(json_keys(sj, '$.metric'), lambda k: k <> '__name__'),
                  lambda k: struct_pack(key := k, value := json_extract_string(sj, '$.metric."' || k || '"')))) AS labels
       FROM s)
"""
)


def _ts(text: str) -> str:
    return f"make_timestamp(CAST(round(CAST({text} AS DECIMAL(20, 6)) * 1000) AS BIGINT) * 1000)"


RESPONSE_VALIDATION_SQL = (
    "WITH "
    + _RATED
    + """
SELECT response_id, status,
       CASE WHEN status IN ('ok', 'empty_result') THEN CAST(json_array_length(j, '$.data.result') AS INTEGER) END AS series
FROM rated
"""
)

RESPONSE_LATEST_PER_REQUEST_SQL = (
    "WITH "
    + _RATED
    + """
SELECT batch_id, kind, query, range_start, range_end, CAST(count(*) AS INTEGER) AS attempts,
       arg_max(response_id, (requested_at, response_id)) FILTER (WHERE status IN ('ok', 'empty_result')) AS response_id
FROM rated GROUP BY batch_id, kind, query, range_start, range_end
"""
)

_RANGE_PAIRS = (
    _SERIES
    + f"""
, pr AS (SELECT sl.*, unnest(json_extract(sj, '$.values[*]')) AS pair FROM sl WHERE kind = 'range'),
pairs AS (SELECT response_id, requested_at, series_pos, metric, labels,
                 {_ts("json_extract_string(pair, '$[0]')")} AS ts, json_extract_string(pair, '$[1]') AS value FROM pr)
"""
)

DECODE_RANGE_RESPONSES_SQL = (
    "WITH " + _RANGE_PAIRS + "SELECT response_id, series_pos, metric, labels, ts, value FROM pairs"
)

DECODE_INSTANT_RESPONSES_SQL = (
    "WITH "
    + _SERIES
    + f"""
SELECT response_id, series_pos, batch_id, query, metric, labels,
       {_ts("json_extract_string(sj, '$.value[0]')")} AS ts, json_extract_string(sj, '$.value[1]') AS value
FROM sl WHERE kind = 'instant'
"""
)

_NAMED = """
, named AS (SELECT *, metric || '{' || coalesce(array_to_string(list_transform(list_sort(map_entries(labels)),
              lambda e: e.key || '="' || e.value || '"'), ','), '') || '}' AS series FROM pairs)
"""

RESPONSE_SAMPLES_MERGE_SQL = (
    "WITH "
    + _RANGE_PAIRS
    + _NAMED
    + """
SELECT series, ts, arg_max(metric, (requested_at, response_id)) AS metric,
       arg_max(value, (requested_at, response_id)) AS value, count(DISTINCT response_id) AS responses
FROM named GROUP BY series, ts
"""
)

HISTORY_EXPORT_FROM_RESPONSES_SQL = (
    "WITH "
    + _RANGE_PAIRS
    + _NAMED
    + """
, f AS (SELECT metric, arg_min(series, (response_id, series_pos)) AS series,
               arg_min(labels['job'], (response_id, series_pos)) AS job FROM named GROUP BY metric),
k AS (SELECT n.metric, n.ts, arg_max(n.value, (n.requested_at, n.response_id)) AS value
      FROM named n JOIN f USING (metric, series) WHERE f.job = 'orders-jvm' GROUP BY n.metric, n.ts),
m AS (SELECT metric, row_number() OVER (ORDER BY metric) AS i, count(*) OVER () AS n
      FROM (SELECT DISTINCT metric FROM k)),
t AS (SELECT DISTINCT k.ts FROM k JOIN m USING (metric) WHERE m.i = m.n),
p AS (SELECT t.ts, m.i, m.metric, k.value FROM t CROSS JOIN m LEFT JOIN k ON k.ts = t.ts AND k.metric = m.metric),
g AS (SELECT ts, max(CASE WHEN value IS NULL THEN i ELSE 0 END) AS gap FROM p GROUP BY ts)
SELECT epoch(p.ts) AS time, p.metric, CASE WHEN p.i > g.gap THEN p.value END AS value FROM p JOIN g USING (ts)
"""
)

# Expected polls as (batch_id, timestamp, metric -> value map); payloads are compared after parsing.
SNAPSHOT_PUBLISH_FROM_POLLS_SQL = (
    "WITH "
    + _SERIES
    + """
, c AS (SELECT * FROM rated WHERE kind = 'instant' AND status IN ('ok', 'empty_result')
        QUALIFY row_number() OVER (PARTITION BY batch_id, query ORDER BY requested_at DESC, response_id DESC) = 1),
e AS (SELECT sl.* FROM sl JOIN c USING (response_id) WHERE sl.series_pos = 0 AND sl.labels['job'] = 'orders-jvm')
SELECT batch_id, CAST(arg_min(json_extract_string(sj, '$.value[0]'), query) AS DECIMAL(13, 3)) AS timestamp,
       map_from_entries(list(struct_pack(key := metric, value := json_extract_string(sj, '$.value[1]')) ORDER BY metric))
         AS payload
FROM e GROUP BY batch_id
"""
)
