"""A stand-in metrics server for tests: answers range requests from recorded answers.

The fetch function treats the server url as the path of a recorded-answers
table and looks up the answer for (metric, slice bounds); requests with no
recording get a 404.
"""

import functools
import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq


@functools.lru_cache(maxsize=4)
def _recorded(path: str) -> dict:
    table = pq.read_table(path, columns=["kind", "query", "range_start", "range_end", "http_status", "body", "response_id"])
    out = {}
    for row in sorted(table.to_pylist(), key=lambda r: r["response_id"]):
        if row["kind"] != "range" or row["http_status"] != 200:
            continue
        key = (row["query"], int(row["range_start"].timestamp() * 1000), int(row["range_end"].timestamp() * 1000))
        out[key] = row["body"]
    return out


def fetch(url: str, kind: str, metric: str, start_s: Decimal, end_s: Decimal):
    answers = _recorded(url)
    body = answers.get((metric, int(start_s * 1000), int(end_s * 1000)))
    return (200, body) if body is not None else (404, '{"status":"error","error":"not recorded"}')


def flaky(url: str, kind: str, metric: str | None, start_s: Decimal | None, end_s: Decimal | None):
    """A server with two metrics, described by JSON in ``url``: which one never answers, and a folder that counts requests.

    Each request first fails in a different way: no answer, an error page, a body that is cut off.
    """
    server = json.loads(url)
    request = Path(server["folder"], f"{kind}-{metric}-{end_s}".replace("/", "_"))
    with request.open("a") as log:
        log.write("x")
        attempt = log.tell()
    if attempt < 4 or metric == server.get("broken", ""):
        return [(None, None), (503, "busy"), (200, '{"status": "success", "data"')][attempt % 3]
    if kind == "names":
        return 200, '{"status": "success", "data": ["b", "a"]}'
    labels = {"__name__": metric, "job": "web"}
    at = int(end_s)
    if kind == "instant":
        result = [{"metric": labels, "value": [at - 1, str(at)]}]
    else:
        result = [{"metric": labels, "values": [[at - 2.000001, "1"], [at, "2"]]}, {"metric": labels, "values": [[at, "9"]]}]
    return 200, json.dumps({"status": "success", "data": {"result": result}})
