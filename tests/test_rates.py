"""Counter growth, latency quantiles and scrape health on small made-up series with results worked out by hand."""

import datetime as dt

import pytest

from scrapelake.operators import health, rates, rollup
from scrapelake.sources.tables import SAMPLES_SCHEMA

START = dt.datetime(2024, 3, 4, 10, tzinfo=dt.timezone.utc)


def _samples(spark, rows):
    """Rows of (metric, labels, series, seconds after 10:00, value), each delivered when it was scraped."""
    times = [START + dt.timedelta(seconds=row[3]) for row in rows]
    return spark.createDataFrame([(*row[:3], at, row[4], at) for row, at in zip(rows, times, strict=True)], SAMPLES_SCHEMA)


def test_runs_of_a_counter(spark):
    values = ["5", "5", "NaN", "8", "2", "-1", "text", "2", "0", "4"]
    rows = [("jobs_Total", None, 1, 10 * i, value) for i, value in enumerate(values)]
    rows += [("jobs_Total", None, 2, 0, "7"), ("jobs_now", None, 1, 0, "1"), ("jobs_now", None, 1, 5, "2")]
    got = rates.series_rates(_samples(spark, rows)).sort("ts").collect()
    assert [(r.run, r.seconds, r.increase) for r in got] == [(1, 10, 0), (1, 20, 3), (2, 10, 2), (2, 30, 0), (3, 10, 0), (3, 10, 4)]
    assert [r.rate for r in got] == [r.increase / r.seconds for r in got]


def _buckets(series, counts, le=("0.1", "0.5", "1.0", "+Inf")):
    labels = {"job": "web", "method": "GET", "uri": "/"} | series
    return [("b", labels | {"le": bound}, 1, at, str(n)) for at, row in counts.items() for bound, n in zip(le, row, strict=True)]


@pytest.mark.parametrize(
    "rows,expected",
    [
        # 10 requests: 2 up to 0.1, 8 up to 0.5, all up to 1.
        (_buckets({}, {0: (0, 0, 0, 0), 15: (2, 8, 10, 10)}), (10, 0.1 + 0.4 * 3 / 6, 0.5 + 0.5 * 1.5 / 2, 0.5 + 0.5 * 1.9 / 2)),
        # After a restart the counts since then are the growth.
        (_buckets({}, {0: (9, 9, 9, 9), 15: (2, 4, 4, 4)}), (4, 0.1, 0.1 + 0.4 * 1.8 / 2, 0.1 + 0.4 * 1.96 / 2)),
        # Slower than the highest finite bound.
        (_buckets({}, {0: (0, 0, 0, 0), 15: (0, 0, 1, 10)}), (10, 1.0, 1.0, 1.0)),
        (_buckets({}, {0: (0,), 15: (3,)}, le=("+Inf",)), (3, None, None, None)),
        # Two instances add up, whichever way they print a bound.
        (_buckets({"i": "a"}, {0: (0, 0), 15: (1, 1)}, le=("1", "+Inf")) + _buckets({"i": "b"}, {0: (0, 0), 15: (1, 1)}, le=("1.0", "+Inf")), (2, 0.5, 0.95, 0.99)),
    ],
)
def test_latency_quantiles(spark, rows, expected):
    got = rates.latency_quantiles(rates.bucket_growth(_samples(spark, rows), "b")).select("requests", "p50", "p95", "p99").collect()
    assert [tuple(row) for row in got] == [pytest.approx(expected)]


def test_no_quantiles_without_requests(spark):
    rows = _buckets({}, {0: (1, 1, 1, 1), 15: (1, 1, 1, 1), 3600: (1, 1, 1, 1)}) + _buckets({"uri": None}, {0: (0, 0, 0, 0), 15: (1, 1, 1, 1)})
    assert rates.latency_quantiles(rates.bucket_growth(_samples(spark, rows), "b")).count() == 0


def test_gap_over_an_hour_without_scrapes(spark):
    labels = {"job": "web"}
    rows = [("up", labels, 3, 0, "1"), ("up", None, 3, 600, "0"), ("up", labels, 3, 2 * 3600 + 60, "1"), ("up", labels, 4, 5, "1")]
    got = health.scrape_health(_samples(spark, rows)).sort("series_idx", "hour").collect()
    assert [tuple(row)[2:] for row in got] == [("web", None, 2, 0.5, 3000), ("web", None, 0, None, 3600), ("web", None, 1, 1, 60), ("web", None, 1, 1, 0)]


def test_rollup_counts_texts_but_not_in_figures(spark):
    rows = [("m", None, 1, i, value) for i, value in enumerate(["NaN", " 3 ", "x", "5", "+Inf"])] + [("m", None, 1, 3600, "x")]
    got = rollup.hourly_rollup(_samples(spark, rows)).sort("hour").collect()
    assert [tuple(row)[3:] for row in got] == [(5, 2, 3, 5, 4, "NaN", "+Inf"), (1, 0, None, None, None, "x", "x")]
