"""Exact copies against grouping in plain Python, with very common texts, and against reference SQL."""

import hashlib
import os
import random
import re
from collections import defaultdict

import duckdb
import pytest

from scrapelake.llm import exact_copies, jobs, jobs_sql
from tests.llm.samples import ODD_TEXTS, documents, prose


def _expected(rows):
    """Per text digest, the rows' ids."""
    groups = defaultdict(list)
    for row in rows:
        text = re.sub("[ \t-\r]+", " ", row.text or "")
        groups[hashlib.sha256(text.encode()).hexdigest()].append(row.doc_id)
    return groups


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, rng.randint(1, 40)) for _ in range(60)]
    spaced = [b.replace(" ", rng.choice(["  ", "\n", "\t "])) for b in base[:20]]
    # A third of all rows repeat one text.
    out = base + spaced + ODD_TEXTS * 2 + base[:10] + ["the same notice again"] * 60
    rng.shuffle(out)
    return out


def _check(docs):
    groups = _expected(docs.collect())
    marked = exact_copies.mark_copies(docs).collect()
    assert len(marked) == docs.count()
    kept = defaultdict(int)
    for row in marked:
        ids = groups[row.digest]
        assert row.group_size == len(ids)
        assert row.keep_id == min((i for i in ids if i is not None), default=None)
        if row.kept:
            kept[row.digest] += 1
            assert row.id == row.keep_id
    assert kept == {digest: 1 for digest in groups}
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    got = {digest: ids for digest, ids in _expected(left.collect()).items()}
    assert got == {digest: [min((i for i in ids if i is not None), default=None)] for digest, ids in groups.items()}


def test_groups_match_plain_python(spark, texts):
    _check(documents(spark, texts))


@pytest.mark.parametrize("most_common", [1, 3])
def test_result_does_not_depend_on_what_counts_as_common(spark, texts, monkeypatch, most_common):
    monkeypatch.setattr(exact_copies, "MOST_COMMON", most_common)
    _check(documents(spark, texts).repartition(5))


def test_repeated_rows_null_ids_and_clashing_names(spark):
    rows = [(2, "a b", 1), (2, "a  b", 1), (None, "a b", 1), (None, "c", 2), (None, "c", 2), (7, None, 3), (7, "", 3), (9, " ", 3)]
    _check(spark.createDataFrame(rows, "doc_id long, text string, digest int"))


def test_no_documents(spark):
    _check(documents(spark, []))


def test_job_matches_sql(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    job = jobs.exact_copy_groups(spark, tables)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{tables}/documents.parquet'")
    expected = con.execute(jobs_sql.EXACT_COPY_GROUPS_SQL)
    assert [c[0] for c in expected.description] == job.columns
    assert sorted(map(tuple, job.collect())) == sorted(expected.fetchall())
