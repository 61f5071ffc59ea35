from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scrapelake.llm.mixing import mix_sources, plan_copies

WEIGHTS = [3, 1, 2]


def filled(sizes, total, most):
    """Targets by handing out what is left again and again."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: WEIGHTS[k % 3] for k, n in enumerate(names)}
    full = set()
    while True:
        rest = total - sum(most * sizes[n] for n in full)
        targets = {n: most * sizes[n] if n in full else rest * weight[n] / sum(weight[m] for m in names if m not in full) for n in names}
        over = {n for n in names if n not in full and targets[n] > most * sizes[n]}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("fan_in", [20_000, 5])
def test_sources_reach_their_targets_within_a_document(spark, fan_in):
    rows = [(i, "w " * (i * 37 % 60), ["big", "big", "big", "Ab", "ab", None, "tiny"][i % 7 if i % 70 else 6]) for i in range(700)]
    rows += [(1000, None, "nulls only"), (1001, "", "nulls only"), (None, "a b c", "ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = plan_copies(docs, WEIGHTS, 1.5, 2, fan_in=fan_in)
    found = plan.collect()
    assert sorted(found, key=repr) == sorted(plan_copies(docs.repartition(7), WEIGHTS, 1.5, 2, fan_in=fan_in).collect(), key=repr)
    sizes, taken = defaultdict(int), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = filled(sizes, 1.5 * sum(sizes.values()), 2)
    assert len(found) == len(rows)
    for row in found:
        assert (row.source_size, row.target) == (sizes[row.source], pytest.approx(targets[row.source]))
        assert 0 <= row.copies <= 2
        taken[row.source] += row.copies * row["size"]
    assert all(abs(taken[s] - targets[s]) < 60 for s in sizes)
    mixed = mix_sources(docs, WEIGHTS, 1.5, 2, fan_in=fan_in)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.id: r.copies for r in found if r.copies})


def test_copies_match_their_rate_on_average(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9 + 1).cast("int")).alias("text"), F.lit("s").alias("source"))
    total = Counter()
    for seed in range(12):
        for row in plan_copies(docs, [1], 1.3, 2, seed=seed).collect():
            total[row["size"]] += row.copies
    assert all(abs(n / (12 * 400 / 9) - 1.3) < 0.08 for n in total.values())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert plan_copies(docs, [1], 1.5, 2).count() == 0
