"""The conversations are made up for the test."""

import random
from collections import defaultdict

from scrapelake.llm.conversations import maximal_conversations, render_conversations

SCHEMA = "conv_id long, turn int, role string, text string, extra string"


def test_only_maximal_conversations_stay(spark):
    rng = random.Random(13)
    logged = {}
    for i in range(200):
        if logged and rng.random() < 0.6:
            turns = rng.choice(list(logged.values()))[: rng.randint(1, 6)]
        else:
            turns = []
        more = [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "no", "", None, "<|im_end|>"])) for _ in range(rng.randint(0 if turns else 1, 3))]
        logged[i] = turns + more
    rows = [(i, k, *turn, "x") for i, turns in logged.items() for k, turn in enumerate(turns)]
    rows += rows[:20] + [(None, 0, "user", "lost", "x")]
    rng.shuffle(rows)
    expected = {}
    for i, turns in logged.items():
        longer = any(len(t) > len(turns) and t[: len(turns)] == turns for t in logged.values())
        if not longer and all(t != turns for j, t in logged.items() if j < i):
            expected[i] = turns
    found = defaultdict(list)
    kept = maximal_conversations(spark.createDataFrame(rows, SCHEMA))
    for row in kept.orderBy("conv_id", "place").collect():
        found[row.conv_id].append((row.role, row.text))
    assert found == expected
    parts = render_conversations(kept, turns_per_row=2).orderBy("conv_id", "part").collect()
    whole = render_conversations(kept).collect()
    assert {r.conv_id for r in whole} == set(expected)
    for row in whole:
        assert "".join(p.text for p in parts if p.conv_id == row.conv_id) == row.text
        assert row.text.count("<|im_end|>") == row.n_turns == len(expected[row.conv_id])


def test_no_conversations(spark):
    assert render_conversations(maximal_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
