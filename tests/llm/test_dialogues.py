"""Conversation repair against a search over all edits. All turns in here are made up for the tests."""

import random
from hashlib import md5

import pytest

from dialogue_brute import repair
from hoverpoint.llm.dialogues import cheapest_edits, judge_conversations, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place int, audit string"
RESULT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


@pytest.fixture(scope="module")
def made_up():
    """Conversations of up to 12 turns with every kind of fault."""
    rng = random.Random(5)
    roles = ["user", "assistant", "system", "tool", "", None, "user", "assistant"]
    texts = ["Hello.", "Why?", "no end", " \n\t", "", None, "Yes!  \n", "a\x1c", "Ünder. no"]
    rows = [(c, rng.choice([None, 0, *range(9)]), rng.choice(roles), rng.choice(texts)) for c in range(300) for _ in range(rng.randint(1, 12))]
    rows += [(1000, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(3000) if i % 7]
    return [*rows, (None, 1, "user", "Lost.")]


def in_order(rows):
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", md5((r[3] or "").encode()).hexdigest())
    by = {}
    for r in sorted((r for r in rows if r[0] is not None), key=key):
        by.setdefault(r[0], []).append((r[1], r[2] or "", r[3] or ""))
    return by


def test_repair_equals_search(spark, made_up):
    turns = spark.createDataFrame([(*r, 1, "x") for r in made_up], SCHEMA).repartition(5)
    got = {r.conv_id: tuple(r[c] for c in RESULT) for r in repair_report(turns).collect()}
    assert got == {c: repair(rows) for c, rows in in_order(made_up).items()}


def test_repaired_turns_alternate(spark, made_up):
    turns = spark.createDataFrame([(*r, 1, "x") for r in made_up], SCHEMA)
    said = {}
    for r in repaired_turns(turns, judge_conversations(turns)).collect():
        said.setdefault(r.conv_id, []).append((r.place, r.role))
    for rows in said.values():
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        roles = [r for _, r in rows if r != "system"]
        assert roles == ["user", "assistant"] * (len(roles) // 2) and "system" not in [r for _, r in rows[1:]]


def test_long_conversations_take_work_in_proportion():
    cost, edits = cheapest_edits("u" * 20_000 + "x" * 20_000)
    assert (cost, len(edits)) == (20_000 + 60_000, 40_000)


def test_table_without_rows(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
