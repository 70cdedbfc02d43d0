"""Conversation repair against an exhaustive search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

from mobiflow.llm import turns

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, step string, fault string"


def cheapest(symbols):
    """Least cost and audit by uniform-cost search over whole edit sequences."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, place, roles = heapq.heappop(queue)
        if place == len(symbols) and SOUND.fullmatch(roles):
            return cost, audit
        # What has been said so far must be the start of a sound conversation.
        if not any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "u", "ua")):
            continue
        if len(roles) < 2 * len(symbols) + 4:
            for role in "ua":
                heapq.heappush(queue, (cost + 2, audit + "I", place, roles + role))
        if place < len(symbols):
            initial, fault = symbols[place]
            heapq.heappush(queue, (cost + 3, audit + "D", place + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(queue, (cost + extra, audit + "K", place + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(queue, (cost + 2 + extra, audit + "R", place + 1, roles + role))
    raise AssertionError("every conversation can be repaired")


def test_cheapest_edits_match_a_search():
    rng = random.Random(7)
    for _ in range(1500):
        symbols = []
        while len(symbols) < rng.randint(0, 6):
            symbol = turns.Symbol(rng.choice("suauat"), rng.choice(["", "", "", "blank", "duplicate", "truncated"]))
            symbols += [symbol] * rng.choice([1, 1, 1, 2, 3])
        cost, choices = turns.cheapest_edits(symbols)
        assert (cost, "".join(edit for edit, _ in choices)) == cheapest(symbols)


def test_long_runs():
    symbols = [turns.Symbol("u", "")] * 5000
    cost, choices = turns.cheapest_edits(symbols)
    audit = "".join(edit for edit, _ in choices)
    assert cost == 5000 and len(audit) - audit.count("I") == 5000


# Made-up turns: an unknown role, nulls, repeats, gaps and a null conversation.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes."), (1, 4, "assistant", "Yes."),
    (2, None, None, None), (2, 3, "tool", "No end"), (2, 3, "user", " \t"),
    (None, 1, "user", "Who?"), (None, 1, "user", "Who?"),
    (3, 1, "user", "word " * 50_000 + "?"), (3, 2, "assistant", "Long \n. "),
]


@pytest.fixture(scope="module")
def said(spark):
    return spark.createDataFrame([(*turn, "x", "y") for turn in TURNS], SCHEMA).repartition(3)


def test_report_and_turns(spark, said):
    rows = {row["conv_id"]: row for row in turns.repair_report(said, spark.createDataFrame([(1,), (9,)], "conv_id long").union(said.select("conv_id"))).collect()}
    assert len(rows) == 5

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    facts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    assert [rows[1][name] for name in facts] == [2, 0, 1, 0, 1, 3, "KKKD", digest("system:Be kind.", "user:Hi?", "assistant:Yes.")]
    assert [rows[2][name] for name in facts] == [0, 2, 0, 1, 2, 9, "DDD", digest()]
    assert [rows[None][name] for name in facts] == [0, 0, 1, 0, 1, 5, "KDI", digest("user:Who?", "assistant:")]
    assert [rows[3][name] for name in facts] == [0, 0, 0, 0, 0, 0, "KK", digest(*(f"{r}:{t}" for _, _, r, t in TURNS[-2:]))]
    assert [rows[9][name] for name in facts] == [0, 0, 0, 0, 0, 0, "", digest()]
    edits = turns.repair_conversations(said)
    assert edits.count() == 4 + 3 + 3 + 2
    assert [(r["edit"], r["role"], r["text"]) for r in edits.where("conv_id is null").orderBy("step").collect()] == [
        ("K", "user", "Who?"), ("D", "user", "Who?"), ("I", "assistant", "")]


def test_no_turns(spark):
    assert turns.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
