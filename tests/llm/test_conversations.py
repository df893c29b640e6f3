"""Conversation repair against a search over all edits.  The turns are made up."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from clickmart.llm.conversations import numbered_turns, repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, edits, repaired lines) by cost, then by the edits' letters."""
    seen, items = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        items.append((role, text, not end or (role, text) in seen, end not in ".!?"))
        seen.add((role, text))
    ways, done = [(0, "", 0, "", ())], set()
    while ways:
        cost, edits, at, last, lines = heapq.heappop(ways)
        if at == len(items) and last in ("", "a"):
            return cost, edits, lines
        if (at, last) in done:
            continue
        done.add((at, last))
        then = FOLLOWS[last]
        ways_on = [(cost + 2, edits + "I", at, then, (*lines, NAMES[then] + ":"))]
        if at < len(items):
            role, text, bad, late = items[at]
            ways_on.append((cost + 3, edits + "D", at + 1, last, lines))
            if not bad:
                ways_on.append((cost + 2 + late, edits + "R", at + 1, then, (*lines, f"{NAMES[then]}:{text}")))
                if role[:1] == then or (role[:1], last) == ("s", ""):
                    ways_on.append((cost + late, edits + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))
        for way in ways_on:
            heapq.heappush(ways, way)


@pytest.mark.parametrize("size", [3, 4096])
def test_cheapest_edits(spark, size):
    rng = random.Random(4)
    rows = [(conv, rng.choice([None, *range(30)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
             rng.choice(["Yes.", "No", " \n", "", "é?", "Go on!", None, f"{rng.random()}."]))
            for conv in [None, *range(25)] for _ in range(rng.randrange(1, 14))]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in repair_report(turns, turns, size).collect()}
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn is not None, turn or 0, role or " ", " " if text is None else text))
    assert set(got) == set(conversations)
    for conv, turns in conversations.items():
        cost, edits, lines = cheapest([turn[2:] for turn in sorted(turns)])
        assert (got[conv].cost, got[conv].audit) == (cost, edits)
        assert got[conv].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repaired_turns_and_counts(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 2, "user", "Hi"), (1, 3, "user", "Hi"), (1, 4, "assistant", " "), (1, 7, "assistant", "Yes.")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS position", "'x' AS fault")
    repaired = repair_conversations(numbered_turns(turns)).orderBy("position", "step").collect()
    assert [(r.edit, r.role, r.text) for r in repaired if r.edit != "D"] == [
        ("K", "system", "Be kind."), ("K", "user", "Hi"), ("K", "assistant", "Yes.")]
    report = repair_report(turns, spark.createDataFrame([(1,), (2,)], "conv_id bigint")).orderBy("conv_id").collect()
    assert tuple(report[0])[1:8] == (3, 1, 1, 1, 2, 7, "KKDDK")
    assert tuple(report[1]) == (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty, empty).count() == 0
