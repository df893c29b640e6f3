"""Repair conversations so that their roles alternate.

A repaired conversation is empty, or an optional ``system`` turn followed by
``user`` and ``assistant`` turns in pairs.  The cheapest edits that get there
are a shortest path, found with the Viterbi algorithm from the last turn to the
first: how much the rest costs, for each state the roles so far can be in.

Long conversations are cut into fragments that many tasks work on at once.  All
but the last fragment start from a guessed cost vector.  As only differences
between its entries matter, and as these soon stop depending on the guess, a
fragment seldom has to run again when its neighbour's true vector is known; the
passes are repeated until no vector differs by more than a constant.  A last
forward pass traces the edits, taking the first letter in ASCII order wherever
several edits cost the same.

Turns need ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
ignored.  NULL turn numbers come first, turns with equal numbers are ordered by
role and text, a NULL role or text counts as one space, and a NULL ``conv_id``
is a conversation like any other.  An empty table gives empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from clickmart.llm.tables import ship_package, stored

FRAGMENT_TURNS = 4096
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
TRUNCATED = 1

# What the roles so far allow next: a start, the system turn, a user turn or an
# assistant turn came last.  A conversation may end at the start or after an
# assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The user or assistant turn that may follow each state.
_FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
# One letter for a turn's role (system, user, assistant, other) and fault (none,
# truncated, to be deleted).
_CODES = "abcdefghijkl"
_NO_GUESS = (0, 0, 0, 0)


def _level(costs: list[int]) -> tuple[int, ...]:
    return tuple(cost - min(costs) for cost in costs)


def _insertions(costs: list[int]) -> list[int]:
    """The costs if turns may be inserted first; two always suffice."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_FOLLOWS[state]]) for state, cost in enumerate(costs)]
    return costs


_END = tuple(_insertions([0, 99, 99, 0]))


@lru_cache(maxsize=None)
def _turn(code: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """The cost vector before a turn, given the one after it, and for each
    state the edits to make there and the state they lead to.  An edit is a
    letter and, for a new role, its initial."""
    role, fault = divmod(_CODES.index(code), 3)
    moves: list[list[tuple[int, str, int]]] = []
    for state in range(4):
        found = [(DELETE + after[state], "D", state)]
        if fault < 2:
            late = TRUNCATED if fault else 0
            follows = _FOLLOWS[state]
            found.append((REROLE + late + after[follows], "R", follows))
            kept = SYSTEM if role == 0 and state == START else follows if role == follows - 1 else None
            if kept is not None:
                found.append((KEEP + late + after[kept], "K", kept))
        moves.append(found)
    costs = _insertions([min(move[0] for move in found) for found in moves])
    traces = []
    for state in range(4):
        edits = ""
        while True:
            inserted = _FOLLOWS[state]
            options = [(letter, then) for cost, letter, then in moves[state] if cost == costs[state]]
            if INSERT + costs[inserted] == costs[state]:
                options.append(("I", inserted))
            letter, then = min(options)
            edits += letter + ("ua"[then - USER] if letter in "RI" else "-")
            state = then
            if letter != "I":
                break
        traces.append((edits, state))
    return _level(costs), tuple(traces)


def _backward(codes: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The cost vectors after each turn, and the one before the first turn."""
    vectors = [_level(list(after))]
    for code in reversed(codes):
        vectors.append(_turn(code, vectors[-1])[0])
    return vectors[::-1]


def _forward(codes: str, after: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """Each turn's edits, and the state behind the last turn."""
    vectors, edits = _backward(codes, after), []
    for code, vector in zip(codes, vectors[1:]):
        found, state = _turn(code, vector)[1][state]
        edits.append(found)
    return edits, state


def _last_insertions(state: int) -> str:
    """The turns to insert behind the last one."""
    edits = ""
    while state not in (START, ASSISTANT):
        state = _FOLLOWS[state]
        edits += "I" + "ua"[state - USER]
    return edits


def _with_column(name: str, kind: pa.DataType, of):
    """A task that adds the column ``of(row)`` to every row."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(name, pa.array([of(row) for row in batch.to_pylist()], kind))
    return add


def _added(df: DataFrame, name: str, kind: pa.DataType, of) -> DataFrame:
    return df.mapInArrow(_with_column(name, kind, of), StructType([*df.schema, StructField(name, from_arrow_type(kind))]))


def _visible_end(text: Column) -> Column:
    return F.rtrim(text, F.lit(" \t\n\x0b\x0c\r"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns in order, with ``position`` growing through the whole table,
    and ``fault``: blank, duplicate, truncated or NULL.

    Sorted ranges hold the table, so a long conversation spans several.  Only
    texts that occur twice in a conversation are looked up again."""
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    ranges = rows.repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "role")
    ordered = ranges.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    ordered = stored(ordered.withColumn("position", F.monotonically_increasing_id())
                     .withColumn("_text", F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)), "turns")
    seen = (ordered.groupBy(F.col("conv_id").alias("_conv"), F.col("_text").alias("_same"))
            .agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    end = _visible_end(F.col("text"))
    fault = (F.when(end == "", "blank").when(F.col("position") > F.col("_first"), "duplicate")
             .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated"))
    return (ordered.join(seen, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_text") == F.col("_same")), "left")
            .select("conv_id", "turn", "role", "text", "position", fault.alias("fault")))


def fragments(numbered: DataFrame, size: int = FRAGMENT_TURNS) -> DataFrame:
    """At most ``size`` neighbouring turns of a conversation as one row, each
    turn a letter for its role and fault."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(4)
    fault = (F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2))
    code = F.substring(F.lit(_CODES), (role - 1) * 3 + fault + 1, F.lit(1))
    cut = numbered.groupBy("conv_id", F.floor(F.col("position") / F.lit(size)).alias("fragment")).agg(
        F.min("position").alias("first"), F.array_sort(F.collect_list(F.struct("position", code.alias("code")))).alias("turns"))
    return cut.select("conv_id", "fragment", "first", F.array_join("turns.code", "").alias("codes"))


def _settled(cut: DataFrame) -> DataFrame:
    """The fragments with ``after``, the true cost vector behind each of them.
    Only fragments whose neighbour's vector has changed run again."""
    def before(row):
        return list(_backward(row["codes"], tuple(row["after"]))[0])
    neighbours = Window.partitionBy("conv_id").orderBy("fragment")
    vector = pa.list_(pa.int32())
    last = F.lead("fragment").over(neighbours).isNull()
    guess = F.when(last, F.lit(list(_level(list(_END))))).otherwise(F.lit(list(_NO_GUESS))).cast("array<int>")
    now = stored(_added(cut.withColumn("last", last).withColumn("after", guess), "before", vector, before), "fragments")
    while True:
        known = F.coalesce(F.lead("before").over(neighbours), F.col("after"))
        checked = now.withColumn("_known", known)
        if checked.where("_known != after").isEmpty():
            return now.drop("before")
        stale = checked.where("_known != after").drop("after", "before").withColumnRenamed("_known", "after")
        again = _added(stale, "before", vector, before)
        now = stored(checked.where("_known = after").drop("_known").unionByName(again), "fragments")


def _entered(settled: DataFrame) -> DataFrame:
    """The fragments with ``state``, the state they are entered in.

    Each fragment tells which state follows from each of the four it could be
    entered in; a conversation's answers are then read in order."""
    def leaves(row):
        return [_forward(row["codes"], tuple(row["after"]), state)[1] for state in range(4)]
    exits = _added(settled, "exits", pa.list_(pa.int32()), leaves)
    ahead = Window.partitionBy("conv_id").orderBy("fragment").rowsBetween(Window.unboundedPreceding, -1)
    state = F.aggregate(F.collect_list("exits").over(ahead), F.lit(START), lambda now, exits: F.get(exits, now))
    return exits.withColumn("state", state).drop("exits")


def repair_edits(numbered: DataFrame, size: int = FRAGMENT_TURNS) -> DataFrame:
    """(position, edits) for every turn: two characters an edit, a letter (Keep,
    Rerole, Delete, Insert) and the new role's initial or ``-``."""
    def trace(row):
        edits, state = _forward(row["codes"], tuple(row["after"]), row["state"])
        if row["last"]:
            edits[-1] += _last_insertions(state)
        return edits
    entered = _entered(_settled(fragments(numbered, size)))
    traced = _added(entered, "edits", pa.list_(pa.string()), trace)
    return traced.select("first", F.posexplode("edits").alias("at", "edits")).select(
        (F.col("first") + F.col("at")).alias("position"), "edits")


def repair_conversations(numbered: DataFrame, size: int = FRAGMENT_TURNS) -> DataFrame:
    """All edits in order: (conv_id, position, step, edit, role, text, fault).

    Without the deleted turns (edit ``D``) these rows are the repaired
    conversations.  Inserted turns have an empty text."""
    steps = repair_edits(numbered, size).select("position", F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"))).alias("step", "_edit"))
    edit, initial = F.substring("_edit", 1, 1), F.substring("_edit", 2, 1)
    role = F.when(initial == "u", _ROLES[USER]).when(initial == "a", _ROLES[ASSISTANT]).otherwise(F.col("role"))
    return numbered.join(steps, "position").select(
        "conv_id", "position", "step", edit.alias("edit"), role.alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"), "fault")


_SUMMARY = "conv_id BIGINT, cost BIGINT, audit STRING, repaired_sha256 STRING"


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest conversations one after the other, without holding their texts."""
    schema = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    costs = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
    current, audit, cost, digest, empty, done = None, [], 0, None, True, []
    for batch in batches:
        for row in batch.to_pylist():
            if digest is None or row["conv_id"] != current:
                if digest is not None:
                    done.append((current, cost, "".join(audit), digest.hexdigest()))
                current, audit, cost, digest, empty = row["conv_id"], [], 0, hashlib.sha256(), True
            audit.append(row["edit"])
            cost += costs[row["edit"]] + (TRUNCATED if row["edit"] in "KR" and row["fault"] == "truncated" else 0)
            if row["edit"] != "D":
                digest.update(("" if empty else "\n").encode() + f"{row['role']}:{row['text']}".encode("utf-8", "replace"))
                empty = False
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
            done = []
    if digest is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (current, cost, "".join(audit), digest.hexdigest())))], schema)


def repair_report(turns: DataFrame, conversations: DataFrame, size: int = FRAGMENT_TURNS) -> DataFrame:
    """One row for each distinct ``conv_id`` of ``conversations``: gaps in the
    turn numbers, turns by their first fault, neighbours whose roles may not
    follow each other, the cost and letters of the cheapest edits, and a digest
    of the repaired ``role:text`` lines.  A conversation without turns has
    zeros, no edits and the digest of an empty text."""
    ship_package(turns.sparkSession)
    numbered = stored(numbered_turns(turns), "numbered-turns")
    number = F.col("turn")
    faults = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == kind, F.lit(False))).alias(kind) for kind in ("blank", "duplicate", "truncated")])
    cut = fragments(numbered, size).withColumn("roles", F.translate("codes", _CODES, "sssuuuaaaxxx"))
    before = F.lag(F.substring("roles", -1, 1), 1, "").over(Window.partitionBy("conv_id").orderBy("fragment"))
    pairs = cut.select("conv_id", F.concat(before, "roles").alias("roles"))
    # Every neighbour of a turn, less those that may follow it.
    legal = sum((F.size(F.regexp_extract_all("roles", F.lit(f"({first}(?={then}))"))) for first, then in ("su", "ua", "au")), F.lit(0))
    illegal = pairs.groupBy("conv_id").agg(F.sum(F.length("roles") - 1 - legal).cast("bigint").alias("illegal"))
    edits = repair_conversations(numbered, size).repartition("conv_id").sortWithinPartitions("conv_id", "position", "step")
    digests = edits.select("conv_id", "edit", "role", "text", "fault").mapInArrow(_summaries, _SUMMARY)
    out = conversations.select("conv_id").distinct()
    for part in (faults, illegal, digests):
        part = part.withColumnRenamed("conv_id", "_conv")
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    zero = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
            for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return out.select("conv_id", *zero, F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
