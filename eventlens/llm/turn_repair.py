"""Cheapest repair of damaged conversations.

A sound conversation has an optional system turn, then user and assistant turns by turns. Damaged ones are
repaired with four edits: delete a turn (D), insert an empty one (I), keep one (K) or give it another role
(R). The cheapest edits are found by iterative-deepening A*: a depth-first search in ASCII order of the
edits under a rising cost bound, with a table of states that have failed. The first path that it accepts is
the cheapest, and the least in ASCII order among equally cheap ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5  # costs; CUT_OFF is added for a truncated turn that stays
ROLES = "sua"
ROLE_NAMES = {"u": "user", "a": "assistant"}
AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}  # the role that can always follow; a system turn can only open
ENDING = {"": "", "a": "", "u": "I", "s": "II"}  # inserts that complete a conversation
SEGMENT = 6
PIECE = 4096
AUDIT_SCHEMA = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class Turn(NamedTuple):
    role: str  # first letter, or ? for one that no sound conversation has
    fault: int


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with a digest of their text, which also settles their order where turn numbers repeat."""
    filled = [F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")]
    return turns.select("conv_id", "turn", *filled).withColumn("digest", F.unhex(F.md5(F.col("text").cast("binary"))))


def _code(number: Column) -> Column:
    """The role's letter and the fault in one character."""
    role = F.position(F.substring("role", 1, 1), F.lit(ROLES)) * (F.length("role") > 0).cast("int")
    return F.char(F.lit(65) + role * 4 + number)


def _turn(code: str) -> Turn:
    role, fault = divmod(ord(code) - 65, 4)
    return Turn("?sua"[role], fault)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    turns has conv_id, turn, role and text. Each turn counts for its first fault: blank (only white space),
    duplicate (same role and text as an earlier turn) or truncated (does not end with . ! or ?). gaps are
    missing turn numbers, illegal counts neighbours whose roles can't follow each other, and audit is the
    string of the cheapest edits. Null roles and texts count as a space, null turn numbers come first, and
    turns with equal numbers are taken by role and a digest of their text. Texts are not shuffled: a turn
    becomes one character of its conversation.
    """
    rows = _ordered(turns)
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = rows.select("conv_id", "turn", "role", "digest", last.alias("last"))
    # Equal turns are counted first, so a turn repeated very often stays one row.
    rows = rows.groupBy("conv_id", "turn", "role", "digest", "last").agg(F.count("*").alias("copies"))
    when = F.struct(F.col("turn").isNotNull(), "turn")
    seen = rows.groupBy(*[F.col(c).alias(f"seen_{c}") for c in ("conv_id", "role", "digest")]).agg(F.min(when).alias("first"), F.count("*").alias("n")).where("n > 1")
    same = [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in ("conv_id", "role", "digest")]
    rows = rows.join(seen, same, "left").withColumn("later", F.coalesce(when > F.col("first"), F.lit(False)))
    sound = F.when(F.col("last").isin(".", "!", "?"), F.lit(SOUND)).otherwise(F.lit(TRUNCATED))
    first = F.when(F.col("last") == "", F.lit(BLANK)).when(F.col("later"), F.lit(DUPLICATE)).otherwise(sound)
    copy = F.when(F.col("last") == "", F.lit(BLANK)).otherwise(F.lit(DUPLICATE))
    codes = F.concat(_code(first), F.repeat(_code(copy), (F.col("copies") - 1).cast("int")))
    pieces = rows.select("conv_id", "turn", "role", "digest", codes.alias("codes")).groupBy("conv_id", F.floor(F.col("turn") / PIECE).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(0)).alias("turn"), "role", "digest", "codes"))), lambda x: x.codes), "").alias("codes"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("numbers"))
    whole = pieces.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col("piece").isNotNull().alias("known"), F.coalesce("piece", F.lit(0)).alias("piece"), "codes"))), lambda x: x.codes), "").alias("codes"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps"))

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([audit_turns([_turn(c) for c in codes]) for codes in batch.codes], columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])
            found.insert(0, "gaps", batch.gaps.to_numpy())
            found.insert(0, "conv_id", batch.conv_id.to_numpy())
            yield found

    # Dealt out by number: the codes are small, so Spark would put the search of very many into one task.
    tasks = turns.sparkSession.sparkContext.defaultParallelism
    return whole.repartition(tasks, "conv_id").mapInPandas(audit, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps long, {AUDIT_SCHEMA}")


def audit_turns(turns: list[Turn]) -> tuple[int, int, int, int, int, str]:
    """Counts of blank, duplicate and truncated turns and of illegal neighbours, then cost and edits of the repair."""
    faults = [sum(t.fault == f for t in turns) for f in (BLANK, DUPLICATE, TRUNCATED)]
    illegal = sum(a.role + b.role not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return *faults, illegal, *cheapest_edits(turns)


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The cost and the edits of the cheapest repair.

    Long conversations are searched in segments, once for each role that may stand before and after, so the
    time grows with their length and not with its square. A segment's edits end with one that uses up a
    turn, so none is the start of another and comparing them piece by piece compares the whole.
    """
    found = [_paths(tuple(turns[i : i + SEGMENT]), i == 0) for i in range(0, len(turns), SEGMENT)]
    left = [{role: INSERT * len(edits) for role, edits in ENDING.items()}]  # cheapest cost from a segment's start on
    for paths in reversed(found):
        costs: dict[str, int] = {}
        for (before, after), (cost, _) in paths.items():
            costs[before] = min(costs.get(before, cost + left[-1][after]), cost + left[-1][after])
        left.append(costs)
    left.reverse()
    role, audit = "", []
    for number, paths in enumerate(found):
        best = [(edits, after) for (before, after), (cost, edits) in paths.items() if before == role and cost + left[number + 1][after] == left[number][role]]
        last = number + 1 == len(found)
        edits, role = min(best, key=lambda x: x[0] + ENDING[x[1]] if last else x[0])
        audit.append(edits)
    return left[0][""], "".join(audit) + ENDING[role]


@lru_cache(maxsize=1 << 16)
def _paths(turns: tuple[Turn, ...], first: bool) -> dict[tuple[str, str], tuple[int, str]]:
    """The cheapest edits of a segment for each role before and after it; many conversations have equal segments."""
    befores = [""] if first else list(AFTER)
    return {(before, after): path for before in befores for after in AFTER if (path := search(turns, before, after))}


def search(turns: tuple[Turn, ...], before: str, after: str) -> tuple[int, str] | None:
    """The cheapest edits that lead from the role before these turns to the role after them, if there are any."""
    if after == "" and before != "" or after == "s" and before != "s" and (before != "" or all(t.role != "s" or t.fault in (BLANK, DUPLICATE) for t in turns)):
        return None
    least = [0]  # cost that the turns from each place on have at least
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE if turn.fault else 0))
    least.reverse()
    bound = least[0]
    while True:
        failed: dict[tuple[int, str], int] = {}  # the most that was left to spend in a state without success
        edits: list[str] = []
        beyond = _descend(turns, 0, before, after, bound, least, failed, edits)
        if beyond == 0:
            return bound, "".join(reversed(edits))
        bound += beyond


def _descend(turns: tuple[Turn, ...], place: int, role: str, goal: str, budget: int, least: list[int], failed: dict, edits: list[str]) -> int:
    """Zero if the goal is in reach of the budget, with the edits last to first; else what it lacks at least."""
    if least[place] > budget:
        return least[place] - budget
    if place == len(turns):
        return 0 if role == goal else 1 << 30
    if failed.get((place, role), (-1, 0))[0] >= budget:
        spent, lack = failed[place, role]
        return lack + spent - budget
    turn, following = turns[place], AFTER[role]
    options = [("D", DELETE, place + 1, role), ("I", INSERT, place, following)]
    if turn.fault not in (BLANK, DUPLICATE):
        extra = CUT_OFF if turn.fault == TRUNCATED else 0
        if turn.role == following or turn.role == "s" and role == "":
            options.append(("K", extra, place + 1, turn.role))
        options.append(("R", REROLE + extra, place + 1, following))
    lack = 1 << 30
    for edit, cost, then, role_then in options:
        beyond = cost - budget if cost > budget else _descend(turns, then, role_then, goal, budget - cost, least, failed, edits)
        if beyond == 0:
            edits.append(edit)
            return 0
        lack = min(lack, beyond)
    failed[place, role] = budget, lack
    return lack


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that the edits of audits leave: conv_id, place (from 1), role and text.

    turns is what audit_conversations() was given. Inserted turns have no text.
    """

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for conversation, rows in _repaired(batches):
            yield pd.DataFrame([(conversation, *row) for row in rows], columns=["conv_id", "place", "role", "text"])

    return _with_audits(turns, audits).mapInPandas(repair, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string")


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation, its turns written as role:text and joined by line feeds.

    A digest has to see a conversation in order, so one task reads it, turn by turn and without holding it.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, hashlib.sha256()
        for conversation, rows in _repaired(batches):
            if current is not None and conversation != current:
                yield pd.DataFrame({"conv_id": [current], "repaired_sha256": [state.hexdigest()]})
                state = hashlib.sha256()
            current = conversation
            for place, role, text in rows:
                state.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
        if current is not None:
            yield pd.DataFrame({"conv_id": [current], "repaired_sha256": [state.hexdigest()]})

    return _with_audits(turns, audits).mapInPandas(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's edits, then its turns in order, next to one another in one partition."""
    edits = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(b"").alias("digest"))
    rows = _ordered(turns).select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"), "role", "text", "digest")
    return edits.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest").select("conv_id", "kind", "role", "text")


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[object, list[tuple[int, str, str]]]]:
    """Stretches of repaired turns (place, role, text) with their conversation, in order; some are empty."""
    current, edits, at, place, before = None, "", 0, 0, ""

    def inserted(rows: list) -> None:
        nonlocal at, place, before
        while at < len(edits) and edits[at] == "I":
            at, place, before = at + 1, place + 1, AFTER[before]
            rows.append((place, ROLE_NAMES[before], ""))

    for batch in batches:
        rows: list[tuple[int, str, str]] = []
        for conversation, kind, role, text in zip(batch.conv_id.tolist(), batch.kind, batch.role, batch.text):
            if kind == 0:
                if current is not None:
                    yield current, rows
                current, edits, at, place, before, rows = conversation, text, 0, 0, "", []
                inserted(rows)
                continue
            edit, at = edits[at], at + 1
            if edit != "D":
                place, before = place + 1, role[0] if edit == "K" else AFTER[before]
                rows.append((place, role if edit == "K" else ROLE_NAMES[before], text))
            inserted(rows)
        if current is not None:
            yield current, rows
