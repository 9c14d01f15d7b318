"""The conversation repair against trying all edits. Conversations are made up for the test."""

import hashlib
import heapq
import random
import re

from eventlens.llm import turn_repair
from eventlens.llm.turn_repair import BLANK, DUPLICATE, SOUND, TRUNCATED, Turn, cheapest_edits

SPACE = " \t\n\x0b\x0c\r"


def brute_force(turns):
    """The least (cost, edits) over all edits, tried in that order, whose roles form a sound conversation."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, place, roles = heapq.heappop(queue)
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 5, edits + "I", place, roles + role))
        if place < len(turns):
            turn = turns[place]
            heapq.heappush(queue, (cost + 2, edits + "D", place + 1, roles))
            if turn.fault not in (BLANK, DUPLICATE):
                extra = 5 * (turn.fault == TRUNCATED)
                heapq.heappush(queue, (cost + extra, edits + "K", place + 1, roles + turn.role))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 1, edits + "R", place + 1, roles + role))


def random_turns(count, rng):
    return [Turn(rng.choice("sua?uaua"), rng.choice([SOUND] * 5 + [BLANK, DUPLICATE, TRUNCATED])) for _ in range(count)]


def test_edits_equal_trying_all(monkeypatch):
    rng = random.Random(5)
    for segment in (6, 1, 2, 3):  # also with borders between segments everywhere
        monkeypatch.setattr(turn_repair, "SEGMENT", segment)
        turn_repair._paths.cache_clear()
        for _ in range(150):
            turns = random_turns(rng.randrange(7), rng)
            assert cheapest_edits(turns) == brute_force(turns), turns


def test_long_conversations_take_time_in_proportion():
    turns = random_turns(20_000, random.Random(6))
    cost, edits = cheapest_edits(turns)
    assert len(edits) - edits.count("I") == 20_000
    assert cost >= 2 * sum(t.fault != SOUND for t in turns)


def model(rows):
    """Audit and repaired text of one conversation from its (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0, r or " " if r is None else r, hashlib.md5((" " if x is None else x).encode()).digest(), " " if x is None else x) for t, r, x in rows))
    seen, turns = set(), []
    for _, _, role, _, text in rows:
        end = text.rstrip(SPACE)
        fault = BLANK if not end else DUPLICATE if (role, text) in seen else SOUND if end[-1] in ".!?" else TRUNCATED
        seen.add((role, text))
        turns.append(Turn(role[:1] if role[:1] in ("s", "u", "a") else "?", fault))
    cost, edits = brute_force(turns)
    lines, left, before = [], iter(rows), "a"
    for edit in edits:
        row = next(left) if edit != "I" else None
        if edit == "D":
            continue
        before = row[2][0] if edit == "K" else "a" if before == "u" else "u"
        lines.append(f"{row[2] if edit == 'K' else {'u': 'user', 'a': 'assistant'}[before]}:{row[4] if row else ''}")
    numbers = [r[1] for r in rows if r[0]]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a.role + b.role not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *(sum(t.fault == f for t in turns) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_conversations_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "PIECE", 3)
    rng = random.Random(7)
    texts = ["Yes.", "Yes.", "No!", "Why?  \n", "cut", "", None, " \t", "é.", "\u2003", "Yes.\x85"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    rows = [(c, rng.choice([None, 0, 1, 2, 3, 4, 5, 6, 9]), rng.choice(roles), rng.choice(texts)) for c in range(60) for _ in range(rng.randrange(1, 8))]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, audit string").repartition(6)
    audits = turn_repair.audit_conversations(turns).checkpoint()
    found = audits.join(turn_repair.repaired_digests(turns, audits), "conv_id").collect()
    expected = {c: model([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert {r.conv_id: tuple(r)[1:] for r in found} == expected

    repaired = turn_repair.repaired_turns(turns, audits).collect()
    for conversation, values in expected.items():
        lines = [f"{r.role}:{r.text}" for r in sorted((r for r in repaired if r.conv_id == conversation), key=lambda r: r.place)]
        assert hashlib.sha256("\n".join(lines).encode()).hexdigest() == values[-1]
    assert turn_repair.audit_conversations(turns.limit(0)).count() == 0
