"""Conversation repair against a search over all edits."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

from readerscope.llm import conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?")


def cheapest(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """(cost, audit, lines) by a search in order of cost and audit, over (role, text, fault)."""
    queue = [(0, "", 0, "", [])]
    while True:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, lines
        # Only beginnings of a sound conversation are worth following.
        if not (SOUND.fullmatch(roles) or SOUND.fullmatch(roles + "a") or SOUND.fullmatch(roles + "ua")):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role[0], [*lines, f"{role}:"]))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + (role[:1] or "?"), [*lines, f"{role}:{text}"]))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, roles + new[0], [*lines, f"{new}:{text}"]))


def faults(rows: list[tuple[str, str]]) -> list[str | None]:
    found = []
    for i, (role, text) in enumerate(rows):
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not said else "duplicate" if (role, text) in rows[:i] else None if said[-1] in ".!?" else "truncated")
    return found


def test_repairs_equal_a_full_search(spark):
    # Made-up chat turns with all kinds of faults, the same endings in many conversations, and odd rows.
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why? ", "cut off", "", " \n", None, "😀?", "a "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    table = []
    for conv in range(150):
        at = 0
        for _ in range(rng.choice([1, 2, 3, 5, 7])):
            at += rng.choice([0, 1, 1, 1, 3])
            table.append((conv if conv else None, at if rng.random() < 0.95 else None, rng.choice(roles), rng.choice(texts)))
    messages = spark.createDataFrame(table, "conv_id long, turn long, role string, text string")
    plans = repair.plan_repairs(repair.find_faults(messages.repartition(3)))
    digests = {r["conv_id"]: r["sha256"] for r in repair.digest_turns(repair.repaired_turns(messages, plans)).collect()}
    found = plans.collect()
    assert len(found) == 150
    for plan in found:
        rows = sorted((r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")
                      for r in table if r[0] == plan["conv_id"])
        turns = [(r[3], r[5]) for r in rows]
        kinds = faults(turns)
        assert [plan["blank"], plan["duplicate"], plan["truncated"]] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        numbers = {r[1] for r in rows if r[0]}
        assert plan["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert plan["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, lines = cheapest([(*turn, kind) for turn, kind in zip(turns, kinds)])
        assert (plan["cost"], plan["audit"]) == (cost, audit)
        if lines:
            assert digests[plan["conv_id"]] == sha256("\n".join(lines).encode()).hexdigest()
        else:
            assert plan["conv_id"] not in digests


def test_endings_are_computed_once(monkeypatch):
    """Signatures sorted from the end add one node for each ending not met before."""
    import pyarrow as pa
    signatures = sorted(["ua", "sua", "uaua", "saua", "saua", "xua"], key=lambda s: s[::-1])
    computed, node = [], repair._node
    monkeypatch.setattr(repair, "_node", lambda letter, rest: computed.append(letter) or node(letter, rest))
    batch = pa.RecordBatch.from_pydict({"signature": signatures, "row": signatures})
    assert [r["cost"] for b in repair._plans([batch]) for r in b.to_pylist()] == [
        r["cost"] for s in signatures for b in repair._plans([batch.from_pydict({"signature": [s], "row": [s]})]) for r in b.to_pylist()]
    endings = {s[i:] for s in signatures for i in range(len(s))}
    assert len(computed) == len(endings) + sum(map(len, signatures))


def test_long_and_empty_inputs(spark):
    long = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i}. " * 50) for i in range(20_000)]
    messages = spark.createDataFrame(long, "conv_id long, turn long, role string, text string")
    plan = repair.plan_repairs(repair.find_faults(messages)).first()
    assert plan["cost"] == 0 and plan["audit"] == "K" * 20_000
    empty = messages.limit(0)
    assert repair.repaired_turns(empty, repair.plan_repairs(repair.find_faults(empty))).count() == 0
