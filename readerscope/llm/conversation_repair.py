"""Repairing the structure of conversations with the cheapest edits.

A sound conversation may begin with a system turn, and then user and assistant take turns, the assistant last. Each
conversation is first reduced to a signature with one letter a turn, for its role and fault. What the rest of
a conversation costs depends on nothing but the signature's rest and the turns that may come next. So signatures
are held in an automaton that shares their endings: sorted from their last letter on, each one adds only the
nodes that its predecessor lacks. A node knows, for each state of the grammar, the cost of the rest and the
first edit of the best way, whose rest is found at the next node. Both are computed once for all conversations with that ending.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerscope.sources import checkpointed

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
_BLANK = " \t\n\v\f\r"
# States of the grammar: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT,
            (_ASSISTANT, "u"): _USER}
# The state after a turn of the only role, user or assistant, that may come next.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: Costs and first edits by state where nothing is left of a conversation.
_END = ((0, 2 * INSERT_COST, INSERT_COST, 0), ("", INSERT, INSERT, ""))
_ORDER = ("conv_id", "turn", "role", "text")


def find_faults(messages: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, signature) of each conversation in ``messages``.

    ``messages`` has conv_id, turn, role and text; turns without a number come first, and rows with the same number are ordered by
    role and text. A null role or text counts as empty, and rows without a conv_id are one conversation. ``gaps`` are turn numbers missing between the
    first and the last. A turn is blank, or else a duplicate of an earlier one, or else truncated if it ends without ``.``,
    ``!`` or ``?``. ``illegal`` counts neighbours whose roles may not follow each other.
    """
    return _in_order(_filled(messages)).mapInArrow(
        _faults, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string")


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """``conversations`` with ``cost`` and ``audit``, the cheapest edits of their ``signature``, one letter each.

    The letters say keep, rerole, delete (blank turns and duplicates must go) and insert; of equally cheap plans, the first by alphabet is taken.
    """
    conversations = checkpointed(conversations)  # choosing the ranges reads the rows once more
    row = F.struct(*conversations.columns).alias("row")
    # Other columns break ties, so that a very common signature is spread over tasks.
    keys = [F.reverse("signature"), F.xxhash64(*conversations.columns)]
    planned = (conversations.repartitionByRange(*keys).sortWithinPartitions(*keys).select("signature", row)
               .mapInArrow(_plans, f"row {conversations.select(row).schema['row'].dataType.simpleString()}, cost long, audit string"))
    return checkpointed(planned.select("row.*", "cost", "audit"))


def repaired_turns(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, role, text) of all turns after the edits in ``plans`` (conv_id, audit); inserted ones have an empty text.

    A conversation's turns lie together and in order. One that loses all its turns has no row.
    """
    audits = plans.select("conv_id", *[F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))], "audit")
    turns = _filled(messages).withColumn("audit", F.lit(None).cast("string"))
    return _in_order(audits.unionByName(turns), F.col("audit").isNull()).mapInArrow(
        _edited, "conv_id long, role string, text string")


def digest_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) over the ``role:text`` lines of each conversation, for turns that lie together and in order."""
    return turns.mapInArrow(_digests, "conv_id long, sha256 string")


def _filled(messages: DataFrame) -> DataFrame:
    return messages.select("conv_id", F.col("turn").cast("long").alias("turn"),
                           *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])


def _in_order(messages: DataFrame, *first) -> DataFrame:
    return messages.repartition("conv_id").sortWithinPartitions("conv_id", *first, *_ORDER[1:])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _batches(rows: Iterable[tuple], size: int = 10_000, **types: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows as record batches with the named columns, some thousands at a time."""
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True) if held else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held.clear()
    yield batch()


def _conversations(rows: Iterable[tuple]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each run of rows with the same first value; a run must be read before the next one is asked for."""
    rows = iter(rows)
    row = next(rows, None)

    def run(conv_id: int | None) -> Iterator[tuple]:
        nonlocal row
        while row is not None and row[0] == conv_id:
            now, row = row, next(rows, None)
            yield now[1:]

    while row is not None:
        yield row[0], run(row[0])


def _faults(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def conversations() -> Iterator[tuple]:
        for conv_id, turns in _conversations(_rows(batches)):
            counts, letters, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set()
            first, last, numbers, illegal, before = None, None, 0, 0, None
            for turn, role, text in turns:
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
                content = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"))
                said = text.rstrip(_BLANK)
                fault = ("blank" if not said else "duplicate" if content in seen
                         else None if said[-1] in ".!?" else "truncated")
                seen.add(content)
                if fault:
                    counts[fault] += 1
                letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
                letters.append(letter if not fault else letter.upper() if fault == "truncated" else "x")
                illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
            gaps = 0 if first is None else last - first + 1 - numbers
            yield conv_id, gaps, *counts.values(), illegal, "".join(letters)

    whole = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), pa.int64())
    return _batches(conversations(), conv_id=pa.int64(), **whole, signature=pa.string())


def _node(letter: str, rest: tuple[tuple, tuple]) -> tuple[tuple, tuple]:
    """Costs and first edits by state for a signature that begins with ``letter`` and goes on with the node ``rest``."""
    costs = rest[0]
    best = [(DELETE_COST + costs[state], DELETE) for state in range(4)]
    if letter != "x":
        extra = TRUNCATED_COST if letter.isupper() else 0
        for state in range(4):
            best[state] = min(best[state], (REROLE_COST + extra + costs[_NEXT[state]], REROLE))
            kept = _FOLLOWS.get((state, letter.lower()))
            if kept is not None:
                best[state] = min(best[state], (extra + costs[kept], KEEP))
    # Two inserts in a row lead back to the same state, so one more step from each state is enough; the later states go first.
    user, assistant = best[_USER], best[_ASSISTANT]
    best[_USER] = min(user, (INSERT_COST + assistant[0], INSERT))
    best[_ASSISTANT] = min(assistant, (INSERT_COST + user[0], INSERT))
    for state in (_START, _SYSTEM):
        best[state] = min(best[state], (INSERT_COST + best[_USER][0], INSERT))
    return tuple(cost for cost, _ in best), tuple(edit for _, edit in best)


def _walk(signature: str, nodes: list[tuple[tuple, tuple]]) -> str:
    """The best edits from the start; ``nodes`` are those of the signature's endings, the empty one first."""
    state, at, audit = _START, 0, []
    while edit := nodes[len(signature) - at][1][state]:
        audit.append(edit)
        if edit == KEEP:
            state = _FOLLOWS[state, signature[at].lower()]
        elif edit != DELETE:
            state = _NEXT[state]
        at += edit != INSERT
    return "".join(audit)


def _plans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plans for rows sorted by the reversed signature: the endings shared with the row before keep their nodes."""
    before, nodes, audit = "", [_END], ""
    for batch in batches:
        costs, audits = [], []
        for signature in batch.column("signature").to_pylist():
            if signature != before or not audits:
                shared, most = 0, min(len(signature), len(before))
                while shared < most and signature[-1 - shared] == before[-1 - shared]:
                    shared += 1
                del nodes[shared + 1:]
                for letter in reversed(signature[:len(signature) - shared]):
                    nodes.append(_node(letter, nodes[-1]))
                before, audit = signature, _walk(signature, nodes)
            costs.append(nodes[-1][0][_START])
            audits.append(audit)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         ["row", "cost", "audit"])


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def turns() -> Iterator[tuple]:
        for conv_id, rows in _conversations(_rows(batches)):
            audit = next(rows)[-1]
            state = _START
            for edit in audit:
                if edit == INSERT:
                    role, text = "", ""
                else:
                    _, role, text, _ = next(rows)
                if edit == DELETE:
                    continue
                state = _FOLLOWS[state, role[:1]] if edit == KEEP else _NEXT[state]
                yield conv_id, role if edit == KEEP else "user" if state == _USER else "assistant", text

    return _batches(turns(), 1_000, conv_id=pa.int64(), role=pa.string(), text=pa.string())


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for conv_id, rows in _conversations(_rows(batches)):
            found, line_break = sha256(), ""
            for role, text in rows:
                found.update(f"{line_break}{role}:{text}".encode("utf-8", "surrogatepass"))
                line_break = "\n"
            yield conv_id, found.hexdigest()

    return _batches(digests(), conv_id=pa.int64(), sha256=pa.string())
