"""Conversations as training text: typed content parts, turn marks and a loss mask.

A message is an array of parts (kind, text, uri, tokens). The visitor flattens them in order: text
stays text, and an image, audio or document part becomes a placeholder with its number in the message, while its
reference and the number of tokens it expands to are recorded beside the text.

Turns read ``<|im_start|>role\ntext<|im_end|>\n``. Wherever a text or role has a ``<``, then any
backslashes and a ``|``, one more backslash goes before the ``|``; so no text can end a turn, and removing that backslash
gives the text back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,uri:string,tokens:int>"
MEDIA = ("image", "audio", "document")
_ESCAPE = r"<(\\*)\|"
# While parts are joined, this character starts a placeholder (with p) or stands for itself (with t).
_SHIFT = "\x01"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.DOTALL)


def text_part(text: Column) -> Column:
    """A message of one text part."""
    null = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), null.cast("string").alias("uri"),
                            null.cast("int").alias("tokens")).cast(PART))


def format_turns(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, role, formatted, loss_start, loss_end, attachments) per row of (conv_id, turn, role, parts).

    A conversation's text is ``formatted`` of its rows by ``turn``. The loss mask covers code points
    ``loss_start`` to ``loss_end`` of assistant turns. ``attachments`` lists (number, kind, uri, tokens). Null texts and
    roles are empty, parts of other kinds or without one count as text; rows with the same turn
    are ordered by role and formatted text, and repeated rows all stay.
    """
    def escaped(text: Column) -> Column:
        return F.regexp_replace(text, _ESCAPE, r"<$1\\|")

    def visit(part: Column, place: Column) -> Column:
        text = F.replace(F.coalesce(part["text"], F.lit("")), F.lit(_SHIFT), F.lit(f"{_SHIFT}t"))
        return F.when(part["kind"].isin(*MEDIA), F.concat(F.lit(f"{_SHIFT}p"), part["kind"], F.lit("_"), place, F.lit("|>"))
                      ).otherwise(text)

    def flattened(parts: Column) -> Column:
        # Escaped once joined: a mark may be spread over several parts.
        joined = escaped(F.array_join(F.transform(parts, visit), ""))
        return F.replace(F.replace(joined, F.lit(f"{_SHIFT}p"), F.lit("<|")), F.lit(f"{_SHIFT}t"), F.lit(_SHIFT))

    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    attachments = F.filter(F.transform(parts, lambda part, place: F.struct(
        place.alias("number"), part["kind"].alias("kind"), part["uri"].alias("uri"),
        F.coalesce(part["tokens"], F.lit(0)).alias("tokens"))), lambda a: a["kind"].isin(*MEDIA))
    role = F.coalesce("role", F.lit(""))
    # A line break would end the role.
    marked = F.replace(escaped(role), F.lit("\n"), F.lit("<|n>"))
    head = F.concat(F.lit("<|im_start|>"), marked, F.lit("\n"))
    turns = messages.select("conv_id", "turn", role.alias("role"), head.alias("head"), attachments.alias("attachments"),
                            flattened(parts).alias("body"))
    is_loss = F.col("role") == "assistant"
    return turns.select(
        "conv_id", "turn", "role",
        F.concat("head", "body", F.lit("<|im_end|>\n")).alias("formatted"),
        F.when(is_loss, F.length("head")).alias("loss_start"),
        F.when(is_loss, F.length("head") + F.length("body")).alias("loss_end"), "attachments")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn, without escapes."""
    role, body = _TURN.fullmatch(formatted).groups()
    return _unescaped(role.replace("<|n>", "\n")), _unescaped(body)


def _unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation, what a reader of its formatted turns gets back: sizes and SHA-256 digests.

    Turns pass by one at a time, so a conversation of any length takes little memory.
    """
    def digests(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            current, state = None, None
            for frame in frames:
                for conv_id, text, start, end in zip(frame["conv_id"], frame["formatted"], frame["loss_start"],
                                                     frame["loss_end"], strict=True):
                    conv_id = None if conv_id != conv_id else conv_id
                    if state is None or conv_id != current:
                        if state:
                            yield current, *finish(state)
                        current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    role, body = read_turn(text)
                    state[0] += 1
                    state[1].update(f"{role}\n{body}\n".encode("utf-8", "surrogatepass"))
                    if start == start and start is not None:
                        learned = _unescaped(text[int(start):int(end)])
                        state[2] += len(learned)
                        state[3].update(learned.encode("utf-8", "surrogatepass"))
                    state[4] += len(text)
            if state:
                yield current, *finish(state)

        def finish(state: list) -> tuple:
            return state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pd.DataFrame(list(rows()), columns=columns).astype({"conv_id": "Int64"})

    return (turns.select("conv_id", "turn", "role", "formatted", "loss_start", "loss_end").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "formatted").drop("turn", "role")
            .mapInPandas(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long"))
