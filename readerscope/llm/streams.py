"""Walking through a partition that Spark has sorted, one group of rows at a time; names for columns in passing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def sorted_groups(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Consecutive rows with equal keys, as one frame each; null keys are equal to each other.

    Holds one group and one Arrow batch in memory, whatever the partition's size.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        if held and not _starts(pd.concat([held[-1].iloc[-1:], frame.iloc[:1]]), keys)[1]:
            first_end = np.flatnonzero(_starts(frame, keys))[1:2]
            if not len(first_end):
                held.append(frame)
                continue
            held.append(frame.iloc[:first_end[0]])
            frame = frame.iloc[first_end[0]:]
        if held:
            yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
        bounds = [*np.flatnonzero(_starts(frame, keys)), len(frame)]
        for start, end in zip(bounds[:-2], bounds[1:-1], strict=True):
            yield frame.iloc[start:end]
        held = [frame.iloc[bounds[-2]:]]
    if held:
        yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]


def _starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Whether each row has other keys than the row before it; true for the first."""
    new = np.zeros(len(frame), bool)
    for key in keys:
        column = frame[key]
        before = column.shift()
        new |= ((column != before) & ~(column.isna() & before.isna())).to_numpy(bool)
    new[0] = True
    return new


def unused_name(name: str, table: DataFrame) -> str:
    """``name``, with as many underscores behind it as it takes to clash with no column of the table."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
