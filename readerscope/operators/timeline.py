"""Looking back and ahead along each key's rows in time, also where one key has a large part of all rows.

A window over one key would put all of its rows into one task. Here rows are windowed by key and day, each day
of a key is reduced to one summary row, and only the summaries are windowed over the whole key. A row that finds nothing within its
day takes what the nearest earlier (or later) day has to offer.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Nearest(NamedTuple):
    """The nearest non-null ``value`` (a column) before or after a row; ``itself`` says if the row's own value counts."""

    value: str
    after: bool = False
    itself: bool = True


def by_day(rows: DataFrame, key: str, at: str) -> DataFrame:
    """``rows`` dealt out by key and day. The column ``<key>_day`` holds both in place of the key; nulls in it equal each other.

    Rows prepared so can be looked around several times without being moved again.
    """
    slot = F.struct(F.col(key).alias("key"), F.to_date(at).alias("day")).alias(f"{key}_day")
    return rows.select(slot, *[c for c in rows.columns if c != key]).repartition(f"{key}_day")


def look_around(rows: DataFrame, key: str, at: str, order: list[str], **wanted: Nearest) -> DataFrame:
    """``rows`` with one column for each of ``wanted``, found among the key's rows in the order of ``at``, then ``order``.

    Null keys are a key of their own. ``order`` must tell apart the rows of a key with the same time. Rows that come from
    :func:`by_day` stay in that form.
    """
    slot = f"{key}_day"
    dealt = slot in rows.columns
    columns = [c for c in rows.columns if c != slot] if dealt else [F.col(f"{slot}.key").alias(c) if c == key else c for c in rows.columns]
    rows = rows if dealt else by_day(rows, key, at)
    places = F.struct(at, *order)
    ways = {after: [(c.desc() if after else c.asc()) for c in map(F.col, [at, *order])] for after in (False, True)}
    summaries = rows.groupBy(slot).agg(*[
        (F.min_by if w.after else F.max_by)(w.value, F.when(F.col(w.value).isNotNull(), places)).alias(f"_{name}")
        for name, w in wanted.items()])
    days = {after: Window.partitionBy(f"{slot}.key").orderBy(F.col(f"{slot}.day").desc() if after else F.col(f"{slot}.day").asc())
            .rowsBetween(Window.unboundedPreceding, -1) for after in (False, True)}
    summaries = summaries.select(slot, *[
        F.last(f"_{name}", ignorenulls=True).over(days[w.after]).alias(f"_{name}") for name, w in wanted.items()])
    within = {(after, itself): Window.partitionBy(slot).orderBy(*ways[after])
              .rowsBetween(Window.unboundedPreceding, 0 if itself else -1) for after in (False, True) for itself in (False, True)}
    found = rows.select("*", *[F.last(w.value, ignorenulls=True).over(within[w.after, w.itself]).alias(f"_own_{name}")
                               for name, w in wanted.items()])
    return found.join(summaries, slot).select(
        *([slot] if dealt else []), *columns,
        *[F.coalesce(f"_own_{name}", f"_{name}").alias(name) for name in wanted])
