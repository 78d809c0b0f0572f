"""Packing token sequences by bulk-synchronous best fit.

Documents become pieces of at most ``capacity`` tokens. As many of the largest pieces as the total
needs open a sequence each. Then rounds follow: the remaining pieces and the gaps of all
sequences are sorted by size into ranges, and a sweep from large to small gives each piece the
smallest gap that still holds it. A sweep runs in every range at once; what a range leaves
over is matched between ranges by rank, so two pieces never take the same gap. Gaps shrink,
and the next round begins. Pieces that no gap holds are packed among themselves at the end.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerscope.llm.tokens import encoder
from readerscope.sources import checkpointed

CAPACITY = 2048
ROWS_PER_RANGE = 200_000


def tokenize_pieces(docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of each row's text (null: empty) with ``end_id`` after it.

    Only documents over ``capacity`` are cut; their first piece takes what full pieces leave. The checksum is
    over the ids as little-endian unsigned 32-bit integers.
    """
    def pieces(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary)
        for frame in frames:
            rows = []
            for doc_id, ids in zip(frame["doc_id"], encode(frame["text"], end_id), strict=True):
                ids = ids.astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # Ids travel as text: pandas would round large numbers in a batch with a null.
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
            .mapInPandas(pieces, "doc_id string, piece int, start long, length long, ids_crc32 long")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence holds over ``capacity`` tokens, none has holes.

    ``length`` is from 1 to ``capacity``. Rows need no key; repeated rows are packed like others.
    """
    # Small pieces travel in bundles, so that the number of rounds doesn't grow as pieces get smaller.
    pieces = checkpointed(pieces.withColumn("row", F.monotonically_increasing_id()))
    bundled = checkpointed(pieces.filter(F.col("length") < capacity).select("row", "length").mapInPandas(
        lambda frames: _bundle(frames, capacity // 8), "row long, length long, unit long"))
    units = checkpointed(bundled.groupBy("unit").agg(F.sum("length").alias("size")))
    sizes = {r["size"]: r["count"] for r in units.groupBy("size").count().collect()}  # at most one row per size
    seeds_left = -(-sum(size * n for size, n in sizes.items()) // capacity)
    smallest_seed, share = capacity, 1.0
    for size in sorted(sizes, reverse=True):
        smallest_seed, share = size, min(1.0, seeds_left / sizes[size])
        seeds_left -= sizes[size]
        if seeds_left <= 0:
            break
    even = F.pmod(F.xxhash64("unit"), F.lit(1 << 20)) < int(share * (1 << 20))
    is_seed = (F.col("size") > smallest_seed) | ((F.col("size") == smallest_seed) & even)
    waiting = units.filter(~is_seed)
    placed = [units.filter(is_seed).select("unit", F.col("unit").alias("sequence_id"))]
    gaps = units.filter(is_seed).select(F.col("unit").alias("gap"), (capacity - F.col("size")).alias("size"))
    n_waiting = sum(sizes.values())
    while n_waiting:
        matched = _match(waiting, gaps)
        fits = F.col("unit").isNotNull() & F.col("gap").isNotNull()
        counts = matched.agg(F.count("unit").alias("units"), F.count_if(fits).alias("fit")).first()
        if not counts["fit"]:
            break
        placed.append(matched.filter(fits).select("unit", F.col("gap").alias("sequence_id")))
        waiting = matched.filter("gap is null").select("unit", F.col("unit_size").alias("size"))
        gaps = (matched.filter("gap is not null")
                .select("gap", (F.col("gap_size") - F.coalesce("unit_size", F.lit(0))).alias("size")).filter("size > 0"))
        n_waiting = counts["units"] - counts["fit"]
    if n_waiting:
        tasks = max(1, n_waiting // ROWS_PER_RANGE)
        placed.append(waiting.repartition(tasks, F.xxhash64("unit")).mapInPandas(
            lambda frames: _best_fit(frames, capacity), "unit long, sequence_id long"))
    sequences = placed[0]
    for more in placed[1:]:
        sequences = sequences.unionByName(more)
    own = pieces.filter(F.col("length") >= capacity).select("row", F.col("row").alias("sequence_id"))
    homes = bundled.join(sequences, "unit").select("row", "sequence_id").unionByName(own)
    in_sequence = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.join(homes, "row")
            .withColumn("offset", F.coalesce(F.sum("length").over(in_sequence), F.lit(0))).drop("row"))


def _bundle(frames: Iterable[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """A unit per piece, but consecutive small pieces share one while they stay within ``most`` tokens."""
    unit, total = 0, most + 1
    for frame in frames:
        units = frame["row"].to_numpy(copy=True)
        for i, (row, length) in enumerate(zip(frame["row"], frame["length"], strict=True)):
            if length <= most // 2:
                if total + length > most:
                    unit, total = row, 0
                total += length
                units[i] = unit
        yield frame.assign(unit=units)


def _match(waiting: DataFrame, gaps: DataFrame) -> DataFrame:
    """One sweep: (unit, unit_size, gap, gap_size), units with their gaps, and each of the rest alone."""
    rows = waiting.select("unit", F.lit(None).cast("long").alias("gap"), "size").unionByName(
        gaps.select(F.lit(None).cast("long").alias("unit"), "gap", "size"))
    rows = checkpointed(rows)
    ranges = max(1, rows.count() // ROWS_PER_RANGE)
    order = [F.col("size").desc(), F.col("gap").isNull(), F.coalesce("gap", "unit")]
    swept = checkpointed(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                         .withColumn("range", F.spark_partition_id()).mapInPandas(
        _sweep, "range int, rank long, unit long, unit_size long, gap long, gap_size long"))
    left = (swept.filter("rank is not null").groupBy("range")
            .agg(F.count("unit").alias("units"), F.count("gap").alias("gaps")).orderBy("range").collect())
    # A row per range: its units take the gaps that earlier ranges, with larger sizes, left last.
    open_gaps, deals = [], []
    for r in left:
        rank = 0
        while rank < r["units"] and open_gaps:
            source, most = open_gaps.pop()
            n = min(most, r["units"] - rank)
            deals.append((r["range"], rank, rank + n, source, most - 1))
            if most > n:
                open_gaps.append((source, most - n))
            rank += n
        if r["gaps"]:
            open_gaps.append((r["range"], r["gaps"]))
    if not deals:
        return swept.drop("range", "rank")
    deal = F.broadcast(waiting.sparkSession.createDataFrame(
        deals, "to int, first long, end long, source int, last long"))
    unit_left = swept.filter("rank is not null and unit is not null").select("range", "rank", "unit", "unit_size")
    keyed = (unit_left.join(deal, (F.col("range") == F.col("to")) & (F.col("rank") >= F.col("first"))
                            & (F.col("rank") < F.col("end")), "left")
             .select("unit", "unit_size", F.col("source").alias("range"),
                     (F.col("last") - F.col("rank") + F.col("first")).alias("rank")))
    gap_left = swept.filter("rank is not null and gap is not null").select("range", "rank", "gap", "gap_size")
    columns = ["unit", "unit_size", "gap", "gap_size"]
    # Units that no gap is dealt to have no part in the join.
    alone = keyed.filter("range is null").select("unit", "unit_size", *[F.lit(None).cast("long").alias(c) for c in columns[2:]])
    return checkpointed(swept.filter("rank is null").select(*columns).unionByName(alone)
                        .unionByName(keyed.filter("range is not null").join(gap_left, ["range", "rank"], "full").select(*columns)))


def _sweep(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within a range, from large to small: a unit takes the last gap met, which is the smallest that holds it.

    What is left gets a rank: units in the order met, gaps from large to small.
    """
    gaps: list[tuple[int, int]] = []
    units_left = 0
    number = 0
    for frame in frames:
        rows = []
        for number, unit, gap, size in zip(frame["range"], frame["unit"], frame["gap"], frame["size"], strict=True):
            if gap == gap and gap is not None:
                gaps.append((int(gap), int(size)))
            elif gaps:
                rows.append((number, None, int(unit), size, *gaps.pop()))
            else:
                rows.append((number, units_left, int(unit), size, None, None))
                units_left += 1
        yield _swept(rows)
    yield _swept([(number, rank, None, None, *gap) for rank, gap in enumerate(gaps)])


def _swept(rows: list[tuple]) -> pd.DataFrame:
    columns = ["range", "rank", "unit", "unit_size", "gap", "gap_size"]
    return pd.DataFrame(rows, columns=columns, dtype=object).astype("Int64")


def _best_fit(frames: Iterable[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Units of one task into new sequences, the largest first, each into the smallest gap that holds it."""
    frame = pd.concat(list(frames) or [pd.DataFrame({"unit": [], "size": []})]).sort_values(["size", "unit"], ascending=False)
    gaps: list[tuple[int, int]] = []
    homes = []
    for unit, size in zip(frame["unit"], frame["size"], strict=True):
        at = bisect.bisect_left(gaps, (size, -1))
        gap, home = gaps.pop(at) if at < len(gaps) else (capacity, unit)
        homes.append(home)
        bisect.insort(gaps, (gap - size, home))
    yield pd.DataFrame({"unit": frame["unit"].to_numpy(np.int64), "sequence_id": np.array(homes, np.int64)})
