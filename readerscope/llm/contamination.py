"""Benchmark items inside documents, by a size-partitioned MinHash containment search.

A document contains an item if it has at least ``PERCENT`` in a hundred of the
item's distinct five-word shingles, however long the document is. Comparing
MinHash signatures of a long text and a short one would drown the short one, so
only items have sketches: their smallest shingle hashes, looked up in the whole
shingle set of each document. Items are partitioned by size; the sketches of a
partition are long enough that a document with the required share of an item
must hold at least two of its minima (or all that a tiny item has), so no containing document is missed.
Only these candidates are compared in full, by counting all shared shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerscope.llm.words import shingles
from readerscope.sources import checkpointed

PERCENT = 80
FILTER_BITS = 1 << 23


def sketch_length(n_shingles: int) -> int:
    """Minima per item in the partition of this size: two more than its largest item may lack."""
    largest = (1 << int(n_shingles).bit_length()) - 1
    return largest - -(-largest * PERCENT // 100) + 2


def find_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item_id, n_shared, n_item) for each item that a document contains.

    ``docs`` has doc_id and text, ``items`` item_id and text. ``text_hash`` (``xxhash64(text)``) tells apart
    rows that share an id or have none; repeated rows give one result. Null and
    empty texts contain nothing and are contained nowhere. An item of fewer than
    five words is found only as the whole text of a document.
    """
    item_shingles = checkpointed(items.select("item_id", "text").distinct().mapInPandas(
        _item_shingles, "item_id long, item_hash long, shingle long, n_item long, in_sketch boolean, needed long"))
    known = _bit_filter(item_shingles)

    def hits(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text_hash, text in zip(frame["doc_id"], frame["text_hash"], frame["text"], strict=True):
                own = shingles(text)
                bit = own % np.uint64(FILTER_BITS)
                found = own[(known[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1]
                if len(found):
                    rows.append((doc_id, text_hash, len(own), found.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "n_doc", "shingles"])

    # The filter has a fixed size; what it lets through by chance is dropped by the joins.
    found = checkpointed(docs.select("doc_id",
                                     F.xxhash64("text").alias("text_hash"), "text")
                         .mapInPandas(hits, "doc_id long, text_hash long, n_doc long, shingles array<long>"))
    item = ["item_id", "item_hash"]
    sets = item_shingles.groupBy(*item, "n_item").agg(F.collect_set("shingle").alias("item_shingles"))
    # A repeated row has the same shingles; so has each text of an item that occurs twice.
    texts = found.groupBy("doc_id", "text_hash").agg(F.first("shingles").alias("shingles"))
    meeting = candidates(found, item_shingles)
    return (meeting.join(texts, meeting["doc_id"].eqNullSafe(texts["doc_id"]) & (meeting["text_hash"] == texts["text_hash"]))
            .drop(texts["doc_id"]).drop(texts["text_hash"]).alias("met")
            .join(sets.alias("own"), F.col("met.item_id").eqNullSafe(F.col("own.item_id")) & (F.col("met.item_hash") == F.col("own.item_hash")))
            .select("doc_id", "text_hash", "met.item_id", "n_item",
                    F.size(F.array_intersect("shingles", "item_shingles")).cast("long").alias("n_shared"))
            .filter(F.col("n_shared") * 100 >= F.col("n_item") * PERCENT)
            .groupBy("doc_id", "text_hash", "item_id")
            .agg(F.max("n_shared").alias("n_shared"), F.max("n_item").alias("n_item")))


def candidates(found: DataFrame, item_shingles: DataFrame) -> DataFrame:
    """(doc_id, text_hash, item_id, item_hash) where the document holds as many of the item's minima as a containing one must.

    Only these pairs are compared in full.
    """
    return (found.select("doc_id", "text_hash", "n_doc", F.explode("shingles").alias("shingle")).distinct()
            .join(item_shingles.filter("in_sketch"), "shingle")
            .filter(F.col("n_doc") * 100 >= F.col("n_item") * PERCENT)
            .groupBy("doc_id", "text_hash", "item_id", "item_hash", "needed").agg(F.count(F.lit(1)).alias("minima"))
            .filter("minima >= needed").drop("needed", "minima"))


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns."""
    found = find_benchmark_items(docs, items).select("doc_id", "text_hash").distinct().alias("found")
    docs = docs.alias("doc")
    return docs.join(found, F.col("doc.doc_id").eqNullSafe(F.col("found.doc_id"))
                     & (F.xxhash64("doc.text") == F.col("found.text_hash")), "left_anti")


def _item_shingles(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        parts = []
        for item_id, text in zip(frame["item_id"], frame["text"], strict=True):
            own = shingles(text)
            n = len(own)
            if n:
                length = min(sketch_length(n), n)
                allowed = n - -(-n * PERCENT // 100)
                parts.append(pd.DataFrame({
                    "item_id": item_id, "item_hash": int(np.bitwise_xor.reduce(own).astype(np.int64)),
                    "shingle": own.view(np.int64), "n_item": n, "in_sketch": np.arange(n) < length,
                    "needed": max(1, length - allowed)}))
        if parts:
            yield pd.concat(parts).astype({"item_id": "Int64"})


def _bit_filter(item_shingles: DataFrame) -> np.ndarray:
    """``FILTER_BITS`` bits, those of the items' shingles set; its size doesn't depend on their number."""
    bit = F.col("shingle").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (item_shingles.select(bit.alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas())
    known = np.zeros(FILTER_BITS // 64, np.int64)
    known[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return known.view(np.uint64)
