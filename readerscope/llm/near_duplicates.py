"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least a given percentage. A signature has ``VALUES`` minima, 16
bits of each; how many of them differ between texts as similar as that gives the
distance to search (a link at the very threshold is missed in at most ``MISSED``
of all cases, a closer one far less often). Cut into half as many chunks, two
signatures within that distance have a chunk that differs in at most one value, by
pigeonhole. So each chunk is indexed once for every value left out: any pair
within the distance meets in at least one of these entries.

Meetings only decide which documents are compared: their groups are cut into
blocks of bounded size, signatures are compared block by block, and links are
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerscope.llm.streams import sorted_groups
from readerscope.llm.words import common, shingles
from readerscope.operators.graph import connected_components
from readerscope.sources import checkpointed

VALUES = 64
MISSED = 0.0002
BLOCK_SHINGLES = 3_000_000

_FACTORS = np.random.default_rng(20_240_501).integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIXERS = np.random.default_rng(7).integers(1, 2**63, (2, VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The low bits of the smallest hash of the set under each of the hash functions."""
    low = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingle_set), 2048):
        low = np.minimum(low, (shingle_set[at:at + 2048, None] * _FACTORS).min(0))
    return (low >> np.uint64(20)).astype(np.uint16)


def search_distance(percent: int) -> int:
    """The smallest odd number of values that signatures of texts this similar exceed in at most ``MISSED`` of all cases."""
    same = percent / 100
    chances = [comb(VALUES, k) * (1 - same) ** k * same ** (VALUES - k) for k in range(VALUES + 1)]
    return next(d for d in range(1, VALUES, 2) if sum(chances[d + 1:]) <= MISSED)


def index_keys(signatures: np.ndarray, distance: int) -> np.ndarray:
    """Per signature, a key for each chunk with one of its values left out; signatures within the distance share one."""
    keys = []
    weighted = (signatures.astype(np.uint64) + np.uint64(1)) * _MIXERS[0]
    weighted ^= weighted >> np.uint64(31)
    weighted *= _MIXERS[0]
    for chunk in np.array_split(np.arange(VALUES), distance // 2 + 1):
        total = weighted[:, chunk].sum(1, dtype=np.uint64)
        keys += [total - weighted[:, i] + _MIXERS[1, i] for i in chunk]
    return np.stack(keys, 1).view(np.int64)


def link_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Texts are linked from a Jaccard similarity of ``percent`` in a hundred on.
    ``component_id`` is the smallest doc_id that the document reaches over links,
    itself included, and ``kept`` marks that document: one text of each component, also where different
    texts share an id or have none. Null and empty texts have no shingles and no links, and are kept. Repeated rows each give a
    row; rows without an id take part but lend their id to a component only if no other has one.
    ``text_hash`` (``xxhash64(text)``) tells apart different texts with one id.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    # Ids travel as text: pandas would round large numbers in a batch with a null.
    summaries = checkpointed(docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        _summaries, "doc_id string, text_hash long, n_shingles long, digest string, signature binary")
        .withColumn("doc_id", F.col("doc_id").cast("long")))
    # Equal sets are one node, however many documents have them.
    nodes = checkpointed(
        summaries.filter("n_shingles > 0").groupBy("digest")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"),
             F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
        .select(F.monotonically_increasing_id().alias("node"), "digest", "first", "first.doc_id", "first.text_hash",
                "signature", "n_shingles"))
    groups = connected_components(_meetings(nodes, search_distance(percent)), "node", "other")
    links = _confirmed(docs, nodes, groups, percent)
    linked = connected_components(links, "node", "other").join(nodes.select("node", "digest", "first"), "node")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    per_set = (nodes.select("digest", "first")
               .join(linked.join(lowest, "component").select("digest", "lowest"), "digest", "left")
               .select("digest", F.coalesce("lowest", "first").alias("lowest")))
    is_lowest = F.col("doc_id").eqNullSafe(F.col("lowest.doc_id")) & F.col("text_hash").eqNullSafe(F.col("lowest.text_hash"))
    return (summaries.select("doc_id", "text_hash", "n_shingles", "digest").join(per_set, "digest", "left")
            .select("doc_id", "text_hash", "n_shingles", F.coalesce("lowest.doc_id", "doc_id").alias("component_id"),
                    (F.col("lowest").isNull() | is_lowest).alias("kept")))


def _summaries(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sets = [shingles(text) for text in frame["text"]]
        yield pd.DataFrame({
            "doc_id": frame["doc_id"], "text_hash": frame["text_hash"], "n_shingles": [len(s) for s in sets],
            "digest": [xxhash.xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets],
            "signature": [signature(s).tobytes() if len(s) else None for s in sets]})


def _meetings(nodes: DataFrame, distance: int) -> DataFrame:
    """(node, other): each node of an index entry with the entry's first node."""
    def keys(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                found = index_keys(np.frombuffer(b"".join(frame["signature"]), np.uint16).reshape(-1, VALUES), distance)
                yield pd.DataFrame({"key": found.ravel(), "node": np.repeat(frame["node"].to_numpy(), VALUES)})

    entries = nodes.select("node", "signature").mapInPandas(keys, "key long, node long")
    shared = (entries.groupBy("key").agg(F.min("node").alias("other"), F.max("node").alias("last"))
              .filter("other < last").select("key", "other"))
    return entries.join(shared, "key").filter("node != other").select("node", "other").distinct()


def _confirmed(docs: DataFrame, nodes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """(node, other): enough confirmed links to connect all that links connect."""
    sized = groups.join(nodes.select("node", "doc_id", "text_hash", "n_shingles"), "node")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("n_blocks"))
    members = sized.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))
    texts = (docs.withColumnRenamed("doc_id", "id")
             .join(members.withColumnRenamed("text_hash", "hash"),
                   F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_hash") == F.col("hash")))
             .select("component", "node", "block", "n_blocks", "text"))
    # A group of several blocks is compared pair of blocks by pair of blocks.
    pairs = (texts.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .withColumn("x", F.least("block", "with")).withColumn("y", F.greatest("block", "with")))
    return (pairs.repartition("component", "x", "y").sortWithinPartitions("component", "x", "y", "node")
            .mapInPandas(lambda frames: _compare(frames, percent), "node long, other long"))


def _compare(frames: Iterable[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    found: list[tuple[int, int]] = []
    for group in sorted_groups(frames, ["component", "x", "y"]):
        group = group.drop_duplicates("node")
        if len(group) > 1:
            found += _links(group["node"].to_numpy(), [shingles(text) for text in group["text"]], percent)
        if len(found) > 50_000:
            yield pd.DataFrame(found, columns=["node", "other"])
            found = []
    yield pd.DataFrame(found, columns=["node", "other"], dtype="int64")


def _links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links within one group; a pair that earlier links already connect is passed over."""
    parent = list(range(len(nodes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    distance = search_distance(percent)
    signatures = np.stack([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    found = []
    for start in range(0, len(nodes) - 1, 256):
        rows = signatures[start:start + 256]
        rest = signatures[start:]
        apart = np.zeros((len(rows), len(rest)), np.uint8)
        for k in range(VALUES):
            apart += rows[:, k, None] != rest[None, :, k]
        small = np.minimum(sizes[start:start + 256, None], sizes[None, start:])
        large = np.maximum(sizes[start:start + 256, None], sizes[None, start:])
        near = (apart <= distance) & (100 * small >= percent * large)
        left, right = np.nonzero(np.triu(near, 1))
        for k in np.argsort(apart[left, right], kind="stable"):
            i, j = start + int(left[k]), start + int(right[k])
            if root(i) == root(j):
                continue
            both = common(sets[i], sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                parent[root(j)] = root(i)
                found.append((int(nodes[i]), int(nodes[j])))
    return found
