"""A Merkle manifest of a dataset: proof that any one document is part of it, unchanged.

Each source's documents are the leaves of a tree in which every ``FANOUT`` neighbours have a node over them; the
sources' roots are the leaves of one more tree, whose root stands for the whole dataset. A node is the SHA-256 of the
digests under it.

Nodes are kept in an append log in postorder, that is, in the order in which they are completed. Builders
work side by side, each on ``SEGMENT`` neighbours that start at a multiple of that number, so a segment of the log is whole
subtrees. The leaves before a given one fill a known number of whole subtrees of each height, whose sizes are
known too. So the place of any node in its segment, and with it the siblings that a proof lists, follow from arithmetic alone.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerscope.sources import checkpointed, path_exists

FANOUT = 3
HEIGHT = 6
SEGMENT = FANOUT**HEIGHT
_DIGEST = 64
_SEGMENTS = "tree string, block long, items long, nodes string"
_PROOF = "array<struct<left:string,right:string>>"


def document_digest(text: Column | None = None) -> Column:
    """The leaf of a row with doc_id, source, lang, n_chars and text; ``text`` may take the stored text's place.

    Each value is preceded by its number of bytes, so no two rows give the same input; a null is ``-``.
    """
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [F.col("text") if text is None else text]
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def write_manifest(leaves: DataFrame, path: str) -> None:
    """Write the manifest of ``leaves`` (source, doc_id, leaf and any other columns) to the new folder ``path``.

    Leaves are in order of doc_id, sources in order of their bytes; nulls come first. Rows with the same
    source and doc_id are in order of their digests, and repeated rows all count. An empty table gives an empty manifest.
    """
    spark = leaves.sparkSession
    documents = leaves.select(F.col("source").alias("tree"), F.col("doc_id").alias("key"), F.col("leaf").alias("digest"),
                              F.struct(*leaves.columns).alias("row"))
    _number(documents, "key", "digest").select("tree", "place", "items", "digest", "row").write.parquet(f"{path}/leaves")
    roots = _append(spark.read.parquet(f"{path}/leaves"), f"{path}/documents")
    sources = roots.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest")
    _number(sources, "row").select("tree", "place", "items", "digest", "row").write.parquet(f"{path}/subroots")
    _append(spark.read.parquet(f"{path}/subroots"), f"{path}/sources")


def dataset_root(spark: SparkSession, path: str) -> str | None:
    """The digest that stands for the whole dataset; None if it is empty."""
    last = _levels(spark, f"{path}/sources")[-1].select(F.right("nodes", F.lit(_DIGEST))).first()
    return last[0] if last else None


def prove(spark: SparkSession, path: str, leaves: DataFrame | None = None) -> DataFrame:
    """(row, subroot, proof) of each leaf of the manifest, or of the given rows of its table ``leaves``.

    ``row`` has the columns that the leaf was written with. A proof lists, from the leaf up to the dataset's root, the digests to
    the left and to the right within each run of neighbours.
    """
    whole = spark.createDataFrame([("", [])], f"tree string, proof {_PROOF}")
    in_dataset = _locate(spark.read.parquet(f"{path}/subroots"), _proved_segments(spark, f"{path}/sources", whole))
    segments = _proved_segments(spark, f"{path}/documents", in_dataset.select(F.col("row").alias("tree"), "proof"))
    return _locate(spark.read.parquet(f"{path}/leaves") if leaves is None else leaves, segments).select(
        "row", F.col("root").alias("subroot"), "proof")


def folded(digest: Column, proof: Column) -> Column:
    """The root that a document's digest leads to by its proof; the dataset's root if nothing was changed."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def sibling_digests(proof: Column) -> Column:
    """All digests of a proof as one text, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _number(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 by ``order`` within their ``tree``, and ``items``, the tree's number of rows.

    Rows are sorted in ranges that cut large trees; a range only has to know how many rows of a tree lie before it.
    """
    keys = ["tree", *order, "tie"]
    # Kept first, as choosing the ranges reads the rows once more; ``tie`` lets ranges cut through equal rows.
    rows = checkpointed(rows.withColumn("tie", F.monotonically_increasing_id()))
    rows = checkpointed(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie")
                        .withColumn("at", F.monotonically_increasing_id()))
    # The upper bits of ``at`` are the range's number, the others count its rows.
    part = F.shiftright("at", 33)
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (rows.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
             .select(F.col("tree").alias("of"), "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("n").over(tree).alias("items")))
    return (rows.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part")))
            .withColumn("place", F.col("at") + F.col("shift")))


def _append(items: DataFrame, path: str) -> DataFrame:
    """Write the log of each tree over ``items`` (tree, place, items, digest); returns (tree, digest) of the roots.

    A level of the log has the nodes up to ``HEIGHT`` above the last level's roots.
    """
    spark, level, roots = items.sparkSession, 0, None
    while True:
        block = F.call_function("div", F.col("place"), F.lit(SEGMENT))
        (items.select("tree", block.alias("block"), "place", "items", "digest").repartition("tree", "block")
         .sortWithinPartitions("tree", "block", "place").mapInArrow(_build, _SEGMENTS).write.parquet(f"{path}/{level}"))
        done = spark.read.schema(_SEGMENTS).parquet(f"{path}/{level}").select(
            "tree", "block", "items", F.right("nodes", F.lit(_DIGEST)).alias("digest"))
        complete = done.filter(F.col("items") <= SEGMENT).select("tree", "digest")
        roots = complete if roots is None else roots.unionByName(complete)
        items = done.filter(F.col("items") > SEGMENT).select(
            "tree", F.col("block").alias("place"), "digest",
            F.call_function("div", F.col("items") + (SEGMENT - 1), F.lit(SEGMENT)).alias("items"))
        if items.isEmpty():
            return roots
        level += 1


def _levels(spark: SparkSession, path: str) -> list[DataFrame]:
    found = []
    while path_exists(spark, f"{path}/{len(found)}"):
        found.append(spark.read.schema(_SEGMENTS).parquet(f"{path}/{len(found)}"))
    return found


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _height(items: int) -> int:
    """Levels above the leaves of a segment; a tree of one segment ends where one node is left."""
    height = 0
    while FANOUT**height < min(items, SEGMENT):
        height += 1
    return height


def completed_nodes(digests: list[str], height: int) -> list[str]:
    """All nodes over ``digests``, themselves included, in the order in which they are completed."""
    log, runs = [], [[] for _ in range(height)]
    for i, node in enumerate(digests):
        log.append(node)
        for run in runs:
            run.append(node)
            if len(run) < FANOUT and i < len(digests) - 1:
                break
            node = _hash("".join(run))
            run.clear()
            log.append(node)
    return log


def postorder_place(height: int, index: int, items: int) -> int:
    """Where the node number ``index`` of a height stands in the log of a segment over ``items`` leaves."""
    leaves = min((index + 1) * FANOUT**height, items) - 1  # all before the last one under the node
    place, subtree = height, 1
    while leaves:
        leaves, whole = divmod(leaves, FANOUT)
        place += whole * subtree
        subtree = subtree * FANOUT + 1
    return place


@functools.lru_cache(maxsize=20_000)
def _siblings(index: int, items: int, height: int) -> list[tuple[list[int], list[int]]]:
    """Per level, the places in the log of the siblings left and right of the path from a leaf to the segment's root."""
    found = []
    for level in range(height):
        first, count = index - index % FANOUT, -(-items // FANOUT**level)
        found.append(([postorder_place(level, i, items) for i in range(first, index)],
                      [postorder_place(level, i, items) for i in range(index + 1, min(first + FANOUT, count))]))
        index //= FANOUT
    return found


def _build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One log segment for each (tree, block) of the sorted rows."""
    key, digests, rows = None, [], []

    def finish() -> None:
        if digests:
            tree, block, items = key
            rows.append((tree, block, items, "".join(completed_nodes(digests, _height(items)))))

    def batch() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)], ["tree", "block", "items", "nodes"])

    for given in batches:
        columns = [given.column(c).to_pylist() for c in ("tree", "block", "items", "digest")]
        for tree, block, items, digest in zip(*columns, strict=True):
            if (tree, block, items) != key:
                finish()
                key, digests = (tree, block, items), []
            digests.append(digest)
        yield batch()
        rows = []
    finish()
    yield batch()


def _proved_segments(spark: SparkSession, path: str, trees: DataFrame) -> DataFrame:
    """Segments of the log's first level, each with its tree's root and the ``proof`` from its own root upwards.

    ``trees`` (tree, proof) has what lies above each tree.
    """
    above = None
    for level in reversed(_levels(spark, path)):
        tops = (level.filter(F.col("items") <= SEGMENT)
                .join(trees.withColumnRenamed("tree", "of"), F.col("tree").eqNullSafe(F.col("of")))
                .select("tree", "block", "items", "nodes", F.right("nodes", F.lit(_DIGEST)).alias("root"), "proof"))
        if above is not None:
            inner = level.filter(F.col("items") > SEGMENT).select(
                "tree", F.col("block").alias("place"), F.struct("tree", "block", "items", "nodes").alias("row"))
            tops = tops.unionByName(_locate(inner, above).select("row.*", "root", "proof"))
        above = tops
    return above


def _locate(items: DataFrame, segments: DataFrame) -> DataFrame:
    """(row, root, proof) of each of ``items`` (tree, place, row) that are leaves of ``segments``.

    A segment passes its task once, before its leaves, so it isn't copied for each of them.
    """
    row = items.schema["row"].dataType
    block = F.call_function("div", F.col("place"), F.lit(SEGMENT))
    leaves = items.select("tree", block.alias("block"), "place", "row", F.lit(None).cast("long").alias("items"),
                          *[F.lit(None).cast(t).alias(c) for c, t in (("nodes", "string"), ("root", "string"), ("proof", _PROOF))])
    heads = segments.select("tree", "block", F.lit(-1).cast("long").alias("place"), F.lit(None).cast(row).alias("row"),
                            "items", "nodes", "root", "proof")
    return (heads.unionByName(leaves).repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
            .mapInArrow(_prove, f"row {row.simpleString()}, root string, proof {_PROOF}"))


def _prove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes, root, above, count, height = "", None, [], 0, 0
    for batch in batches:
        roots, lefts, rights, ends = [], [], [], [0]
        columns = [batch.column(c).to_pylist() for c in ("block", "place", "items", "nodes", "root", "proof")]
        for block, place, items, log, top, proof in zip(*columns, strict=True):
            if place < 0:
                nodes, root, above = log, top, proof
                count, height = min(SEGMENT, items - block * SEGMENT), _height(items)
                continue
            for left, right in _siblings(place - block * SEGMENT, count, height):
                lefts.append("".join([nodes[_DIGEST * p:_DIGEST * (p + 1)] for p in left]))
                rights.append("".join([nodes[_DIGEST * p:_DIGEST * (p + 1)] for p in right]))
            lefts += [step["left"] for step in above]
            rights += [step["right"] for step in above]
            roots.append(root)
            ends.append(len(lefts))
        is_leaf = pa.array([place >= 0 for place in columns[1]], pa.bool_())
        steps = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], ["left", "right"])
        yield pa.RecordBatch.from_arrays([batch.column("row").filter(is_leaf), pa.array(roots, pa.string()),
                                          pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)], ["row", "root", "proof"])
