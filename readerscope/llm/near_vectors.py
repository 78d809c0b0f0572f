"""Near-duplicate vectors found by searching robust-pruned graphs.

Equal vectors are one node. Each vector length has shards of its own. Nodes go to the shards of their nearest cluster centres, so shards overlap. In each shard
every node gets edges to close nodes, pruned so that they lead in different directions; the edges that a node
has in its shards are united. Each node is then searched for in its shards: a greedy walk from the shard's medoids, which
widens to all neighbours within range once it gets there. Links are confirmed in double precision. An audit compares the
links of some nodes with all there are; if too few were found, the search is repeated with more overlap. Where hardly any node has
links, the audit plants near copies of some nodes and counts how many of their links a search of its own finds.

A dense group of different vectors can hold more centres than a node has shards, and then most of its pairs never meet. If the
audit still fails with the most overlap, the nodes around such centres are compared with all that can link with them, pair
by pair of bounded blocks, and if even that leaves too few links, all nodes are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerscope.llm.streams import sorted_groups
from readerscope.operators.graph import connected_components
from readerscope.sources import checkpointed

COSINE = 0.9
SHARD_NODES, MOST_SHARDS, SAMPLE_NODES = 1_500, 4_096, 20_000
CLOSE, DEGREE, SPREAD = 64, 24, 1.2
BEAM, STARTS = 8, 32
AUDITED, LINKED, RECALL = 200, 10, 0.95
BLOCK_BYTES = 16_000_000
# A node this near to a centre has all its links within twice the angle.
REACH = 2 * COSINE ** 2 - 1


def link_near_vectors(vectors: DataFrame, overlaps: tuple[int, ...] = (3, 6, 12)) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows with a cosine of at least ``COSINE``, ``component_id`` is the smallest vec_id that the row
    reaches over links. Vectors that are null, zero, or hold null or non-finite components have no links, nor do vectors of different lengths with each other.
    """
    rows = checkpointed(vectors.select("vec_id", "embedding").mapInPandas(_units, "vec_id long, digest string, unit binary"))
    nodes = checkpointed(rows.filter("digest is not null").groupBy("digest")
                         .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit"))
                         .withColumn("node", F.monotonically_increasing_id()))
    found = nodes.select("node", F.lit(0).cast("long").alias("others"), F.array().cast("array<long>").alias("linked")).limit(0)
    centres = _centres(nodes)
    if centres:
        spark = nodes.sparkSession
        some = nodes.orderBy(F.xxhash64("digest")).limit(AUDITED).select("node", "unit").toPandas()
        for overlap in overlaps:
            found = checkpointed(_search(_shards(nodes, centres, overlap)))
            recall, n_linked = _recall(nodes, found, some)
            if recall >= RECALL and n_linked < LINKED:
                planted = _near_copies(some)
                tried = _search(_shards(nodes.select("node", "copies", "unit").unionByName(spark.createDataFrame(planted, _PLANTED)), centres, overlap))
                recall, _ = _recall(nodes, checkpointed(tried), planted)
            if recall >= RECALL:
                break
        else:
            found = _recounted(found, _dense_groups(nodes, centres))
            recall, n_linked = _recall(nodes, found, some)
            if recall < RECALL or n_linked < LINKED:
                found = _recounted(found, nodes.select(F.length("unit").alias("group"), "node", "copies", "unit", F.lit(True).alias("own")))
    per_node = found.groupBy("node").agg(F.sum("others").alias("others"))
    edges = found.select("node", F.explode("linked").alias("other"))
    components = connected_components(edges, "node", "other").join(nodes.select("node", "vec_id"), "node")
    lowest = components.groupBy("component").agg(F.min("vec_id").alias("lowest"))
    grouped = (nodes.select("node", "digest", "copies", "vec_id").join(per_node, "node", "left")
               .join(components.join(lowest, "component").select("node", "lowest"), "node", "left")
               .select("digest", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                       F.coalesce("lowest", "vec_id").alias("component_id")))
    return (rows.select("vec_id", "digest").join(grouped, "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _units(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each vector scaled to length 1, and a digest of the vector itself."""
    for frame in frames:
        digests, units = [], []
        for embedding in frame["embedding"]:
            vector = np.array([np.nan] if embedding is None else embedding, dtype=float)
            largest = np.abs(vector).max(initial=0)
            usable = np.isfinite(largest) and largest > 0
            digests.append(xxhash.xxh3_128_hexdigest((vector + 0.0).tobytes()) if usable else None)
            units.append((vector / largest / np.linalg.norm(vector / largest)).tobytes() if usable else None)
        yield pd.DataFrame({"vec_id": frame["vec_id"], "digest": digests, "unit": units})


def _matrix(units: Iterable[bytes]) -> np.ndarray:
    """Vectors of one length."""
    units = list(units)
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


def _by_length(frame: pd.DataFrame) -> Iterable[tuple[int, pd.DataFrame]]:
    """The rows of each vector length, after that length."""
    return frame.groupby(frame["unit"].map(len) // 8)


def _centres(nodes: DataFrame) -> dict[int, np.ndarray]:
    """The cluster centres of each vector length; one without a direction where all nodes fit in one shard."""
    counts = nodes.groupBy((F.length("unit") / 8).cast("int").alias("width")).count().orderBy("width").collect()
    return {width: np.zeros((1, width)) if n < SHARD_NODES else _clustered(nodes.filter(F.length("unit") == 8 * width), n)
            for width, n in counts}


def _clustered(nodes: DataFrame, n_nodes: int) -> np.ndarray:
    """Cluster centres by a few k-means passes over a bounded sample of the nodes."""
    share = min(1.0, SAMPLE_NODES / n_nodes)
    chosen = F.pmod(F.xxhash64("digest"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1
    sample = _matrix(nodes.filter(chosen).select("unit").limit(SAMPLE_NODES).toPandas()["unit"])
    k = min(MOST_SHARDS, n_nodes // SHARD_NODES + 1, len(sample))
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:k]]
    for _ in range(8 if k > 1 else 0):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres)
    return centres


def _shards(nodes: DataFrame, centres: dict[int, np.ndarray], overlap: int) -> DataFrame:
    """(shard, node, copies, unit, shards): each node in the shards of its ``overlap`` nearest centres."""
    firsts = dict(zip(centres, np.cumsum([0, *map(len, centres.values())]).tolist(), strict=False))

    def assign(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, rows in _by_length(frame):
                near = np.argsort(-(_matrix(rows["unit"]) @ centres[width].T), axis=1, kind="stable")
                yield rows.assign(shards=list(np.sort((firsts[width] + near[:, :overlap]).astype(np.int32), axis=1)))

    return (nodes.select("node", "copies", "unit")
            .mapInPandas(assign, "node long, copies long, unit binary, shards array<int>")
            .withColumn("shard", F.explode("shards")))


def _search(shards: DataFrame) -> DataFrame:
    """(node, others, linked): how many rows a node links with, and enough of the links to connect its group.

    A pair that meets in several shards counts in the first of them.
    """
    by_shard = shards.repartition("shard").sortWithinPartitions("shard", "node")
    edges = by_shard.select("shard", "node", "unit").mapInPandas(_build, "node long, neighbours array<long>")
    united = edges.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    return (shards.join(united, "node").repartition("shard").sortWithinPartitions("shard", "node")
            .mapInPandas(_walk, "node long, others long, linked array<long>"))


def _build(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pruned edges of each shard in both directions, so that every node can be reached."""
    for group in sorted_groups(frames, ["shard"]):
        nodes = group["node"].to_numpy(np.int64)
        units = _matrix(group["unit"])
        edges = [np.empty((2, 0), np.int64)]
        for start in range(0, len(nodes), 256):
            cosines = units[start:start + 256] @ units.T
            cosines[np.arange(len(cosines)), start + np.arange(len(cosines))] = -2
            most = min(CLOSE, len(nodes) - 1)
            near = np.argpartition(-cosines, most, axis=1)[:, :most]
            near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosines, near, 1), axis=1, kind="stable"), 1)
            row, column = np.nonzero(_prune(np.take_along_axis(cosines, near, 1), units[near]))
            edges.append(np.stack([start + row, near[row, column]]))
        here, there = np.concatenate(edges, axis=1)
        here, there = np.concatenate([here, there]), np.concatenate([there, here])
        order = np.argsort(here, kind="stable")
        ends = np.searchsorted(here[order], np.arange(1, len(nodes)))
        yield pd.DataFrame({"node": nodes, "neighbours": np.split(nodes[there[order]], ends)})


def _prune(cosines: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Which candidates, closest first, stay: those not clearly closer to one that stays than to the node itself."""
    apart = 1 - cosines
    between = 1 - candidates @ candidates.transpose(0, 2, 1)
    open_, kept = np.ones(apart.shape, bool), np.zeros(apart.shape, bool)
    for k in range(apart.shape[1]):
        take = open_[:, k] & (kept.sum(1) < DEGREE)
        kept[:, k] = take
        open_ &= ~(take[:, None] & (SPREAD * between[:, k] <= apart))
    return kept


def _walk(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for group in sorted_groups(frames, ["shard"]):
        nodes, copies = group["node"].to_numpy(np.int64), group["copies"].to_numpy(np.int64)
        units = _matrix(group["unit"])
        # Of the united edges, those within the shard: neighbours of node k are there[ends[k]:ends[k + 1]].
        here = np.repeat(np.arange(len(nodes)), [len(n) for n in group["neighbours"]])
        ids = np.concatenate([*group["neighbours"], np.empty(0, np.int64)]).astype(np.int64)
        there = np.minimum(np.searchsorted(nodes, ids), len(nodes) - 1)
        inside = nodes[there] == ids
        graph = np.searchsorted(here[inside], np.arange(len(nodes) + 1)), there[inside]
        mine = np.stack(group["shards"])
        shard, none = group["shard"].iloc[0], np.iinfo(np.int32).max
        starts = _medoids(units)
        others, linked = np.zeros(len(nodes), np.int64), [[] for _ in nodes]
        parent = np.arange(len(nodes))
        for start in range(0, len(nodes), 512):
            left, right = _in_range(units, graph, starts, np.arange(start, min(start + 512, len(nodes))))
            common = (mine[left, :, None] == mine[right, None, :]).any(2)
            first = np.where(common, mine[left], none).min(1, initial=none)
            np.add.at(others, left[first == shard], copies[right[first == shard]])
            for a, b in zip(left.tolist(), right.tolist(), strict=True):
                while parent[a] != a:
                    parent[a] = a = parent[parent[a]]
                root = a
                while parent[b] != b:
                    parent[b] = b = parent[parent[b]]
                if root != b:
                    parent[b] = root
                    linked[root].append(nodes[b])
        yield pd.DataFrame({"node": nodes, "others": others, "linked": linked})


def _medoids(units: np.ndarray) -> np.ndarray:
    """The node nearest to the mean, then always the one farthest from all before: a start near every part of the shard."""
    chosen = [int((units @ units.mean(0)).argmax())]
    nearest = units @ units[chosen[0]]
    while len(chosen) < min(STARTS, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return np.unique(chosen)


def _in_range(units: np.ndarray, graph: tuple[np.ndarray, np.ndarray], starts: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) pairs with a cosine of at least ``COSINE`` that the walks reach, without the query itself."""
    n, (ends, there) = len(queries), graph
    met = np.zeros((n, len(units)), bool)
    best = np.full((n, BEAM), -1, np.int64)  # the closest nodes met by each walk
    cosine, opened = np.full((n, BEAM), -2.0), np.ones((n, BEAM), bool)
    row, node = np.repeat(np.arange(n), len(starts)), np.tile(starts, n)
    found = []
    while len(row):
        met[row, node] = True
        cosines = np.einsum("ij,ij->i", units[queries[row]], units[node])
        in_range = cosines >= COSINE
        found.append((row[in_range], node[in_range]))
        # The closest of the new nodes join the walk's best ones.
        order = np.lexsort((-cosines, row))
        row, node, cosines = row[order], node[order], cosines[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        top = place < BEAM
        new, new_cosine = np.full((n, BEAM), -1, np.int64), np.full((n, BEAM), -2.0)
        new[row[top], place[top]], new_cosine[row[top], place[top]] = node[top], cosines[top]
        best, cosine = np.hstack([best, new]), np.hstack([cosine, new_cosine])
        opened = np.hstack([opened, new < 0])
        keep = np.argsort(-cosine, axis=1, kind="stable")[:, :BEAM]
        best, cosine, opened = (np.take_along_axis(x, keep, 1) for x in (best, cosine, opened))
        # Open those, and all new ones in range however many there are.
        at, column = np.nonzero(~opened)
        opened[:] = True
        pairs = np.unique(np.concatenate([at * len(units) + best[at, column],
                                          found[-1][0] * len(units) + found[-1][1]]))
        first, degree = ends[pairs % len(units)], np.diff(ends)[pairs % len(units)]
        row = np.repeat(pairs // len(units), degree)
        near = there[np.arange(len(row)) + np.repeat(first - np.cumsum(degree) + degree, degree)]
        unmet = ~met[row, near]
        pairs = np.unique(row[unmet] * len(units) + near[unmet])
        row, node = pairs // len(units), pairs % len(units)
    row, node = (np.concatenate(x) for x in zip(*found, strict=True))
    other = queries[row] != node
    return queries[row[other]], node[other]


def _dense_groups(nodes: DataFrame, centres: dict[int, np.ndarray]) -> DataFrame:
    """(group, node, copies, unit, own): the nodes around centres that are near-duplicates of each other.

    A group's own nodes have their nearest such centre in it and within range; with them stand all nodes that can link with one of them.
    """
    dense = {width: found for width, own in centres.items() if len((found := _dense_centres(own))[1])}

    def assign(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, rows in _by_length(frame):
                if width in dense:
                    among, starts = dense[width]
                    cosines = np.maximum.reduceat(_matrix(rows["unit"]) @ among.T, starts, axis=1)
                    row, column = np.nonzero(cosines >= REACH - 1e-9)
                    own = (cosines[row, column] >= COSINE) & (cosines.argmax(1)[row] == column)
                    yield rows.iloc[row].assign(group=width * MOST_SHARDS + column, own=own)

    return nodes.select("node", "copies", "unit").mapInPandas(assign, "group long, node long, copies long, unit binary, own boolean")


def _dense_centres(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centres with another one in range, those that are connected side by side, and where each such group starts."""
    lengths = np.linalg.norm(centres, axis=1, keepdims=True)
    centres = centres / np.where(lengths > 0, lengths, 1)
    near = centres @ centres.T >= COSINE
    np.fill_diagonal(near, False)
    dense = near.any(1)
    centres, near = centres[dense], near[np.ix_(dense, dense)]
    group = np.arange(len(centres))
    for k in range(len(centres)):
        group[np.isin(group, group[near[k]])] = group[k]
    order = np.argsort(group, kind="stable")
    return centres[order], np.unique(group[order], return_index=True)[1]


def _recounted(found: DataFrame, members: DataFrame) -> DataFrame:
    """``found`` with exact numbers for each group's own nodes, which are compared with all members of the group."""
    members = checkpointed(members)
    blocks = members.groupBy("group").agg(F.ceil(F.sum(F.length("unit")) / F.lit(BLOCK_BYTES)).cast("int").alias("n_blocks"))
    pairs = (members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .withColumn("x", F.least("block", "with")).withColumn("y", F.greatest("block", "with")))
    exact = (pairs.select("group", "x", "y", "block", "node", "copies", "unit", "own").repartition("group", "x", "y")
             .sortWithinPartitions("group", "x", "y", "block", "node")
             .mapInPandas(_compare, "node long, others long, linked array<long>"))
    own = members.filter("own").select("node", F.lit(True).alias("own"))
    rest = found.join(own, "node", "left").select("node", F.when(F.col("own"), 0).otherwise(F.col("others")).alias("others"), "linked")
    return checkpointed(rest.unionByName(exact))


def _compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links between two blocks, or within one: how many rows each own node links with, and enough links to connect them."""
    for members in sorted_groups(frames, ["group", "x", "y"]):
        nodes, copies = members["node"].to_numpy(np.int64), members["copies"].to_numpy(np.int64)
        own = members["own"].to_numpy(bool)
        units = _matrix(members["unit"])
        within = members["x"].iloc[0] == members["y"].iloc[0]
        cut = 0 if within else int((members["block"] == members["x"].iloc[0]).sum())
        left, right = slice(0, len(nodes) if within else cut), slice(cut, len(nodes))
        others, linked = np.zeros(len(nodes), np.int64), [[] for _ in nodes]
        label = np.arange(len(nodes))
        for start in range(0, left.stop, 256):
            rows = np.arange(start, min(start + 256, left.stop))
            near = units[rows] @ units[right].T >= COSINE
            if within:
                near[np.arange(len(rows)), rows] = False
            near &= own[rows, None] | own[None, right]
            others[rows] += near @ copies[right]
            if not within:
                others[right] += copies[rows] @ near
            for k in np.flatnonzero(near.any(1)):
                labels = label[right][near[k]]
                apart = np.unique(labels[labels != label[rows[k]]])
                if len(apart):
                    linked[rows[k]] += nodes[apart].tolist()
                    label[np.isin(label, apart)] = label[rows[k]]
        yield pd.DataFrame({"node": nodes, "others": np.where(own, others, 0), "linked": linked})


_PLANTED = "node long, unit binary, copies long"


def _near_copies(some: pd.DataFrame) -> pd.DataFrame:
    """For each of these nodes a new one, with a cosine to it between ``COSINE`` and 1; it stands for no row."""
    rng = np.random.default_rng(3)
    units = []
    for unit in some["unit"]:
        vector = np.frombuffer(unit)
        aside = rng.normal(size=len(vector))
        aside -= (aside @ vector) * vector
        cosine, length = rng.uniform(COSINE + 0.001, 1), np.linalg.norm(aside)
        near = cosine * vector + np.sqrt(1 - cosine ** 2) * aside / length if length > 1e-6 else vector
        units.append((near / np.linalg.norm(near)).tobytes())
    return pd.DataFrame({"node": -1 - some["node"].to_numpy(np.int64), "unit": units, "copies": 0})


def _recall(nodes: DataFrame, found: DataFrame, some: pd.DataFrame) -> tuple[float, int]:
    """Share of all links of ``some`` nodes that the search found, and how many of them have links.

    The nodes are compared with every other node. The share is the smaller of that of all these links and the mean of the nodes'
    own shares, so that neither a large group hides what small ones lack nor the other way round.
    """
    ids = some["node"].to_numpy(np.int64)
    queries = {width: (rows.index.to_numpy(), _matrix(rows["unit"])) for width, rows in _by_length(some)}

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(ids), np.int64)
        for frame in frames:
            for width, rows in _by_length(frame):
                if width in queries:
                    at, units = queries[width]
                    near = _matrix(rows["unit"]) @ units.T >= COSINE
                    near &= rows["node"].to_numpy(np.int64)[:, None] != ids[at]
                    total[at] += (near * rows["copies"].to_numpy(np.int64)[:, None]).sum(0)
        yield pd.DataFrame({"node": ids, "others": total})

    def totals(counts: DataFrame) -> np.ndarray:
        per_node = dict(counts.groupBy("node").agg(F.sum("others")).collect())
        return np.array([per_node.get(node, 0) for node in ids.tolist()])

    true = totals(nodes.mapInPandas(compare, "node long, others long"))
    hit = totals(found.filter(F.col("node").isin(ids.tolist())))[true > 0]
    true = true[true > 0]
    return (min(hit.sum() / true.sum(), (hit / true).mean()) if len(true) else 1.0), len(true)
