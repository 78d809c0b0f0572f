"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from readerscope.llm import manifest


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree: list[list[str]], index: int) -> list[tuple[str, str]]:
    found = []
    for nodes in tree[:-1]:
        first = index - index % 3
        found.append(("".join(nodes[first:index]), "".join(nodes[index + 1:first + 3])))
        index //= 3
    return found


def test_log_places_follow_from_subtree_sizes():
    for items in (1, 2, 3, 4, 9, 10, 28, 80, 81):
        height = next(h for h in range(9) if 3**h >= items)
        tree = levels([str(i) for i in range(items)])
        log = manifest.completed_nodes(tree[0], height)
        assert len(log) == sum(map(len, tree))
        for level, nodes in enumerate(tree):
            for index, node in enumerate(nodes):
                assert log[manifest.postorder_place(level, index, items)] == node


def test_proofs_equal_plain_trees(spark, tmp_path):
    # Sources of one leaf, of one segment and of several; repeated rows, nulls and odd texts.
    rows = [(i, "large" if i % 3 else "é", "en", i, f"text {i}\n") for i in range(2500)]
    rows += [(7, None, None, None, None), (7, None, None, None, None), (None, "one", "fr", 3, ""), (1, "", "en", 0, "😀" * 5000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    leaves = table.withColumn("leaf", manifest.document_digest()).withColumn("proof", F.lit("a clashing name"))
    path = str(tmp_path / "manifest")
    manifest.write_manifest(leaves.repartition(5), path)
    found = manifest.prove(spark, path).withColumn("folded", manifest.folded(F.col("row.leaf"), F.col("proof"))).collect()

    by_source: dict = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0] if row[0] is not None else -1, digest(*map(field, row))))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels([leaf for _, leaf in sorted(by_source[s])]) for s in sources]
    top = levels([tree[-1][0] for tree in trees])
    expected = sorted((leaf, tree[-1][0], siblings(tree, i) + siblings(top, n))
                      for n, tree in enumerate(trees) for i, leaf in enumerate(tree[0]))
    assert sorted((r["row"]["leaf"], r["subroot"], [tuple(step) for step in r["proof"]]) for r in found) == expected
    assert {r["folded"] for r in found} == {top[-1][0]} == {manifest.dataset_root(spark, path)}
    changed = manifest.prove(spark, path).filter("row.doc_id = 8").select(
        manifest.folded(F.sha2(F.lit("changed"), 256), F.col("proof"))).first()[0]
    assert changed != top[-1][0]


def test_empty_dataset(spark, tmp_path):
    table = spark.createDataFrame([], "source string, doc_id long, leaf string")
    manifest.write_manifest(table, str(tmp_path / "manifest"))
    assert manifest.dataset_root(spark, str(tmp_path / "manifest")) is None
    assert manifest.prove(spark, str(tmp_path / "manifest")).count() == 0
