"""Near-duplicate texts and vectors against comparing all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

import corpus_pipeline
from readerscope.llm import near_duplicates, near_vectors
from readerscope.llm.words import shingles


def components(n: int, linked) -> list[int]:
    label = list(range(n))
    for a, b in itertools.combinations(range(n), 2):
        if linked(a, b) and label[a] != label[b]:
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    return label


def word_shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_documents_equal_all_pairs(spark):
    rng = random.Random(3)

    def word() -> str:
        return "".join(rng.choices("abcde", k=4))

    texts: list[str | None] = [None, "", "   ", "one two", "One  TWO", "one two three"]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([60, 120, 400]))]
        for edits in (0, 0, 1, 1, 2, 3, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts.append(" ".join(word() for _ in range(30_000)))
    sets = [word_shingles(t) for t in texts]
    expected = components(len(texts), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[9], (None, texts[10], "y")], "doc_id long, text string, node string")
    got = near_duplicates.link_near_duplicates(docs).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        if r["doc_id"] is not None:
            assert r["n_shingles"] == len(sets[r["doc_id"]])
            assert r["component_id"] == expected[r["doc_id"]]
            assert r["kept"] == (r["doc_id"] == r["component_id"])
    assert next(r for r in got if r["doc_id"] is None)["component_id"] == expected[10]


def test_signatures_within_the_distance_share_an_index_key():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 1 << 16, near_duplicates.VALUES, dtype=np.uint16)
    for percent in (80, 85):
        distance = near_duplicates.search_distance(percent)
        for _ in range(200):
            b = a.copy()
            b[rng.choice(len(b), distance, replace=False)] ^= np.uint16(1)
            keys = near_duplicates.index_keys(np.stack([a, b]), distance)
            assert (keys[0] == keys[1]).any()


def test_corpus_keeps_one_of_texts_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(200)]
    texts = []
    for changed in ((), (20, 60, 100, 140), (20, 50, 80, 110, 140, 170)):  # Jaccard 176/216 and 166/226 with the first
        texts.append(" ".join("new" + w if i in changed else w for i, w in enumerate(words)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["doc_id"] for r in near_duplicates.link_near_duplicates(docs).filter("kept").orderBy("doc_id").collect()] == [0, 1, 2]
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").orderBy("doc_id").collect()] == [0, 2]


def test_corpus_drops_only_the_near_copy_of_rows_that_share_an_id(spark):
    words = [f"w{i}" for i in range(200)]
    text, copy, clean, other = " ".join(words), " ".join([*words[:-1], "new"]), " ".join(words[::-1]), " ".join(words[::3])
    docs = spark.createDataFrame([(1, text), (None, copy), (None, clean), (7, copy), (7, other)], "doc_id long, text string")
    got = {tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert got == {(1, text), (None, clean), (7, other)}


def test_no_documents(spark):
    assert near_duplicates.link_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert near_vectors.link_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_short_texts_are_one_shingle():
    assert len(shingles("a b c")) == 1 and len(shingles("a b c d e f")) == 2 and not len(shingles(None))


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    rows = [(b + rng.normal(size=16) * s).tolist() for b in base for s in (0, 0, 0.2, 0.3, 0.4)]
    rows += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    units = [np.array(v, float) / np.linalg.norm(v) for v in rows[:300]]
    near = np.stack(units) @ np.stack(units).T >= 0.9
    expected = components(300, lambda a, b: near[a, b]) + list(range(300, len(rows)))
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in near_vectors.link_near_vectors(vectors).collect()}
    assert [got[i]["component_id"] for i in range(len(rows))] == expected
    assert [got[i]["n_links"] for i in range(len(rows))] == [*(near.sum(1) - 1), 0, 0, 0, 0, 0]


@pytest.mark.parametrize("recall", [0.95, 1.01])  # the second is never reached, so all nodes are compared
def test_dense_group_over_many_shards_keeps_its_links(spark, monkeypatch, recall):
    monkeypatch.setattr(near_vectors, "RECALL", recall)
    monkeypatch.setattr(near_vectors, "SHARD_NODES", 20)
    monkeypatch.setattr(near_vectors, "BLOCK_BYTES", 60_000)
    rng = np.random.default_rng(8)
    dense = rng.normal(size=32) + rng.normal(size=(1_200, 32)) * 0.25
    pairs = np.repeat(rng.normal(size=(400, 32)), 2, axis=0) + rng.normal(size=(800, 32)) * 0.1
    rows = np.concatenate([dense, pairs])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    true = (units @ units.T >= 0.9).sum(1) - 1
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in near_vectors.link_near_vectors(vectors, overlaps=(2,)).collect()}
    n_links = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (n_links <= true).all()
    assert n_links[:1_200].tolist() == true[:1_200].tolist()
    assert n_links[1_200:].sum() >= min(recall, 1) * true[1_200:].sum()


def test_vectors_of_each_length_link_among_themselves(spark):
    rng = np.random.default_rng(2)
    rows = [(1 + rng.normal(size=width) * 0.05).tolist() for width in (3, 16, 5) for _ in range(20)]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = near_vectors.link_near_vectors(vectors).orderBy("vec_id").collect()
    assert [(r["n_links"], r["component_id"]) for r in got] == [(19, i // 20 * 20) for i in range(60)]


def test_one_text_is_kept_of_copies_that_share_an_id_or_have_none(spark):
    words = [f"word{i}" for i in range(60)]
    texts = [" ".join(words + [end]) for end in ("a", "b", "c")]
    large = 9_007_199_254_740_993  # not a whole number for a double
    docs = spark.createDataFrame([(5, texts[0]), (5, texts[1]), (None, texts[2]), (None, "alone"), (large, "also alone"), (8, None)],
                                 "doc_id long, text string")
    found = near_duplicates.link_near_duplicates(docs).collect()
    assert sum(r["kept"] for r in found if r["n_shingles"] > 50) == 1
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in found if r["n_shingles"] < 50} == {
        (None, None, True), (large, large, True), (8, 8, True)}


@pytest.mark.parametrize("broken", [False, True])
def test_few_links_among_many_vectors_are_found_even_if_the_search_finds_nothing(spark, monkeypatch, broken):
    monkeypatch.setattr(near_vectors, "SHARD_NODES", 500)
    search, planted = near_vectors._search, []

    def spied(shards):
        planted.append(shards.filter("node < 0").count())
        return search(shards).filter("not " + str(broken).lower())

    monkeypatch.setattr(near_vectors, "_search", spied)
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(3_000, 32))
    rows[4:8] = rows[:4] + rng.normal(size=(4, 32)) * 0.1
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = near_vectors.link_near_vectors(vectors, overlaps=(3,)).filter("n_links > 0").orderBy("vec_id").collect()
    assert [(r["vec_id"], r["component_id"]) for r in got] == [(i, i % 4) for i in range(8)]
    assert planted == [0, 3 * near_vectors.AUDITED]
