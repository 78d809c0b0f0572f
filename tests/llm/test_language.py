"""Language identification: accuracy on texts it has not seen, sparse weights, calibrated scores and odd input."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from readerscope.llm import language

# Made-up vocabularies, each from its own syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "su"], "bb": ["ber", "sch", "ung", "ein", "ach"], "cc": ["eau", "ère", "oi", "ment", "ka"]}


def text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, lang, rng.choice([3, 20, 100])), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), [8, 1, 1], k=900))]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 + 3 = 15!", "bb"), (1003, text(rng, "cc", 60_000), None), (None, "kato", None)]
    docs = spark.createDataFrame(rows + odd + rows[:2], "doc_id long, text string, lang string").withColumn("lang_pred", F.lit(1))
    model = language.train(docs, F.col("doc_id") % 3 != 0, per_language=150)
    assert model.languages == ["aa", "bb", "cc"]
    found = [(r["row"], r["lang_pred"], r["score"]) for r in language.identify(docs, model).collect()]
    assert len(found) == len(rows) + len(odd) + 2
    unseen = [(row["lang"] == pred, score) for row, pred, score in found if row["doc_id"] is not None and row["doc_id"] < 1000 and row["doc_id"] % 3 == 0]
    right = np.mean([r for r, _ in unseen])
    assert right > 0.97 and abs(np.mean([s for _, s in unseen]) - right) < 0.05
    by_id = {row["doc_id"]: (pred, score) for row, pred, score in found}
    assert by_id[1000] == by_id[1001] == by_id[1002] == ("und", 0.0)
    assert by_id[1003][0] == "cc" and by_id[None][0] == "aa"


def test_absolute_penalty_drops_weak_ngrams():
    rng = random.Random(6)
    rows = []
    for i in range(200):
        buckets, counts = language.count_ngrams(text(rng, list(SYLLABLES)[i % 3], 10) + f" {rng.random()}")
        rows.append((i % 3, buckets, counts / np.linalg.norm(counts)))
    weights = [language._follow_the_leader(rows, 3, 1, absolute=a)[0] for a in (0.0, 0.1)]
    assert 0 < np.count_nonzero(weights[1]) < np.count_nonzero(weights[0]) / 2


def test_counts_equal_plain_counting():
    rng = random.Random(4)
    for words in (0, 1, 50, 30_000):
        sample = text(rng, "cc", words).title()
        buckets, counts = language.count_ngrams(sample)
        assert counts.sum() == sum(max(0, len(sample) - n + 1) for n in language.LENGTHS)
        assert (np.diff(buckets) > 0).all() and (counts > 0).all()
    assert np.array_equal(language.count_ngrams("ÉÀ")[0], language.count_ngrams("éà")[0])


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, None, "aa")], "doc_id long, text string, lang string")
    assert language.train(docs) is None
    assert [tuple(r)[1:] for r in language.identify(docs, None).collect()] == [("und", 0.0)] * 2
    assert language.identify(docs.limit(0), None).count() == 0
