"""The language of texts, by sparse logistic regression on TF-IDF weights of character n-grams.

N-grams are hashed to a fixed number of buckets. How many training documents have each is counted over all of
them. The classifier, with one weight per bucket and language, is fitted on a bounded sample with the
follow-the-regularised-leader rule: its absolute penalty keeps most weights at zero, its squared penalty keeps the others small. A part
of the sample that the fit doesn't see then sets the temperature that turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


LENGTHS = (1, 2, 3)
BUCKETS = 1 << 17
UNDETERMINED = "und"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - 17)


@dataclass(frozen=True)
class LanguageModel:
    """Weights per used bucket and language; ``place`` leads from a bucket to its row, the last row is zero."""

    languages: list[str]
    place: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    idf: np.ndarray
    temperature: float


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct buckets of the whole text's n-grams in lower case, and how often each comes up."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    code, found = chars * _FACTOR, []
    for n in range(1, max(LENGTHS) + 1):
        if n > 1:
            code = (code[:-1] ^ (code[:-1] >> np.uint64(32))) * _FACTOR + chars[n - 1:]
        if n in LENGTHS:
            found.append((((code ^ (code >> np.uint64(29))) * _FACTOR) >> _SHIFT).astype(np.int32))
    buckets = np.concatenate(found)
    if len(buckets) > BUCKETS // 4:
        counts = np.bincount(buckets, minlength=BUCKETS)
        buckets = np.flatnonzero(counts).astype(np.int32)
        return buckets, counts[buckets]
    buckets.sort()
    first = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]])) if len(buckets) else np.empty(0, np.int64)
    return buckets[first], np.diff(np.append(first, len(buckets)))


def _weigh(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF values of a text, of length one together."""
    values = (1 + np.log(counts)) * idf[buckets]
    return values / (np.sqrt(values @ values) or 1)


def train(docs: DataFrame, usable: Column | None = None, per_language: int = 1_000, passes: int = 2) -> LanguageModel | None:
    """Fit a model on the rows of ``docs`` (doc_id, text, lang) that have a text and a language.

    ``usable`` is a condition on the rows to learn from. Document counts cover all of them. The classifier sees about
    ``per_language`` documents of each language, chosen by a hash of their id, or all if there are fewer; memory
    grows with the number of languages. None if nothing can be learned from.
    """
    known = (docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
             .filter(F.lit(True) if usable is None else usable))
    totals = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not totals:
        return None
    languages = sorted(totals)
    seen = (known.select("text").mapInPandas(_count_documents, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    idf = np.zeros(BUCKETS)
    idf[seen["bucket"]] = np.log((1 + sum(totals.values())) / (1 + seen["n"])) + 1

    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    share = F.create_map(*[F.lit(v) for lang, n in totals.items() for v in (lang, per_language / n)])
    sample = (known.filter(chance < share[F.col("lang")]).select("doc_id", "lang", "text")
              .mapInPandas(_sampled, "doc_id long, lang string, buckets binary, counts binary")
              .orderBy(F.xxhash64("doc_id", F.lit(1)), "lang", "buckets").toPandas())
    rows = []
    for lang, *found in zip(sample["lang"], sample["buckets"], sample["counts"], strict=True):
        buckets, counts = (np.frombuffer(f, np.int32) for f in found)
        rows.append((languages.index(lang), buckets, _weigh(buckets, counts, idf)))
    # Every sixth row sets the temperature, if there are enough.
    aside = rows[::6] if len(rows) >= 12 * len(languages) else []
    weights, intercepts = _follow_the_leader([r for i, r in enumerate(rows) if i % 6 or not aside], len(languages), passes)
    used = np.flatnonzero(weights.any(1))
    place = np.full(BUCKETS, len(used), np.int32)
    place[used] = np.arange(len(used))
    model = LanguageModel(languages, place, np.vstack([weights[used], np.zeros((1, len(languages)))]), intercepts, idf, 1.0)
    return LanguageModel(**{**vars(model), "temperature": _temperature(model, aside)})


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(row, lang_pred, score) of each row of ``docs``: the likeliest language of its whole ``text`` and its probability.

    ``row`` has all columns of ``docs``. Texts that are null or have no letter are undetermined (``und``) with score 0, and so is everything without a model.
    """
    found = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is not None:
        @F.pandas_udf("lang_pred string, score double")
        def likeliest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in texts:
                chances = [_chances(_margins(model, *_features(model, text or "")), model.temperature) for text in batch]
                best = [int(c.argmax()) for c in chances]
                yield pd.DataFrame({"lang_pred": [model.languages[b] for b in best],
                                    "score": [float(c[b]) for c, b in zip(chances, best, strict=True)]})

        found = F.when(F.col("text").rlike(r"\p{L}"), likeliest("text")).otherwise(found)
    return (docs.select(F.struct(*docs.columns).alias("row"), found.alias("found"))
            .select("row", "found.lang_pred", "found.score"))


def _features(model: LanguageModel, text: str) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = count_ngrams(text)
    return buckets, _weigh(buckets, counts, model.idf)


def _margins(model: LanguageModel, buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
    return values @ model.weights[model.place[buckets]] + model.intercepts


def _chances(margins: np.ndarray, temperature: float = 1.0) -> np.ndarray:
    grown = np.exp((margins - margins.max()) / temperature)
    return grown / grown.sum()


def _count_documents(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(BUCKETS, np.int64)
    for frame in frames:
        for text in frame["text"]:
            counts[count_ngrams(text)[0]] += 1
    found = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": found.astype(np.int32), "n": counts[found]})


def _sampled(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [count_ngrams(text) for text in frame["text"]]
        yield frame[["doc_id", "lang"]].assign(buckets=[b.tobytes() for b, _ in found],
                                               counts=[c.astype(np.int32).tobytes() for _, c in found])


def _follow_the_leader(rows: list[tuple[int, np.ndarray, np.ndarray]], languages: int, passes: int, rate: float = 0.5,
                       smooth: float = 1.0, absolute: float = 0.02, squared: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights (bucket, language) and intercepts after several passes over (language, buckets, values)."""
    pulls, squares = np.zeros((BUCKETS + 1, languages)), np.zeros((BUCKETS + 1, languages))

    def current(at: np.ndarray) -> np.ndarray:
        pull = pulls[at]
        kept = np.sign(pull) * np.maximum(np.abs(pull) - absolute, 0)
        return -kept / ((smooth + np.sqrt(squares[at])) / rate + squared)

    for _ in range(passes):
        for language, buckets, values in rows:
            # The last row is the intercept.
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            weights = current(at)
            error = _chances(x @ weights)
            error[language] -= 1
            slope = x[:, None] * error
            before = squares[at]
            after = before + slope**2
            pulls[at] += slope - (np.sqrt(after) - np.sqrt(before)) / rate * weights
            squares[at] = after
    weights = current(np.arange(BUCKETS + 1))
    return weights[:-1], weights[-1]


def _temperature(model: LanguageModel, rows: list[tuple[int, np.ndarray, np.ndarray]]) -> float:
    """The temperature under which the true languages of ``rows`` are likeliest.

    Each row counts a little for the other languages too, as if one more row had been wrong; else rows without any error would
    ask for certainty.
    """
    if not rows:
        return 1.0
    doubt = 1 / (len(rows) + 2)
    margins = [(language, _margins(model, buckets, values)) for language, buckets, values in rows]

    def loss(temperature: float) -> float:
        total = 0.0
        for language, found in margins:
            chances = np.log(np.maximum(_chances(found, temperature), 1e-300))
            total -= (1 - doubt) * chances[language] + doubt * chances.mean()
        return total

    return float(min(np.exp(np.linspace(np.log(0.05), np.log(20), 61)), key=loss))
