"""Benchmark search, personal data, toxicity and URL lists."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from readerscope.llm import contamination, personal_data, toxicity, url_lists


def test_benchmark_items_equal_all_pairs(spark):
    rng = random.Random(1)

    def words(n: int) -> list[str]:
        return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]

    items = [words(n) for n in (3, 5, 8, 15, 40, 40, 300)] + [[]]
    docs: list[str | None] = [None, "", " ".join(items[0])]
    for _ in range(60):
        item = list(rng.choice(items))
        for _ in range(rng.choice([0, 0, 1, 2, 8])):
            if item:
                item[rng.randrange(len(item))] = "changed"
        docs.append(" ".join(words(rng.choice([0, 50, 3000])) + item + words(20)))

    def cut(text: str | None) -> set:
        w = (text or "").split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    item_sets = [cut(" ".join(i)) for i in items]
    expected = {(d, i) for d, text in enumerate(docs) for i, s in enumerate(item_sets)
                if s and 100 * len(s & cut(text)) >= 80 * len(s)}
    rows = list(enumerate(docs))
    table = spark.createDataFrame(rows + rows[5:7], "doc_id long, text string").withColumn("item_id", F.lit(1))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = contamination.find_benchmark_items(table, benchmark)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == sorted(expected)
    clean = contamination.without_benchmark_items(table, benchmark)
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(docs))) - {d for d, _ in expected}


def test_sketches_decide_which_pairs_are_counted(spark, monkeypatch):
    words = [f"w{i}" for i in range(400)]
    items = spark.createDataFrame([(i, " ".join(words[i * 40:i * 40 + 40])) for i in range(10)], "item_id long, text string")
    # Document 0 contains item 0 and a fifth of each other item; the columns have the names of the operator's own.
    text = " ".join(words[:40] + [w for i in range(1, 10) for w in [*words[i * 40:i * 40 + 12], "x"]])
    docs = spark.createDataFrame([(0, text, 1, 2), (None, text, 1, 2), (2, "clean", 1, 2)], "doc_id long, text string, text_hash int, _id int")
    counted, search = [], contamination.candidates

    def spied(*tables):
        counted.extend(search(*tables).collect())
        return search(*tables)

    monkeypatch.setattr(contamination, "candidates", spied)
    found = contamination.find_benchmark_items(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (None, 0)}
    assert 2 <= len(counted) < 10  # of 20 pairs that share shingles
    assert [tuple(r) for r in contamination.without_benchmark_items(docs, items).collect()] == [(2, "clean", 1, 2)]


def reference_spans(text: str) -> list[tuple]:
    """The four base kinds by Python's regular expressions."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


@pytest.mark.parametrize("section", [4_000, 1])
def test_personal_data_equals_reference(spark, monkeypatch, section):
    monkeypatch.setattr(personal_data, "SECTION_CHARS", section)
    # All invented: pieces of addresses and numbers, put together at random.
    rng = random.Random(2)
    pieces = ["a.b@c.de", "x@y", "@", ".", "..", "_d@e.f", "-", " ", "  ", "1.2.3.4", ".5", "300.1.1.1", "0001.2.3.4", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "79927398713", "+1 (555) 010-9999", "+", "12", "é", "😀", "\n", "00000000000000", ")", "a", "", "%"]
    texts = [None, "", "1 " * 20_000, "a@" + "b." * 20_000 + "c", "9" * 50_000]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.find_personal_data(docs).collect():
        base = [(s["start"], s["kind_no"], s["end"]) for s in r["spans"] if s["kind_no"] < 4]
        assert base == reference_spans(r["text"] or ""), r["text"][:200]


def test_checksums_context_and_masks(spark):
    # An account number made for examples, one with a wrong check digit, and an invented national id.
    texts = ["pay GB82 WEST 1234 5698 7654 32 now", "pay GB83 WEST 1234 5698 7654 32 now", "his social security no 078-05-1120.",
             "part 078-05-1120", "mail a@b.co or +1 555 010 9999!", None]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    masked = personal_data.mask_personal_data(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in masked] == ["pay [IBAN] now", texts[1], "his social security no [NATIONAL_ID].", texts[3],
                                           "mail [EMAIL] or [PHONE]!", None]
    assert masked[0]["n_chars"] == len("pay [IBAN] now")


def test_toxicity_on_held_out_texts(spark):
    # Invented words stand for toxic ones.
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        text = ["".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 200))]
        toxic = i % 6 == 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["blorgface", "Zukkbrain"])
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.unionByName(docs.limit(3)), F.col("doc_id") % 5 != 0)
    scored = toxicity.score(docs, model).filter("doc_id % 5 = 0").collect()
    assert sum((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scored) >= 0.97 * len(scored)
    odd = toxicity.score(spark.createDataFrame([(None,), ("",), ("x",)], "text string"), model).collect()
    assert all(0 <= r["toxicity"] <= 1 for r in odd)
    assert toxicity.train(docs, docs.filter("toxic = 0")) is None


def test_url_lists_by_time(spark):
    def day(n: int) -> dt.datetime:
        return dt.datetime(2025, 1, n)

    entries = spark.createDataFrame([
        ("bad.example", "a", "add", day(5)), ("bad.example", "a", "add", day(6)), ("bad.example", "a", "remove", day(10)),
        ("bad.example", "a", "add", day(20)), ("ok.example/x/", "b", "add", day(1)), ("ok.example", "b", "remove", day(1)),
        (None, "a", "add", day(1)), ("tie.example", "a", "add", day(3)), ("tie.example", "a", "remove", day(3))],
        "pattern string, list string, action string, changed_at timestamp")
    cases = [("http://WWW.bad.example:80/p?q", day(4), []), ("http://www.bad.example/p", day(5), ["a"]),
             ("https://bad.example", day(10), []), ("https://bad.example/#x", day(25), ["a"]),
             ("http://notbad.example/", day(7), []), ("http://ok.example/x/y", day(2), ["b"]),
             ("http://ok.example/xy", day(2), []), ("http://tie.example/", day(4), []), (None, day(4), []),
             ("http://bad.example/", None, []), ("", day(7), [])]
    captures = spark.createDataFrame([(i, u, t) for i, (u, t, _) in enumerate(cases)],
                                     "page_id long, url string, fetched_at timestamp").withColumn("list", F.lit(0))
    got = url_lists.apply_lists(captures.unionByName(captures), entries).orderBy("page_id").collect()
    assert [r["lists"] for r in got] == [c[2] for c in cases for _ in range(2)]
    assert all(r["blocked"] == bool(r["lists"]) for r in got)


def test_context_counts_after_a_national_id_too(spark):
    # Made up for the test.
    docs = spark.createDataFrame([(1, "078-05-1120 is his social security number"), (2, "078-05-1120 is a part number")], "doc_id long, text string")
    got = [r["text"] for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert got == ["[NATIONAL_ID] is his social security number", "078-05-1120 is a part number"]


def test_a_text_full_of_addresses_is_masked_whole(spark):
    # Invented addresses; the extra columns have the names that the operator itself uses.
    text = "a.b@c.de " * 60_000
    docs = spark.createDataFrame([(1, text, "s", "t"), (2, None, "s", "t")], "doc_id long, text string, spans string, sections string")
    masked = personal_data.mask_personal_data(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in masked] == [(1, "[EMAIL] " * 60_000, "s", "t"), (2, None, "s", "t")]
