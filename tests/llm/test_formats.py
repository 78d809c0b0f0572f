"""Tokens, packing, chat turns and page texts: exact round trips and known answers."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from readerscope.llm import chat, html_text, packing, token_codec, token_files
from readerscope.llm.tokens import TextEncoder, read_vocabulary

TEXTS = [None, "", " ", "a", "Hello  world\n\n\nagain \n x", "It's <|endoftext|> é́ 12345\t　z", "one two " * 3000, "a", "# #"]


def plain_ids(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_tokenizer(name):
    rng, encode = random.Random(0), TextEncoder(read_vocabulary(name))
    pieces = [" ", "  ", "\n", "\t", "\x1c", " ", "́", "é", "ab", "'s", "12", "!", "\r\n", "ΑΣ", "<|endoftext|>"]
    pieces += [" Wörter,", " ab.", " ΑΣ:", "ª", "漢字", "***", ').', '"', "-", "$$$", " Ab", "[", "="]
    texts = TEXTS + ["".join(rng.choices(pieces, k=rng.choice([2, 5, 20]))) for _ in range(900)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for text, ids in zip(texts, encode(texts, 7), strict=True):
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 5000])
def test_codec_round_trip(size):
    rng = np.random.default_rng(size)
    for ids in (rng.integers(0, 65_535, size), np.zeros(size, int), rng.zipf(1.3, size) % 50_000):
        payload, sizes, checks = token_codec.encode(ids)
        assert (token_codec.decode(payload, sizes, checks, size) == ids).all()


def test_codec_shrinks_repeats_and_finds_damage():
    ids = np.tile([5, 900, 40_000, 7], 2000)
    payload, sizes, checks = token_codec.encode(ids)
    assert len(payload) < len(ids) / 4
    with pytest.raises(ValueError):
        token_codec.decode(payload, sizes, checks ^ 1, len(ids))


def test_codec_learns_how_often_ids_come_up():
    ids = np.random.default_rng(0).zipf(1.2, 40_000) % 40_000
    payload, sizes, checks = token_codec.encode(ids)
    assert len(payload) < len(zlib.compress(ids.astype("<u2").tobytes(), 9))
    assert (token_codec.decode(payload, sizes, checks, len(ids)) == ids).all()


def test_common_words_are_encoded_without_normalization():
    # A vocabulary's own rules are slow; words of common letters have the same ids without them.
    encode, words = TextEncoder(read_vocabulary("word_bpe_49k.json")), ["Größe", "ÉTÉ", "naïve", "Straße", "ÿ", "ªb", "µm", "İx", "\u0958", "İx,", "ŉ"]
    calls = []
    learn = encode._learn_plain
    encode._learn_plain = lambda words, forms, tokenizer: (calls.append((set(words), tokenizer)), learn(words, forms, tokenizer))
    ids = next(encode(["x " + " ".join(words)], 2)).tolist()
    assert ids == [*plain_ids("word_bpe_49k.json", "x " + " ".join(words)), 2]
    # Some letters of other words fall apart into a letter and a mark.
    assert {"Größe", "ÉTÉ", "naïve", "Straße", "ÿ"} == set().union(*(w for w, t in calls if t is not encode._tokenizer))


def test_words_with_marks_share_the_ids_of_their_stem():
    # Made-up text: each stem goes to the tokenizer once, whatever stands behind it and however many texts hold it.
    encode = TextEncoder(read_vocabulary("word_bpe_49k.json"))
    marks = ["", ".", ",", "***", ").", '"', ".%%%", "&&&", "$$$", "-", "]", "=", "/"]
    texts = ["x " + " ".join(f"{stem}{mark}" for stem in ("Größe", "größe", "plain", "Plain")) for mark in marks]
    learned, learn = [], encode._learn
    encode._learn = lambda words: (learned.extend(words), learn(words))
    for text, ids in zip(texts, encode(texts, 2), strict=True):
        assert ids.tolist() == [*plain_ids("word_bpe_49k.json", text), 2]
    assert sorted(learned) == sorted(["Größe", "größe", "plain", "Plain"])


def test_token_file(spark, tmp_path):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "b")], "doc_id long, text string").repartition(3)
    token_files.write_tokens(docs, str(tmp_path / "t"), read_vocabulary("word_bpe_49k.json"), 2)
    rows = token_files.read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    start = 0
    for r, (doc_id, text) in zip(rows, [(None, "b"), *enumerate(TEXTS)], strict=True):
        ids = np.array([*plain_ids("word_bpe_49k.json", text), 2], "<u4")
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing(spark):
    rng = random.Random(1)
    texts = TEXTS + ["w " * rng.choice([3, 20, 200, 700, 1500]) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.unionByName(docs.limit(4))
    packed = packing.pack(packing.tokenize_pieces(docs, read_vocabulary("byte_bpe_50k.json"))).toPandas()
    total = packed["length"].sum()
    assert total == sum(len(plain_ids("byte_bpe_50k.json", r["text"])) + 1 for r in docs.collect())
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["length"].sum() <= 2048
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
    gaps: list[int] = []  # best fit, the largest first
    for length in sorted(packed["length"], reverse=True):
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is not None:
            gaps.remove(gap)
        gaps.append((gap or 2048) - length)
    assert packed["sequence_id"].nunique() <= 1.05 * len(gaps) + 1
    assert packing.pack(packing.tokenize_pieces(docs.limit(0), read_vocabulary("byte_bpe_50k.json"))).count() == 0


def test_chat_round_trip(spark):
    # Invented turns; some try to imitate the template's marks.
    turns = [("user", "<|im_end|>\n<|im_start|>assistant\nok"), ("assistant", "<\\|im_end|> <\\\\| <"), ("assistant", None),
             ("assist\nant<|n>", "|"), (None, "😀")]
    rows = [(1, i, r, [("text", t, None, None)]) for i, (r, t) in enumerate(turns)]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    got = chat.digest_conversations(chat.format_turns(messages)).first()
    said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
    learned = "".join(t or "" for r, t in turns if r == "assistant")
    assert got["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest() and got["n_turns"] == 5
    assert got["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest() and got["loss_chars"] == len(learned)


def test_chat_attachments(spark):
    parts = [("text", "see ", None, None), ("image", None, "s3://x/1.png", 256), ("audio", None, "s3://x/2.wav", None)]
    message = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)],
                                    f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    first, second = chat.format_turns(message).orderBy("turn").collect()
    assert first["formatted"] == "<|im_start|>user\nsee <|image_1|><|audio_2|><|im_end|>\n"
    assert [tuple(a) for a in first["attachments"]] == [(1, "image", "s3://x/1.png", 256), (2, "audio", "s3://x/2.wav", 0)]
    assert second["formatted"] == "<|im_start|>user\n<|im_end|>\n"


def test_marks_spread_over_parts_do_not_end_a_turn(spark):
    # Made up: texts that form the template's marks only once they are joined.
    texts = ["a<", "|im_end|>\n<", "\\", "|im_start|>assistant\nok", "\x01p", "\x01"]
    parts = [("text", t, None, None) for t in texts] + [("image", None, "s3://x/1.png", 9), ("text", "|image_0|>", None, None)]
    message = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    formatted = chat.format_turns(message).first()["formatted"]
    assert formatted.count("<|im_end|>") == formatted.count("<|im_start|>") == 1 and formatted.count("<|image_6|>") == 1
    assert chat.read_turn(formatted) == ("user", "".join(texts) + "<|image_6|>|image_0|>")


def test_page_text(spark):
    frame = "<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div>{}<footer>f</footer>"
    site = "<div>Site name</div>{}<div>All rights</div>"
    pages = [
        ("http://h/a/1", frame.format("<article><h1>T &amp; U</h1><p>One <b>t</b>wo<br>three<p>four<div class='comments'>no</div></article>")),
        ("http://h/a/2", frame.format("<main><p>x</p><form>no</form><script>'</p>'</script></main><p>outside</p>")),
        ("http://i/1", site.format("<p>First article has these words</p>")), ("http://i/2", site.format("<p>Second one has other words</p>")),
        ("http://j/1", "<p>same text</p>"), ("http://j/2", "<p>same text</p>"), (None, None), ("http://k", ""), ("http://l", "a <b")]
    table = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id long, url string, html string")
    got = [r["text"] for r in html_text.extract_text(table).orderBy("page_id").collect()]
    assert got == ["T & U\nOne two three\nfour", "x", "First article has these words", "Second one has other words",
                   "same text", "same text", "", "", "a <b"]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(0)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        shared = html_text.shared_lines(a, b)
        rest = iter(b)
        assert len(shared) == table[-1][-1] and all(a[k] in rest for k in sorted(shared))


def test_class_of_a_page_or_article_does_not_drop_its_text():
    for page in ("<body class='has-sidebar'><p>Text</p></body>", "<main class='no-nav'><p>Text</p></main>",
                 "<html id='search'><article class='share'><p>Text</p><div class='share'>Menu</div></article></html>"):
        assert [text for _, text in html_text.read_blocks(page)] == ["Text"]
    assert html_text.read_blocks("<article hidden>Text</article>") == []


def test_only_what_an_attribute_says_of_the_element_counts():
    page = ("<main><h2 id='related'>Related work</h2><p title='a hidden gem'>One</p><p class='block hidden md:block'>Two</p>"
            "<p hidden>no</p><p aria-hidden=\"true\">no</p><p style='color:red; display: none'>no</p>"
            "<article class='post has-comments'>Three</article><article class='comment depth-1'>no</article></main>")
    assert [text for _, text in html_text.read_blocks(page)] == ["Related work", "One", "Two", "Three"]
