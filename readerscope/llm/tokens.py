"""Token ids of whole texts, for use inside tasks.

Byte-pair encoding is slow on text with many rare words, but texts repeat most
of their words. The encoder here cuts texts at white space, where the vocabularies'
own splitting rules cut them too, and remembers the ids of each word. New words of many texts are
encoded together; most are letters and perhaps a punctuation mark, which the vocabularies cut off as well.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

# White space that an ordinary word can't hold; a word may start with one line break.
_UNUSUAL = re.compile("(?!^\n[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000])"
                      "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_MARKS = '.,;:!?"()[]{}*#%&$/+=_~-'
# Letters that Unicode normalization leaves alone and that have one letter as their small form.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(65, 170), *range(192, 256)])))
_of_letters = re.compile(f"[{_LETTERS}]+").fullmatch
_WORD_AND_MARKS = f"^(?P<stem>[{_LETTERS}]+)(?P<marks>[{re.escape(_MARKS)}]*)$"

_MAX_REMEMBERED = 1_000_000
_CHARS_AT_ONCE = 4_000_000
_WORDS_A_ROW = 500


def _is_plain(word: str) -> bool:
    """Whether a word is of letters alone, also after normalization, which takes the marks off some letters."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


def _listed(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


def _ids_of(words: list[str], known: dict[str, bytes | None]) -> pa.Array:
    return pa.array(list(map(known.__getitem__, words)), pa.large_binary())


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The vocabulary file's content; ``folder`` defaults to the environment's TOKENIZER_DIR.

    Read it where the job is defined and pass the content on: executors then need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts to ids exactly as the vocabulary's tokenizer does with ``add_special_tokens=False``.

    For vocabularies that split at white space and between letters and punctuation, and keep at most one space before a
    word. Texts that hold the name of a special token go through the tokenizer as a whole.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        # Ids of each word after a space, or after the line break it starts with. None: encode the text as a whole.
        self._known: dict[str, bytes | None] = {}
        # Ids of words and marks with nothing before them.
        self._bare: dict[str, bytes] = {}
        # Whether a token ends a word, or else begins one after a space, tells where the ids of words in a row part.
        names = self._tokenizer.get_vocab(with_added_tokens=False)
        self._ends_words = any(name.endswith("</w>") for name in names)
        self._parts = np.zeros(1 << 16, bool)
        self._parts[[i for name, i in names.items() if (name.endswith("</w>") if self._ends_words else name[0] == "\u0120")]] = True
        # Normalizing and splitting takes longer than the merges. Where it only makes letters small, common words go past it.
        normalizer, self._small = self._tokenizer.normalizer, None
        if self._ends_words and normalizer and normalizer.normalize_str(_LETTERS) == _LETTERS.lower():
            self._small = Tokenizer(self._tokenizer.model)
            self._small.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
            # The bytes of ASCII letters stand for themselves.
            self._smallest = Tokenizer(self._tokenizer.model)
            self._smallest.pre_tokenizer = WhitespaceSplit()

    def __call__(self, texts: Iterable[str | None], end_id: int) -> Iterator[np.ndarray]:
        """Ids of each text with ``end_id`` after them, as unsigned 16-bit integers; null is an empty text."""
        held, chars = [], 0
        for text in texts:
            held.append(text or "")
            chars += len(held[-1])
            if chars > _CHARS_AT_ONCE:
                yield from self._encode(held, end_id)
                held, chars = [], 0
        yield from self._encode(held, end_id)

    def _encode(self, texts: list[str], end_id: int) -> Iterator[np.ndarray]:
        if not texts:
            return
        if len(self._known) > _MAX_REMEMBERED:
            self._known.clear()
            self._bare.clear()
        # Arrow cuts the texts and numbers their different words, so that Python handles each of these once.
        cut = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n"), " ")
        starts, words = cut.offsets.to_numpy(), cut.flatten()
        begins = np.zeros(len(words), bool)
        begins[starts[:-1]] = True
        firsts = _listed(words.filter(pa.array(begins)))
        numbered = words.filter(pa.array(~begins)).dictionary_encode()
        # Marks behind a word of common letters are parted from it; any other word stays whole.
        parts = pc.extract_regex(numbered.dictionary, _WORD_AND_MARKS)
        stems = pc.coalesce(pc.struct_field(parts, "stem"), numbered.dictionary).dictionary_encode()
        marks = pc.fill_null(pc.struct_field(parts, "marks"), "").dictionary_encode()
        different, behind = _listed(stems.dictionary), _listed(marks.dictionary)
        self._learn_bare({*firsts, *behind})
        self._learn(list(filterfalse(self._known.__contains__, different)))
        found = pc.binary_join_element_wise(_ids_of(different, self._known).take(stems.indices),
                                            _ids_of(behind, self._bare).take(marks.indices), pa.scalar(b"", pa.large_binary()))
        numbers = np.empty(len(words), np.int64)
        numbers[begins] = np.arange(len(found), len(found) + len(texts))
        numbers[~begins] = numbered.indices
        found = pa.concat_arrays([found, _ids_of(firsts, self._bare)]).take(pa.array(numbers))
        whole = np.logical_or.reduceat(found.is_null().to_numpy(zero_copy_only=False), starts[:-1])
        _, ends, ids = found.buffers()
        ids, ends = np.frombuffer(ids, np.uint16), np.frombuffer(ends, np.int64)[starts] // 2
        for text, as_whole, start, end in zip(texts, whole.tolist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            if as_whole or "<" in text and any(name in text for name in self._special):
                yield np.array([*self._tokenizer.encode(text, add_special_tokens=False).ids, end_id], np.uint16)
            else:
                yield np.append(ids[start:end], np.uint16(end_id))

    @staticmethod
    def _ids(encoding: Encoding) -> bytes:
        return np.array(encoding.ids, np.uint16).tobytes()

    def _learn_bare(self, words: set[str]) -> None:
        new = list(words.difference(self._bare))
        found = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self._bare.update(zip(new, map(self._ids, found), strict=True))

    def _learn(self, words: list[str]) -> None:
        common = list(filter(_of_letters, words))
        rest = list(filterfalse(_of_letters, words))
        marked, plain, begun, others = [], [], [], []
        for word in rest:
            stem = word.rstrip(_MARKS)
            if _is_plain(stem):
                (plain.append(word) if stem == word else marked.append((word, stem, word[len(stem):])))
            elif word[:1] == "\n" and word[1:].isalpha():
                begun.append(word)
            else:
                others.append(word)
        plain += set(filterfalse(self._known.__contains__, [stem for _, stem, _ in marked])).difference(plain)
        if self._small:
            for kind, tokenizer in ((filter, self._smallest), (filterfalse, self._small)):
                some = list(kind(str.isascii, common))
                self._learn_plain(some, list(map(str.lower, some)), tokenizer)
        else:
            plain += common
        self._learn_plain(plain, plain, self._tokenizer)
        self._learn_bare({mark for _, _, mark in marked}.union(["\n"], [word[1:] for word in begun]))
        self._known.update([(word, self._known[stem] + self._bare[mark]) for word, stem, mark in marked])
        self._known.update([(word, self._bare["\n"] + self._bare[word[1:]]) for word in begun])
        self._learn_others(others)

    def _learn_plain(self, words: list[str], forms: list[str], tokenizer: Tokenizer) -> None:
        """Encode words of letters alone, in the forms that the tokenizer takes, in rows and part their ids."""
        different = list(dict.fromkeys(forms))
        rows = [" " + " ".join(different[i:i + _WORDS_A_ROW]) for i in range(0, len(different), _WORDS_A_ROW)]
        ids = [found.ids for found in tokenizer.encode_batch_fast(rows, add_special_tokens=False)]
        joined = np.fromiter(chain.from_iterable(ids), np.uint16, sum(map(len, ids)))
        cuts = np.flatnonzero(self._parts[joined])
        cuts = (np.concatenate([[0], cuts + 1]) if self._ends_words else np.append(cuts, len(joined))) * 2
        found, cuts = joined.tobytes(), cuts.tolist()
        by_form = dict(zip(different, map(found.__getitem__, map(slice, cuts[:-1], cuts[1:])), strict=True))
        self._known.update(zip(words, map(by_form.__getitem__, forms), strict=True))

    def _learn_others(self, words: list[str]) -> None:
        """Encode any words in one text and cut its ids where the words start."""
        usual = [w for w in words if w and not _UNUSUAL.search(w)]
        self._known.update(dict.fromkeys(words))
        parts = [w if w[0] == "\n" else " " + w for w in usual]
        encoding = self._tokenizer.encode("".join(parts), add_special_tokens=False)
        ids = self._ids(encoding)
        ends = np.cumsum([len(p) for p in parts])
        starts = np.fromiter((start for start, _ in encoding.offsets), np.int64, len(encoding.offsets))
        cuts = [0, *(np.searchsorted(starts, ends) * 2).tolist()]
        for word, start, end in zip(usual, cuts[:-1], cuts[1:], strict=True):
            self._known[word] = ids[start:end]


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> TextEncoder:
    """One encoder per worker process and vocabulary."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(vocabulary)
