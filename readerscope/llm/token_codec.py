"""Compressed blocks of token ids: an adaptive context-mixing model drives a range coder.

Ids are cut into blocks that can be read alone. Within a block, the id that last followed the
previous two ids and the one that last followed the previous id are predictions (order 2 and 1). How often each order
has been right decides its share of the code range; order 0 holds the rest, divided by how often each id comes up in
the whole call, which is stored ahead of the blocks. All blocks of a call are coded side by side, one id of each per step,
so NumPy does the arithmetic for thousands of blocks at once.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 1024
SLOTS = 1024
_SLOT_BITS = np.uint16(17 - SLOTS.bit_length())
_NONE = np.uint16(65_535)
# Bits of a code word, of the shares of order 2 and 1, and of the shares of ids.
_HALF, _SHARE, _COUNT = np.uint64(32), np.uint64(16), np.uint64(20)
_WORD = np.uint64((1 << 32) - 1)
_FULL = np.uint64(np.iinfo(np.uint64).max)


class _Model:
    """What each block has learned so far, and the parts of the code range that follow from it."""

    def __init__(self, blocks: int):
        self.start = np.arange(blocks) * SLOTS
        self.after = np.full((2, blocks * SLOTS), _NONE)  # last follower, by one and by two previous ids
        self.trust = np.full((2, blocks), 1 << 14, np.int32)
        self.previous = np.zeros(blocks, np.uint16)
        self.look(self.previous)

    def look(self, ids: np.ndarray) -> None:
        """Find the predictions for what follows ``ids``, and the shares of order 2 and of both orders in 65,536ths."""
        mixed = ids * np.uint16(40_503)
        self.slot = self.start + (mixed >> _SLOT_BITS), self.start + (mixed + self.previous * np.uint16(30_011) >> _SLOT_BITS)
        self.previous = ids
        self.guess = np.stack([self.after[0].take(self.slot[0], mode="clip"), self.after[1].take(self.slot[1], mode="clip")])
        self.made = self.guess != _NONE
        one, two = (self.trust * self.made).view(np.uint32)
        one = ((65_536 - two) * one >> 16) * (self.guess[0] != self.guess[1])
        self.two, self.both = two.astype(np.uint64), (two + one).astype(np.uint64)

    def learn(self, ids: np.ndarray) -> None:
        change = (self.guess == ids) * np.int32(60_400)
        change += 600
        change -= self.trust
        change >>= 4
        change *= self.made
        self.trust += change
        self.after[0][self.slot[0]] = ids
        self.after[1][self.slot[1]] = ids
        self.look(ids)


def _shares(counts: np.ndarray) -> np.ndarray:
    """Shares of all ids in 2^20ths, in proportion to their counts; each id that comes up has one at least."""
    room = (1 << 20) - np.count_nonzero(counts)
    shares = counts * room // max(1, counts.sum()) + (counts > 0)
    if len(shares):
        shares[shares.argmax()] += (1 << 20) - shares.sum()
    return shares


def _ranges(shares: np.ndarray) -> np.ndarray:
    """Where the share of each id starts, in the upper 32 bits, and its size."""
    return ((np.cumsum(shares) - shares << 32) + shares).astype(np.uint64)


def encode(ids: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """(payload, bytes per block, CRC-32 per block) of ids under 65,535; the payload starts with the shares of ids."""
    little = np.asarray(ids, "<u2")
    blocks = max(1, -(-len(little) // BLOCK))
    padded = np.zeros(blocks * BLOCK, np.uint16)
    padded[:len(little)] = little
    # Counting turns ids into larger integers, so it goes by parts that take little memory.
    part, most = 256 * BLOCK, int(padded.max())
    shares = _shares(sum(np.bincount(padded[k:k + part], minlength=most + 1) for k in range(0, len(padded), part)))
    ranges = _ranges(shares)
    padded = np.ascontiguousarray(padded.reshape(blocks, BLOCK).T)
    model = _Model(blocks)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, _FULL)
    # Each step settles one word of 32 bits at most; a carry may still come to it.
    words, at = np.zeros((BLOCK + 2) * blocks, np.uint64), np.arange(blocks)
    for now in padded[:min(BLOCK, len(little))]:
        unit = span >> _SHARE
        two, both = unit * model.two, unit * model.both
        by_one, by_two = model.guess == now
        by_one &= ~by_two
        new = ~(by_one | by_two)
        unit = (span - both) >> _COUNT
        own = ranges.take(now, mode="clip")
        more = two * by_one + (both + unit * (own >> _HALF)) * new
        span = two * by_two + (both - two) * by_one + unit * (own & _WORD) * new
        low += more
        carried = np.flatnonzero(low < more)
        words[at[carried] - blocks] += np.uint64(1)
        ready = np.flatnonzero(span <= _WORD)
        settled = low[ready]
        words[at[ready]] = settled >> _HALF
        at[ready] += blocks
        low[ready] = settled << _HALF
        span[ready] <<= _HALF
        model.learn(now)
    words[at], words[at + blocks] = low >> _HALF, low & _WORD
    used = at // blocks + 2
    words = words.reshape(-1, blocks)[:used.max()]
    for k in range(len(words) - 1, 0, -1):
        words[k - 1] += words[k] >> _HALF
    settled = words.astype(">u4").T[np.arange(len(words)) < used[:, None]]
    checks = [zlib.crc32(little[k * BLOCK:(k + 1) * BLOCK].tobytes()) for k in range(blocks)]
    return zlib.compress(shares.astype("<u4").tobytes()) + settled.tobytes(), 4 * used, np.array(checks, np.int64)


def decode(payload: bytes, sizes: np.ndarray, checks: np.ndarray, count: int) -> np.ndarray:
    """The ids that :func:`encode` was given; an error if a block doesn't match its checksum."""
    blocks, sizes = len(sizes), np.asarray(sizes, np.int64)
    begin = len(payload) - int(sizes.sum())
    shares = np.frombuffer(zlib.decompress(payload[:begin]), "<u4").astype(np.int64)
    ranges, owner = _ranges(shares), np.repeat(np.arange(len(shares), dtype=np.uint16), shares)
    words = np.concatenate([np.frombuffer(payload, ">u4", offset=begin).astype(np.uint64), np.zeros(1, np.uint64)])
    at = (np.cumsum(sizes) - sizes) // 4
    last = len(words) - 1
    model = _Model(blocks)
    code, span = (words[at] << _HALF) | words[at + 1], np.full(blocks, _FULL)
    at += 2
    out = np.zeros((BLOCK, blocks), np.uint16)
    for step in range(min(BLOCK, count)):
        unit = span >> _SHARE
        two, both = unit * model.two, unit * model.both
        by_two, new = code < two, code >= both
        by_one = ~(by_two | new)
        unit = (span - both) >> _COUNT
        found = owner.take(((code - both) // unit).view(np.int64), mode="clip")
        now = model.guess[1] * by_two + model.guess[0] * by_one + found * new
        own = ranges.take(now, mode="clip")
        code -= two * by_one + (both + unit * (own >> _HALF)) * new
        span = two * by_two + (both - two) * by_one + unit * (own & _WORD) * new
        ready = np.flatnonzero(span <= _WORD)
        place = at[ready]
        code[ready] = (code[ready] << _HALF) | words[np.minimum(place, last)]
        at[ready] = place + 1
        span[ready] <<= _HALF
        out[step] = now
        model.learn(now)
    ids = out.T.ravel()[:count].astype("<u2")
    for k, check in enumerate(checks):
        if zlib.crc32(ids[k * BLOCK:(k + 1) * BLOCK].tobytes()) != check:
            raise ValueError(f"block {k} of {blocks} is damaged: its ids don't match their checksum")
    return ids
