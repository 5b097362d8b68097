"""Adaptive range coding of token ids by mixed predictions, many lanes at a time.

A block's ids are cut into lanes of equal length. All lanes advance one id a
step and share one model, so numpy codes thousands of ids at once and the
model learns from all of them. It learns after whole runs of steps. Encoder
and decoder do so at the same places; a block needs nothing but itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

_U = np.uint64
#: A word can go out once low and high end agree above 48 bits; a range below 38 bits is cut so that they do.
_TOP, _BOTTOM = _U(1 << 48), _U(1 << 38)
#: Bits of the frequencies of single ids, and of the weights of predictions.
_ID_BITS, _WEIGHT_BITS = 22, 8
_SLOTS = 1 << 18
_MOST_STEPS = 16
_MAGIC = 0x464C4D32


class _Lanes:
    """One carry-less range coder for each lane; words of 16 bits go out or come in."""

    def __init__(self, begin: np.ndarray, words: np.ndarray, coding: bool) -> None:
        self.low = np.zeros(len(begin), _U)
        self.range = np.full(len(begin), (1 << 64) - 1, _U)
        self.at, self.words, self.coding = begin.copy(), words, coding
        self.code = np.zeros(len(begin), _U)
        for _ in range(0 if coding else 4):
            self.code = (self.code << _U(16)) | self.words[self.at]
            self.at += 1

    def place(self) -> np.ndarray:
        """Where among all shares each lane's next id lies."""
        shares = _U(_ID_BITS + _WEIGHT_BITS)
        return np.minimum((self.code - self.low) // (self.range >> shares), (_U(1) << shares) - _U(1)).view(np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow the lanes' ranges to their ids' shares, then move settled words."""
        step = self.range >> _U(_ID_BITS + _WEIGHT_BITS)
        self.low += start.view(_U) * step
        self.range = size.view(_U) * step
        low, span = self.low, self.range
        lanes = np.flatnonzero(((low ^ (low + span)) < _TOP) | (span < _BOTTOM))
        while len(lanes):
            low, span, at = self.low[lanes], self.range[lanes], self.at[lanes]
            span = np.where((low ^ (low + span)) < _TOP, span, (~low + _U(1)) & (_BOTTOM - _U(1))) << _U(16)
            if self.coding:
                self.words[at] = low >> _U(48)
            else:
                self.code[lanes] = (self.code[lanes] << _U(16)) | self.words[at]
            low <<= _U(16)
            self.at[lanes], self.low[lanes], self.range[lanes] = at + 1, low, span
            lanes = lanes[((low ^ (low + span)) < _TOP) | (span < _BOTTOM)]

    def finish(self) -> None:
        """Two more words fix a number in each range, whatever follows them."""
        last = self.low + _U((1 << 32) - 1)
        for shift in (48, 32):
            self.words[self.at] = (last >> _U(shift)) & _U(0xFFFF)
            self.at += 1


class _Context:
    """For each context the id that followed it lately, and how often it held: one number, so that both are found at once."""

    def __init__(self, slots: int) -> None:
        self.known = np.zeros(slots, np.int32)

    def find(self, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = self.known.take(slot)
        return known >> 8, known & 255

    def learn(self, slot: np.ndarray, ids: np.ndarray) -> None:
        name, held = self.find(slot)
        right = name == ids
        self.known[slot] = (np.where(right | (held > 1), name, ids) << 8) | np.where(right, np.minimum(held, 254) + 1, held >> 1)


class _Model:
    """The shares of all ids: a weighted sum of three predictions.

    The last two ids and the last one each predict one id; the third
    prediction is the frequency of every id. How sure the first two are picks
    the weights, which follow how often each was right.
    """

    def __init__(self, vocabulary: int) -> None:
        self.vocabulary = vocabulary
        self.contexts = [_Context(_SLOTS), _Context(vocabulary)]
        self.right = np.ones((128, 3), np.int64) + np.array([0, 0, 2])
        self.counts = np.ones(vocabulary, np.int64)
        self._refresh()

    def _refresh(self) -> None:
        upto = np.concatenate([[0], np.cumsum(self.counts)])
        self.upto = (np.arange(self.vocabulary + 1) + upto * ((1 << _ID_BITS) - self.vocabulary) // upto[-1]).astype(np.int32)
        self.sizes = np.diff(self.upto)
        #: The id at every 16th place, found when first asked for.
        self.marks = None
        weights = self.right * ((1 << _WEIGHT_BITS) - 2) // self.right.sum(axis=1, keepdims=True)
        self.rest = (1 << _WEIGHT_BITS) - weights[:, 0] - weights[:, 1]
        self.shares = np.ascontiguousarray(weights[:, :2].T << _ID_BITS)

    @staticmethod
    def slots(before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (before * 0x9E3779B1 + last * 0x85EBCA6B) >> 9 & (_SLOTS - 1), last

    def predict(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """The ids named by two ids and by one, their extra shares, the weight of frequencies, and the record that set them."""
        (two, sure_two), (one, sure_one) = (c.find(s) for c, s in zip(self.contexts, self.slots(before, last), strict=True))
        record = (np.minimum(sure_two, 7) << 3) + np.minimum(sure_one, 7) + ((two == one) * np.int32(64))
        return two, one, self.shares[0].take(record), self.shares[1].take(record), self.rest.take(record), record

    def part(self, ids: np.ndarray, two: np.ndarray, one: np.ndarray, share_two: np.ndarray, share_one: np.ndarray, rest: np.ndarray, _) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' shares start, and their sizes."""
        return (
            rest * self.upto.take(ids) + share_two * (two < ids) + share_one * (one < ids),
            rest * self.sizes.take(ids) + share_two * (two == ids) + share_one * (one == ids),
        )

    def find(self, place: np.ndarray, two: np.ndarray, one: np.ndarray, share_two: np.ndarray, share_one: np.ndarray, rest: np.ndarray, _) -> np.ndarray:
        """The ids whose shares hold the places: extra shares, which come first in their id's, are taken out."""
        place = place - np.minimum(np.maximum(place - rest * self.upto.take(one) - share_two * (two < one), 0), share_one)
        place -= np.minimum(np.maximum(place - rest * self.upto.take(two), 0), share_two)
        place //= rest
        if self.marks is None:
            self.marks = np.repeat(np.arange(self.vocabulary + 1, dtype=np.int32), np.diff((self.upto + 15) >> 4, append=(1 << _ID_BITS - 4) + 1))
        mark = place >> 4
        ids = self.marks.take(mark)
        unsure = np.flatnonzero(ids != self.marks.take(mark + 1))
        ids[unsure] = np.searchsorted(self.upto, place[unsure].astype(np.int32), "right") - 1
        return ids

    def learn(self, before: np.ndarray, last: np.ndarray, ids: np.ndarray, two: np.ndarray, one: np.ndarray, record: np.ndarray) -> None:
        which = np.where(ids == two, 0, np.where(ids == one, 1, 2))
        self.right += np.bincount(record * np.int64(3) + which, minlength=384).reshape(128, 3)
        self.counts += 32 * np.bincount(ids[which == 2], minlength=self.vocabulary)
        for context, slot in zip(self.contexts, self.slots(before, last), strict=True):
            context.learn(slot, ids)
        self._refresh()


def _runs(steps: int) -> Iterator[tuple[int, int]]:
    """The steps between which the model learns: short runs first."""
    begin, size = 0, 1
    while begin < steps:
        yield begin, min(steps, begin + size)
        begin, size = begin + size, min(2 * size, _MOST_STEPS)


def encode_ids(ids: np.ndarray, vocabulary: int, most_lanes: int = 4096) -> bytes:
    """One checksummed block that holds ``ids``, each below ``vocabulary``, which is at most two million."""
    n = len(ids)
    lanes = int(min(most_lanes, max(1, n // 128)))
    steps = -(-n // lanes)
    padded = np.zeros(lanes * steps, np.int64)
    padded[:n] = ids
    #: Two rows of zeros stand for the ids before the first.
    table = np.concatenate([np.zeros((2, lanes), np.int64), padded.reshape(lanes, steps).T])
    begin = np.arange(lanes) * (6 * steps + 8)
    model, coder = _Model(vocabulary), _Lanes(begin, np.zeros(lanes * (6 * steps + 8), np.uint16), True)
    for first, end in _runs(steps):
        before, last, now = table[first:end], table[first + 1 : end + 1], table[first + 2 : end + 2]
        found = model.predict(before, last)
        for start, size in zip(*model.part(now, *found), strict=True):
            coder.narrow(start, size)
        model.learn(*(x.reshape(-1) for x in (before, last, now, found[0], found[1], found[-1])))
    coder.finish()
    sizes = coder.at - begin
    words = coder.words[np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    body = np.array([n, vocabulary, lanes], "<u4").tobytes() + sizes.astype("<u4").tobytes() + words.astype("<u2").tobytes()
    return np.array([_MAGIC, zlib.crc32(body)], "<u4").tobytes() + body


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block of :func:`encode_ids`; raises ValueError where the block is damaged."""
    magic, check = np.frombuffer(block, "<u4", 2) if len(block) >= 20 else (0, 0)
    if magic != _MAGIC or check != zlib.crc32(block[8:]):
        raise ValueError("damaged block of token ids")
    n, vocabulary, lanes = np.frombuffer(block, "<u4", 3, 8).astype(int)
    sizes = np.frombuffer(block, "<u4", lanes, 20).astype(np.int64)
    words = np.concatenate([np.frombuffer(block, "<u2", -1, 20 + 4 * lanes), np.zeros(8, np.uint16)])
    model, coder = _Model(vocabulary), _Lanes(np.cumsum(sizes) - sizes, words, False)
    steps = -(-n // lanes)
    table = np.zeros((steps + 2, lanes), np.int64)
    for first, end in _runs(steps):
        seen = []
        for step in range(first, end):
            found = model.predict(table[step], table[step + 1])
            table[step + 2] = model.find(coder.place(), *found)
            coder.narrow(*model.part(table[step + 2], *found))
            seen.append((found[0], found[1], found[-1]))
        known = (table[first:end], table[first + 1 : end + 1], table[first + 2 : end + 2])
        model.learn(*(x.reshape(-1) for x in known), *(np.concatenate(x) for x in zip(*seen, strict=True)))
    return table[2:].T.reshape(-1)[:n].astype(np.uint32)
