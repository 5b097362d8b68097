"""Token ids of many texts, encoding each distinct word once."""

from __future__ import annotations

import os
import re
import sys
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Kinds of bytes: white space is 1, letters and digits 2, other signs 3, parts of longer characters 0.
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = 3
_KIND[[32, *range(9, 14)]] = 1
_KIND[[i for i in range(128) if chr(i).isalnum()]] = 2
_OTHER_SPACE = re.compile("[\x85\xa0  -     　]")


class _Numbers(dict):
    """Numbers keys in the order they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = n = len(self)
        return n


class PieceEncoder:
    """A ``tokenizers`` file with a bounded memory of pieces already encoded.

    Both kinds of vocabulary split a text before white space, and before a
    sign that follows a letter or digit, so a text's ids are those of its
    pieces, joined. Texts with white space outside ASCII are encoded whole,
    as that may join the space before it.
    """

    def __init__(self, path: str, most_pieces: int = 600_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = {i: token.content for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = [content.encode() for content in added.values()]
        self.marks = [(*max(added.items()), re.compile("(?s).*"))]
        # A line end or a digit with an id of its own parts plain words at less cost than a special token.
        for sign in "\n0":
            if len(ids := self.tokenizer.encode(sign, add_special_tokens=False).ids) == 1:
                self.marks.insert(0, (ids[0], sign, re.compile(rf" ?[^\s{sign}]+")))
                break
        self.most_pieces = most_pieces
        self.known = _Numbers()
        self.uses, self.begin, self.sizes = np.zeros((3, 0), np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _forget(self) -> None:
        """Keep the more used half of the pieces."""
        keep = self.uses > np.median(self.uses)
        self.known = _Numbers((p, i) for i, p in enumerate(p for p, k in zip(self.known, keep.tolist(), strict=True) if k))
        self.pool = self._ids(np.flatnonzero(keep))
        self.uses, self.sizes = self.uses[keep] // 2, self.sizes[keep]
        self.begin = np.cumsum(self.sizes) - self.sizes

    def _ids(self, at: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these numbers, in a row."""
        sizes = self.sizes[at]
        skip = self.begin[at] - np.cumsum(sizes) + sizes
        return self.pool.take(np.repeat(skip, sizes) + np.arange(sizes.sum()))

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces many at a time, held apart by a sign or special token that they don't join with."""
        begin, sizes = np.zeros((2, len(pieces)), np.int64)
        pool, n, left = [self.pool], len(self.pool), range(len(pieces))

        def add(group: list[int], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
            nonlocal n
            sizes[group] = np.diff(ends, prepend=-gap) - gap
            begin[group] = n + ends - sizes[group]
            pool.append(ids)
            n += len(ids)

        for mark_id, mark, fits in self.marks:
            plain, others = [], []
            for i in left:
                (plain if fits.fullmatch(pieces[i]) else others).append(i)
            for at in range(0, len(plain), 50):
                group = plain[at : at + 50]
                text = "".join([pieces[i] + mark for i in group])
                ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
                ends = np.flatnonzero(ids == mark_id)
                if len(ends) == len(group):
                    add(group, ids, ends, 1)
                else:
                    others += group
            left = others
        for i in left:
            ids = np.array(self.tokenizer.encode(pieces[i], add_special_tokens=False).ids, np.uint32)
            add([i], ids, np.array([len(ids)]), 0)
        self.pool = np.concatenate(pool)
        self.uses = np.concatenate([self.uses, np.zeros(len(pieces), np.int64)])
        self.begin, self.sizes = np.concatenate([self.begin, begin]), np.concatenate([self.sizes, sizes])

    def _split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts in a row, and how many belong to each text."""
        raw = [t.encode() for t in texts]
        data, bounds = b"".join(raw), np.cumsum([0, *map(len, raw)])
        kind = _KIND[np.frombuffer(data, np.uint8)]
        first = np.zeros(len(data) + 1, bool)
        first[1:-1] = (kind[1:] == 1) & (kind[:-1] != 1)
        if not any(special in data for special in self.special):
            first[1:-1] |= (kind[1:] == 3) & (kind[:-1] == 2)
        for i, t in enumerate(texts):
            if not t.isascii() and _OTHER_SPACE.search(t):
                first[bounds[i] : bounds[i + 1]] = False
        first[bounds] = True
        at = np.flatnonzero(first)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
        return pieces, np.diff(np.searchsorted(at, bounds))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many belong to each text."""
        if len(self.known) > self.most_pieces:
            self._forget()
        pieces, counts = self._split(texts)
        distinct = pieces.dictionary_encode()
        # As numpy objects: Arrow's own lists of bytes take several times as long.
        found = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))
        if new := len(self.known) - len(self.uses):
            self._learn([p.decode() for p in islice(reversed(self.known), new)][::-1])
        at = numbers[distinct.indices.to_numpy()]
        self.uses += np.bincount(at, minlength=len(self.uses))
        upto = np.concatenate([[0], np.cumsum(self.sizes[at])])[np.cumsum([0, *counts])]
        return self._ids(at), np.diff(upto)


def encoder(path: str) -> PieceEncoder:
    """This worker process's encoder for a file; Spark reuses workers, so later tasks find known words."""
    kept = sys.__dict__.setdefault("_folio_encoders", {})
    if path not in kept:
        kept[path] = PieceEncoder(path)
    return kept[path]


def ids_with_end(path: str, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text and the end id after it: all ids, and the bounds of each text's."""
    ids, counts = encoder(path).encode(texts)
    bounds = np.concatenate([[0], np.cumsum(counts + 1)])
    out = np.full(int(bounds[-1]), end_id, np.uint32)
    keep = np.ones(len(out), bool)
    keep[bounds[1:] - 1] = False
    out[keep] = ids
    return out, bounds


def text_groups(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 4 << 20):
    """Whole rows of a batch, about ``most_bytes`` of text at a time: first row, row after the last, texts."""
    values = batch.column(batch.schema.get_field_index(column))
    sizes = np.concatenate([[0], np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False), dtype=np.int64)])
    first = 0
    while first < len(values):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + most_bytes, "right")) - 1)
        yield first, last, values.slice(first, last - first).to_pylist()
        first = last
