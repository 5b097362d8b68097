"""Which tokens of two tokenizers cover the same bytes, in each text and over a corpus."""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from folio.llm.frames import ship_package, texts, with_null_ids
from folio.llm.tokens import text_groups

ship_package()

#: Text that is aligned at once and whose links make one row, about. Parquet writers keep a hundred rows or more in memory.
GROUP_BYTES = 1 << 20
#: White space that byte-level tokenizers split at.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Byte-level tokens show these bytes as the characters of the same number, and all others as U+0100 onwards.
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_DOC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")


class TokenAligner:
    """Aligns a byte-level ``tokenizers`` file (A) with a ``sentencepiece`` model (B).

    Both read a text with one space before it. Neither has a token that goes
    on from a character other than white space into white space (B's few that
    do are found in its vocabulary, and texts aren't cut there), so a text is
    cut before white space and each distinct piece is aligned once. At most
    about ``most_pieces`` pieces are remembered, and ``most_text`` characters
    of them and of their groups, as text without spaces is one long piece.
    """

    def __init__(self, path_a: str, path_b: str, most_pieces: int = 600_000, most_text: int = 24 << 20) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        hidden = [b for b in range(256) if b not in set(_SHOWN)]
        byte = {chr(b): b for b in _SHOWN} | {chr(256 + k): b for k, b in enumerate(hidden)}
        names = (self.a.id_to_token(i) for i in range(self.a.get_vocab_size()))
        self.bytes_a = [bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode() for name in names]
        self.is_byte = np.array([self.b.is_byte(i) for i in range(len(self.b))])
        pieces = [self.b.id_to_piece(i).replace("▁", " ") for i in range(len(self.b))]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if one else p.encode() for p, one in zip(pieces, self.is_byte, strict=True)]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.spaces = {chr(c) for c in range(0x3001) if re.match(f"[{_SPACE}]", chr(c))}
        joined = "".join({re.escape(c) for p in pieces for c in re.findall(f"[^{_SPACE}]([{_SPACE}])", p)})
        on = f"(?:[{joined}][{_SPACE}]*[^{_SPACE}]*)*" if joined else ""
        self.pattern = re.compile(f"[{_SPACE}]*[^{_SPACE}]+{on}|[{_SPACE}]+")
        self.most_pieces, self.most_text = most_pieces, most_text
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pairs: dict[int, int] = {}
        self.groups: list[str] = []
        self.text = 0
        self.new: list[tuple[np.ndarray, ...]] = []
        self.sums = np.zeros((0, 5), np.int64)
        self.bounds, self.linked, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def spans(self, group: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None]:
        """For each text, which begins with a space: ids of A, the byte each ends before, and the same of B. None where bytes get lost.

        Both libraries say which characters a token covers. Where several
        tokens share a character, their own bytes tell where each ends.
        """
        first = self.a.encode_batch(group, add_special_tokens=False)
        second = self.b.encode([t[1:] for t in group], return_type="proto", num_threads=1)
        for text, encoding, found in zip(group, first, second, strict=True):
            tokens = list(found.pieces)
            raw, a, b = text.encode(), encoding.ids, [t.id for t in tokens]
            if b"".join([self.bytes_a[i] for i in a]) != raw or b"".join([self.bytes_b[i] for i in b]) != raw:
                yield None
                continue
            at_byte = np.flatnonzero((np.frombuffer(raw + b"a", np.uint8) & 0xC0) != 0x80)
            covers = np.fromiter(chain.from_iterable(encoding.offsets), np.int64, 2 * len(a)).reshape(-1, 2)
            shares = np.append(covers[1:, 0] < covers[:-1, 1], False)[: len(a)]
            ends_a = np.where(shares, np.cumsum(self.sizes_a[a]), at_byte[covers[:, 1]])
            ends_b = np.where(self.is_byte[b], np.cumsum(self.sizes_b[b]), np.array([t.end for t in tokens], np.int64) + 1)
            yield np.array(a, np.int64), ends_a, np.array(b, np.int64), ends_b

    def _learn(self, pieces: list[str]) -> None:
        """Align new pieces, many in one text: only those that end in white space would run into the next."""
        alone = [p for p in pieces if p[-1] in self.spaces]
        others = [p for p in pieces if p[-1] not in self.spaces]
        chunks = [[p] for p in alone] + [others[k : k + 500] for k in range(0, len(others), 500)]
        while chunks:
            again = []
            for chunk, found in zip(chunks, self.spans([" a" + "".join(c) for c in chunks]), strict=True):
                if found is None and len(chunk) > 1:
                    again += [chunk[: len(chunk) // 2], chunk[len(chunk) // 2 :]]
                else:
                    self._keep(chunk, found)
            chunks = again

    def _keep(self, chunk: list[str], found) -> None:
        """Remember the groups and links of pieces that were read together after `` a``."""
        self.known.update(zip(chunk, range(len(self.known), len(self.known) + len(chunk)), strict=True))
        if found is None:
            self.groups.append("")
            self.new.append((np.array([[0, 0, 0, 0, 1]]), np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)))
            return
        a, ends_a, b, ends_b = found
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        of_a, of_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        bounds = 2 + np.cumsum([0, *(len(p.encode()) for p in chunk)])
        piece = np.searchsorted(bounds, ends) - 1
        n_a, n_b = np.bincount(of_a, minlength=len(ends)), np.bincount(of_b, minlength=len(ends))
        sums = [np.bincount(piece + 1, x, len(chunk) + 1)[1:] for x in (n_a, n_b, np.ones(len(ends)), n_a * n_b)]

        # Distinct ids of each group, how often each occurs, and all pairs of them.
        (key_a, m_a), (key_b, m_b) = (np.unique(of << 32 | ids, return_counts=True) for of, ids in ((of_a, a), (of_b, b)))
        partners = np.bincount(key_b >> 32, minlength=len(ends))
        each = partners[key_a >> 32]
        left = np.repeat(np.arange(len(key_a)), each)
        right = np.repeat((np.cumsum(partners) - partners)[key_a >> 32] - np.cumsum(each) + each, each) + np.arange(each.sum())
        pairs, times = (key_a[left] & 0xFFFFFFFF) << 32 | key_b[right] & 0xFFFFFFFF, m_a[left] * m_b[right]
        of = piece[key_a[left] >> 32]
        pairs, times, of = pairs[of >= 0], times[of >= 0], of[of >= 0]
        distinct, which = np.unique(pairs, return_inverse=True)
        linked = np.array([self.pairs.setdefault(p, len(self.pairs)) for p in distinct.tolist()], np.int64)[which]
        self.new.append((np.array([*sums, np.zeros(len(chunk))], np.int64).T, np.bincount(of, minlength=len(chunk)), linked, times))

        # Ids as text, A's before B's in each group, with what follows each.
        side = np.repeat([0, 1], [len(a), len(b)])
        group, ids = np.concatenate([of_a, of_b]), np.concatenate([a, b])
        order = np.argsort(group * 2 + side, kind="stable")
        group, side = group[order], side[order]
        ends_part = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)
        marks = np.array([",", "|", ";"])[np.where(ends_part, 1 + side, 0)].tolist()
        written = [f"{i}{mark}" for i, mark in zip(ids[order].tolist(), marks, strict=True)]
        upto = np.searchsorted(piece[group], np.arange(len(chunk) + 1)).tolist()
        self.groups += ["".join(written[x:y])[:-1] for x, y in zip(upto, upto[1:], strict=False)]

    def align(self, group: list[str]) -> dict[str, object]:
        """Sums and links of some texts.

        ``links`` are the distinct pairs of ids, A's in the upper half, and
        ``holders`` the number of texts that hold each. Text ``i`` holds those
        that ``cells`` names from ``bounds[i]`` on, each so many ``times``.
        """
        if len(self.known) > self.most_pieces or self.text > self.most_text:
            self._forget()
        split = [self.pattern.findall(" " + t) if t else [] for t in group]
        if new := list(dict.fromkeys(p for s in split for p in s if p not in self.known)):
            before = len(self.groups)
            self._learn(new)
            self.text += sum(map(len, new)) + sum(map(len, self.groups[before:]))
            sums, sizes, linked, times = map(np.concatenate, zip(*self.new, strict=True))
            self.new = []
            self.sums, self.bounds = np.concatenate([self.sums, sums]), np.append(self.bounds, self.bounds[-1] + np.cumsum(sizes))
            self.linked, self.times = np.append(self.linked, linked), np.append(self.times, times)
        numbers = [[self.known[p] for p in s] for s in split]
        numbers = [s if s and not self.sums[s, 4].any() else [] for s in numbers]
        digests = [hashlib.sha256(";".join([self.groups[i] for i in s]).encode()).hexdigest() if s else "" for s in numbers]
        counts = np.array([len(s) for s in numbers])
        flat = np.fromiter((i for s in numbers for i in s), np.int64, counts.sum())
        upto = np.cumsum(np.concatenate([np.zeros((1, 4), np.int64), self.sums[flat, :4]]), axis=0)[np.concatenate([[0], np.cumsum(counts)])]

        sizes = np.diff(self.bounds)[flat]
        entry = np.repeat(self.bounds[flat] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        width = max(1, len(self.pairs))
        cells = np.repeat(np.repeat(np.arange(len(group)), counts), sizes) * width + self.linked[entry]
        order = np.argsort(cells, kind="stable")
        cells, times = cells[order], self.times[entry][order]
        begin = np.flatnonzero(np.diff(cells, prepend=-1))
        times, cells = np.add.reduceat(times, begin) if len(begin) else times, cells[begin]
        bounds = np.searchsorted(cells, np.arange(len(group) + 1) * width)
        holders = np.bincount(cells % width, minlength=width)
        used = np.flatnonzero(holders)
        links = np.fromiter(self.pairs, np.int64, len(self.pairs))[used] if len(used) else np.zeros(0, np.int64)
        return {
            **dict(zip(_DOC_COLUMNS, np.diff(upto, axis=0).T, strict=True)),
            "groups_sha256": digests,
            "links": links,
            "holders": holders[used],
            "bounds": bounds,
            "cells": np.searchsorted(used, cells % width),
            "times": times,
        }


def _aligner(path_a: str, path_b: str) -> TokenAligner:
    """This worker process's aligner; Spark reuses workers, so later tasks find known pieces."""
    kept = sys.__dict__.setdefault("_folio_aligners", {})
    if (path_a, path_b) not in kept:
        kept[path_a, path_b] = TokenAligner(path_a, path_b)
    return kept[path_a, path_b]


_LISTS = {"doc_ids": "long", **dict.fromkeys(_DOC_COLUMNS, "long"), "groups_sha256": "string", "links": "long", "holders": "long", "bounds": "int", "cells": "int", "times": "long"}


def write_alignment(docs: DataFrame, folder: str, path_a: str, path_b: str) -> None:
    """Align the tokens of all documents and write what links they hold to a new folder.

    ``path_a`` is a byte-level file of the ``tokenizers`` library, ``path_b`` a
    ``sentencepiece`` model; both must be readable on every executor. Each
    Parquet row covers some whole documents, about 1 MB of text, and names each
    pair of linked ids once. Special tokens within texts are ordinary text. A
    text that is null or empty, or whose tokens don't give back its bytes, has
    no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin, end, group in text_groups(batch, most_bytes=GROUP_BYTES):
                found = {"doc_ids": batch.column(0).slice(begin, end - begin).to_numpy()} | _aligner(path_a, path_b).align(group)
                types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
                lists = [pa.array([found[c]], pa.list_(types[t])) for c, t in _LISTS.items()]
                yield pa.RecordBatch.from_arrays([pa.array([part]), *lists], names=["part", *_LISTS])
                part += 1

    schema = ", ".join(["part long", *(f"{c} array<{t}>" for c, t in _LISTS.items())])
    texts(docs).mapInArrow(align, schema).write.parquet(folder)


def link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents hold each pair of linked ids: ``a, b, n_docs, best``.

    ``best`` marks the ids of B that most documents link with an id of A,
    which makes the table a dictionary from one vocabulary to the other.
    """
    held = spark.read.parquet(folder).select(F.explode(F.arrays_zip("links", "holders")).alias("link"))
    counts = held.groupBy(F.col("link.links").alias("link")).agg(F.sum("link.holders").alias("n_docs"))
    counts = counts.select(F.shiftright("link", 32).cast("int").alias("a"), F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("b"), "n_docs")
    # An id of A has no more partners than B has ids.
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(W.partitionBy("a")))


def _score(part: pa.Table, known: pa.Table) -> pa.Table:
    """Score the documents of one row of the alignment by the counts of its links."""
    lists = {name: part.column(name)[0].values for name in part.schema.names if name != "part"}
    bounds, cells, times = (lists[name].to_numpy(zero_copy_only=False) for name in ("bounds", "cells", "times"))
    order = np.argsort(known.column("at").to_numpy())
    sums = []
    for name in ("best", "n_docs"):
        links = times * known.column(name).to_numpy()[order].astype(np.int64)[cells]
        sums.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(links)])[bounds]), pa.int64()))
    return pa.table([*(lists[c] for c in ("doc_ids", *_DOC_COLUMNS)), *sums, lists["groups_sha256"]], names=["doc_id", *_DOC_COLUMNS, "n_best", "count_sum", "groups_sha256"])


def score_documents(spark: SparkSession, folder: str, counts: DataFrame) -> DataFrame:
    """How usual each document's alignment is, by the :func:`link_counts` of its corpus.

    Returns ``doc_id, n_a, n_b, n_groups, n_links``, ``n_best`` (links with a
    best partner), ``count_sum`` (documents of all links) and
    ``groups_sha256``, a digest of the groups as ``a1,a2|b1;a3|b2,b3``.
    """
    pairs = spark.read.parquet(folder).select("part", F.posexplode("links").alias("at", "link"))
    counts = counts.select(F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b").cast("long")).alias("link"), "n_docs", "best")
    known = pairs.join(counts, "link").select("part", "at", "n_docs", "best")
    parts = spark.read.parquet(folder).select("part", "doc_ids", *_DOC_COLUMNS, "groups_sha256", "bounds", "cells", "times")
    schema = f"doc_id long, {', '.join(f'{c} long' for c in (*_DOC_COLUMNS, 'n_best', 'count_sum'))}, groups_sha256 string"
    # Rows meet their counts one at a time, so that no task holds many of them.
    return with_null_ids(parts.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(_score, schema), "doc_id")


def aligned_groups(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """The groups themselves: ``doc_id, groups``, each with ids ``a``, ids ``b`` and the bytes ``start`` to ``end`` of the text after a space."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for batch in batches:
            for begin, end, group in text_groups(batch):
                rows = [[] for _ in group]
                filled = [k for k, text in enumerate(group) if text]
                for k, found in zip(filled, aligner.spans([" " + group[k] for k in filled]), strict=True):
                    if found is not None:
                        a, ends_a, b, ends_b = found
                        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
                        parts = (np.split(ids, np.searchsorted(of, ends[:-1], "right")) for ids, of in ((a, ends_a), (b, ends_b)))
                        rows[k] = [{"a": x, "b": y, "start": s, "end": e} for x, y, s, e in zip(*parts, [0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
                kind = pa.list_(pa.struct({"a": pa.list_(pa.int32()), "b": pa.list_(pa.int32()), "start": pa.int64(), "end": pa.int64()}))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), pa.array(rows, kind)], names=["doc_id", "groups"])

    return with_null_ids(texts(docs).mapInArrow(align, "doc_id long, groups array<struct<a:array<int>,b:array<int>,start:long,end:long>>"), "doc_id")
