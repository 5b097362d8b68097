"""Removal of long repeated passages, found by recompression of the word sequence."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.frames import ship_package, texts, with_null_ids
from folio.llm.words import in_one_text, mixed, slices, span_hashes, window_hashes, word_bounds

ship_package()

_U = np.uint64
#: Words in a window that counts as a repeat.
WINDOW = 20
#: Rounds of pairing. A symbol then has at most 4 words, and whether one begins at a word depends on 3 words on either side.
ROUNDS = 2
#: Words that name a place where a symbol begins: so many before it and as many from it on.
_REACH = 5
_PLACES = WINDOW - 2 * _REACH + 1


def symbol_starts(words: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Which words begin a symbol after some rounds of recompression.

    Each round puts every symbol on one of two sides by a hash of its name and
    joins each left one with a right one after it. The pair's name is a hash
    of both names, so all tasks give equal pairs one name without exchanging a
    dictionary. Joins never compete, hence equal passages get equal symbols
    but for a few words at their ends. Copies of one word in a row lie on one
    side and are never joined, so a run stays a row of equal symbols.
    """
    names, starts = words, np.arange(len(words))
    opens = np.zeros(len(words) + 1, bool)
    opens[first] = True
    for turn in range(rounds):
        left = (mixed(names + _U(turn + 1)) >> _U(63)).astype(bool)
        joined = np.append(left[:-1] & ~left[1:] & ~opens[starts[1:]], False) if len(names) else left
        after = np.concatenate([[False], joined[:-1]]) if len(names) else left
        pairs = mixed(names[:-1] * _U(0xD6E8FEB86659FD93) + names[1:])
        names = np.where(joined, np.append(pairs, _U(0)), names)[~after] if len(names) else names
        starts = starts[~after]
    out = np.zeros(len(words), bool)
    out[starts] = True
    return out


def window_anchors(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A symbol boundary for each window, the same one in equal windows.

    Boundaries far enough inside a window are the same wherever the window
    occurs. Each is named by the words around it, and the least name is the
    window's anchor.
    """
    around = window_hashes(words, 2 * _REACH)
    names = np.where(begins[_REACH : _REACH + len(around)], around, ~_U(0))
    n = len(words) - WINDOW + 1
    least, span = names, 1
    while 2 * span <= _PLACES:
        least, span = np.minimum(least[: len(least) - span], least[span:]), 2 * span
    return np.minimum(least[:n], least[_PLACES - span : _PLACES - span + n])


def _runs(keys: list[np.ndarray]) -> np.ndarray:
    """Where a new run of equal entries begins."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _window_sender(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, at in slices(batch.sort_by("doc_id"), most_bytes=8 << 20):
                doc_ids = batch.sort_by("doc_id").column(0).slice(begin, end - begin).to_numpy()
                starts, ends, first = word_bounds(data, at)
                whole = np.flatnonzero(in_one_text(first, WINDOW))
                if not len(whole):
                    continue
                words = span_hashes(data, starts, ends)
                text = np.repeat(np.arange(len(doc_ids)), np.diff(first))[whole]
                anchors = window_anchors(words, symbol_starts(words, first))[whole]
                windows, doc, start = window_hashes(words, WINDOW)[whole], doc_ids[text], whole - first[text]
                _, earliest, which = np.unique(windows, return_index=True, return_inverse=True)
                earliest = earliest[which]
                known = (doc != doc[earliest]) | (start != start[earliest])
                bucket = np.where(known, doc.astype(_U), anchors) % _U(buckets)
                run = _runs([bucket, known, text, whole - np.arange(len(whole))])
                size = np.diff(np.append(run, len(whole)))
                order = np.lexsort((known[run], bucket[run]))
                run, size = run[order], size[order]
                groups = np.append(_runs([bucket[run], known[run]]), len(run))
                upto = np.concatenate([[0], np.cumsum(np.where(known[run], 0, size))])
                sent = np.where(known[run], 0, size)
                entries = np.repeat(run - upto[:-1], sent) + np.arange(upto[-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket[run[groups[:-1]]].astype(np.int64)),
                        pa.array(known[run[groups[:-1]]]),
                        _lists(doc[run], groups),
                        _lists(start[run].astype(np.int32), groups),
                        _lists(size.astype(np.int32), groups),
                        _lists(windows[entries].view(np.int64), upto[groups]),
                    ],
                    names=["bucket", "known", "docs", "starts", "sizes", "windows"],
                )

    return send


def _later_windows(table: pa.Table) -> pa.Table:
    """Runs of windows whose words also begin earlier: those already known, and those found among a bucket's."""
    doc, start, size, windows = (np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in table.column(n).chunks)]).astype(np.int64) for n in ("docs", "starts", "sizes", "windows"))
    known = np.repeat(table.column("known").to_numpy(), np.concatenate([c.value_lengths().to_numpy() for c in table.column("docs").chunks]))
    done = [doc[known], start[known], size[known]]
    doc, start, size = doc[~known], start[~known], size[~known]
    begin = np.cumsum(size) - size
    order = np.lexsort((start, doc))
    doc, start, size, begin = doc[order], start[order], size[order], begin[order]
    nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    windows = windows[np.repeat(begin, size) + nth]
    doc, start = np.repeat(doc, size), np.repeat(start, size) + nth
    _, earliest, which = np.unique(windows, return_index=True, return_inverse=True)
    earliest = earliest[which]
    later = np.flatnonzero((doc != doc[earliest]) | (start != start[earliest]))
    doc, start = doc[later], start[later]
    run = _runs([doc, start - np.arange(len(start))])
    done = [np.concatenate(x) for x in zip(done, (doc[run], start[run], np.diff(np.append(run, len(doc)))), strict=True)]
    return pa.table({"of": done[0], "start": done[1], "size": done[2]})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column(1).cast(pa.large_binary()), batch.column(2), strict=True):
            words = text.as_py().split()
            kept, at = [], 0
            for run in sorted((r["start"], r["start"] + r["size"] + WINDOW - 1) for r in runs.as_py() or ()):
                kept += words[at : run[0]]
                at = max(at, run[1])
            kept += words[at:]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)] if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, words_per_bucket: int = 500_000) -> DataFrame:
    """Cut every word that lies in a 20-word window whose words also begin earlier.

    Earlier means in a document with a smaller id, or further ahead in the
    same one. Windows are judged on the input, not on what is left of it.
    Recompression gives equal windows one anchor (:func:`window_anchors`),
    which sends them to one bucket; there their whole contents are compared by
    64-bit hashes. Of windows that repeat within a task only the earliest is
    sent, so a passage that very many documents share loads no bucket.

    Returns for each row ``doc_id, n_words, n_removed, text``, the kept words
    joined by single spaces. A null text has no words. Rows that repeat an id
    and a text are not repeats of each other; different texts under one id
    are cut where either has a repeat. An empty table stays empty.
    """
    rows = texts(docs)
    size = rows.agg(F.sum(F.char_length("text"))).first()[0] or 0
    buckets = 1 + size // (6 * words_per_bucket)
    sent = rows.mapInArrow(_window_sender(buckets), "bucket long, known boolean, docs array<long>, starts array<int>, sizes array<int>, windows array<long>")
    later = sent.groupBy("bucket").applyInArrow(_later_windows, "of long, start long, size long")
    later = later.groupBy("of").agg(F.collect_list(F.struct("start", "size")).alias("runs")).hint("shuffle_hash")
    joined = rows.join(later, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "runs")
    return with_null_ids(joined.mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string"), "doc_id")
