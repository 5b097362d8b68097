"""Packing documents into fixed-length training sequences by shortest-pack-first."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from folio.llm.frames import ship_package, stored, texts, with_null_ids
from folio.llm.tokens import ids_with_end, text_groups

ship_package()


def pack_lengths(counts: Mapping[int, int], size: int) -> pd.DataFrame:
    """Place pieces of the given lengths into packs of ``size``, working on counts only.

    Lengths are placed longest first, each into the packs that are shortest so
    far; where not even those have room, new packs are opened. Packs with one
    pattern are handled together, so the work depends on the number of
    lengths and patterns, not on the number of pieces.

    Each row places a run of pieces: those of ``length`` with ranks from
    ``rank`` on go to packs from ``pack`` on, one each, at ``offset``.
    """
    rows, n_packs, open_packs = [], 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                filled, first, n = heapq.heappop(open_packs)
            else:
                filled, first, n = 0, n_packs, left
                n_packs += left
            taken = min(n, left)
            rows.append((length, rank, first, filled))
            if taken < n:
                heapq.heappush(open_packs, (filled, first + taken, n - taken))
            if filled + length < size:
                heapq.heappush(open_packs, (filled + length, first, taken))
            rank, left = rank + taken, left - taken
    return pd.DataFrame(rows, columns=["length", "rank", "pack", "offset"], dtype=np.int64)


def _piece_cutter(path: str, end_id: int, size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for begin, end, group in text_groups(batch):
                ids, bounds = ids_with_end(path, group, end_id)
                raw, totals = ids.astype("<u4").tobytes(), np.diff(bounds)
                pieces = -(-totals // size)
                doc = np.repeat(np.arange(len(group)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                length = np.minimum(size, totals[doc] - start)
                order = np.argsort(length, kind="stable")
                first = np.searchsorted(length[order], length[order])
                nth = np.empty(len(doc), np.int64)
                nth[order] = np.arange(len(doc)) - first
                nth += seen[length]
                seen += np.bincount(length, minlength=size + 1)
                at = bounds[doc] + start
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                doc_ids = batch.column(0).slice(begin, end - begin).take(pa.array(doc))
                columns = [doc_ids, *map(pa.array, (start, length, np.array(sums, np.int64), totals[doc], np.full(len(doc), task), nth))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"])

    return cut


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """A plan that packs all documents into sequences of at most ``size`` token ids.

    ``tokenizer`` is a file of the ``tokenizers`` library that every executor
    can read. A document is its ids and ``end_id``; longer ones are cut every
    ``size`` ids. Only the number of pieces of each length, at most ``size``
    numbers, reaches the driver, which places them by :func:`pack_lengths`;
    pieces find their places by their rank among those of equal length.

    Returns a row for each piece: ``doc_id, start, length`` (which ids of the
    document), ``ids_crc32`` (of those ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id, offset``. A null text is empty and still
    gets its end id; rows that repeat an id are packed one by one; an empty
    table gives an empty plan.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, nth long"
    pieces = stored(texts(docs).mapInArrow(_piece_cutter(tokenizer, end_id, size), schema))
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = pack_lengths(counts, size).sort_values(["length", "rank"])
    keys = (places["length"].to_numpy() << 48) + places["rank"].to_numpy()
    rank_of, pack_of, offset_of = (places[c].to_numpy() for c in ("rank", "pack", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": pack_of[at] + rank.to_numpy() - rank_of[at], "offset": offset_of[at]})

    earlier = F.coalesce(F.sum("n").over(W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    ranked = pieces.join(per_task.select("length", "task", earlier.alias("earlier")), ["length", "task"])
    placed = ranked.withColumn("place", place("length", F.col("earlier") + F.col("nth")))
    return with_null_ids(placed, "doc_id").select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.*")
