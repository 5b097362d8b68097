"""Corpora as files of compressed token ids."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from folio.llm.frames import ship_package, texts, with_null_ids
from folio.llm.range_coder import decode_ids, encode_ids
from folio.llm.tokens import encoder, ids_with_end, text_groups

ship_package()

#: Ids in a block, at least: a block ends with the document that reaches them.
BLOCK_IDS = 1 << 21


def _block_writer(path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, block, held = TaskContext.get().partitionId(), 0, []

        def flush() -> pa.RecordBatch:
            nonlocal block, held
            doc_ids, sizes, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            data = encode_ids(ids, max(encoder(path).tokenizer.get_vocab_size(), end_id + 1))
            columns = [pa.array([task]), pa.array([block]), pa.array([len(ids)]), pa.array([doc_ids]), pa.array([sizes]), pa.array([data])]
            block, held = block + 1, []
            return pa.RecordBatch.from_arrays(columns, names=["file", "block", "n_ids", "doc_ids", "sizes", "ids"])

        for batch in batches:
            for begin, end, group in text_groups(batch):
                ids, bounds = ids_with_end(path, group, end_id)
                held.append((batch.column(0).slice(begin, end - begin).to_numpy(), np.diff(bounds), ids))
                if sum(len(x[2]) for x in held) >= BLOCK_IDS:
                    yield flush()
        if held:
            yield flush()

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the token ids of all documents, in ascending order of id, to a new folder.

    The folder holds Parquet files, each a range of document ids. Their rows
    are blocks: ``file, block`` give the order, ``doc_ids`` and ``sizes`` say
    whose ids the block holds, and ``ids`` has them range-coded with a
    checksum (:mod:`folio.llm.range_coder`). Blocks depend on nothing outside
    themselves and hold whole documents, each followed by ``end_id``. A null
    text is empty; rows without a document id come first.
    """
    rows = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "file long, block long, n_ids long, doc_ids array<long>, sizes array<long>, ids binary"
    rows.mapInArrow(_block_writer(tokenizer, end_id), schema).write.parquet(folder)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            raw, sizes = decode_ids(row["ids"]).astype("<u4").tobytes(), np.array(row["sizes"], np.int64)
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
            columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - sizes + row["before"]), pa.array(sizes), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])


def _ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.split(decode_ids(row["ids"]).astype(np.int32), np.cumsum(row["sizes"])[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids: ``doc_id, ids``. Fails where a block is damaged."""
    return with_null_ids(spark.read.parquet(folder).select("doc_ids", "sizes", "ids").mapInArrow(_ids, "doc_id long, ids array<int>"), "doc_id")


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place and checksum, from the decoded ids.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens,
    ids_crc32`` (of its ids as little-endian unsigned 32-bit integers).
    """
    blocks = spark.read.parquet(folder)
    sizes = blocks.groupBy("file").agg(F.sum("n_ids").alias("n"))
    before = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    files = sizes.select("file", before("n", W.orderBy("file")).alias("files_before"))
    places = (
        blocks.select("file", "block", before("n_ids", W.partitionBy("file").orderBy("block")).alias("blocks_before"))
        .join(files, "file")
        .select("file", "block", (F.col("files_before") + F.col("blocks_before")).alias("before"))
    )
    rows = blocks.join(places, ["file", "block"]).select("before", "doc_ids", "sizes", "ids")
    return with_null_ids(rows.mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long"), "doc_id")
