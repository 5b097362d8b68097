"""From raw documents to a packing plan for training, stage by stage.

Every stage works on all that the one before it kept, and its result is
written before the next one starts, so a stage can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.exact_dedup import exact_duplicates, normalised
from folio.llm.frames import new_folder, remove_folder
from folio.llm.language_id import UNKNOWN, language_column
from folio.llm.mixing import mix_sources
from folio.llm.near_dedup import near_duplicates
from folio.llm.packing import pack_documents
from folio.llm.queries import tokenizer_file

#: Four languages known, a guess scores a quarter; a text in one of them scores far above this even when it quotes others.
LEAST_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is one of those learned from the labelled ones."""
    rows = docs.select(F.struct("*").alias("doc"), language_column(docs).alias("found"), "text")
    return rows.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= LEAST_SCORE)).select("doc.*")


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256").distinct().hint("shuffle_hash")
    rows = docs.select(F.struct("*").alias("doc"), F.sha2(normalised(), 256).alias("sha"))
    same = (F.col("sha") == F.col("text_sha256")) & F.col("doc.doc_id").eqNullSafe(F.col("kept_id"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["sha"]).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct().hint("shuffle_hash")
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(kept, F.col("doc.doc_id").eqNullSafe(F.col("kept_id")), "left_semi").select("doc.*")


def mix_to_equal_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that all sources weigh the same, in random order."""
    return mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 token ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 1)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_near_duplicates),
    ("mixing", mix_to_equal_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packing plan."""
    docs, read = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        written = new_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
        if read:
            remove_folder(spark, read)
        read = written
    return docs
