"""Corpus jobs over a folder of tables, each with the parameters used in production.

Every job takes the Spark session and the folder that holds ``documents``,
``pages`` and ``labels`` as Parquet, and works on whole tables and texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.exact_dedup import exact_duplicates
from folio.llm.frames import new_folder, remove_folder, stored
from folio.llm.language_id import identify_languages
from folio.llm.merkle import digest, fold, merkle_manifest, siblings
from folio.llm.mixing import mix_sources
from folio.llm.near_dedup import near_duplicates
from folio.llm.packing import pack_documents
from folio.llm.quality_rules import judge_quality
from folio.llm.repeated_passages import remove_repeated_passages
from folio.llm.secret_scan import locate_findings, scan_versions
from folio.llm.token_alignment import link_counts, score_documents, write_alignment
from folio.llm.token_files import read_token_digests, write_token_files
from folio.llm.url_filter import judge_urls
from folio.llm.warc import read_archives, row_id, write_archives

#: Sites and sections whose pages are let in or kept out.
PAGE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may enter the corpus, by the longest site rule that fits its URL."""
    return judge_urls(_table(spark, folder, "pages"), PAGE_RULES)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and drop those that fixed rules or label-proven cutoffs reject."""
    return judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and place the secrets in every document.

    The first three rules are reported one by one and as a digest of their
    places; ``spans`` lists the findings of all rules.
    """
    docs = _table(spark, folder, "documents")
    found = locate_findings(docs, scan_versions(docs))

    def listed(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def counted(kind):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("findings", lambda f: f["rank"] < 3)
    return found.select(F.col("path").alias("doc_id"), counted("assign"), counted("access"), counted("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the labels is held out to measure accuracy."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    return exact_duplicates(_table(spark, folder, "documents"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with all sources repeated to equal weight, in random order."""
    return mix_sources(_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and report each document's place and checksum."""
    files = new_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), files, tokenizer_file("word_bpe_49k.json"), 2)
    digests = stored(read_token_digests(spark, files))
    remove_folder(spark, files)
    return digests


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of what is left."""
    cut = remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def plan_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids go in training sequences of 2048."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 1)


def build_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A signed list of all documents, and a trial of it.

    Documents form a tree for each language. Every proof is then followed from
    the document as it would be received; in about a seventh of them
    ``n_chars`` was changed on the way, which the root must give away.
    """
    docs = _table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0

    def leaf(n_chars):
        return digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    received = F.when(changed, leaf(F.col("n_chars") + 1))
    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), received.alias("received"))
    found = merkle_manifest(rows, F.col("leaf"), F.col("lang"), F.col("doc_id"))
    found = found.withColumn("folded_root", fold(F.coalesce("row.received", "leaf"), F.col("proof")))
    proof = F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256")
    return found.select("row.doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read them back and report what each record holds; fails where one is damaged."""
    files = new_folder(spark, "archives")
    write_archives(_table(spark, folder, "pages"), files)
    found = read_archives(spark, files).select(
        row_id("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.when(F.col("intact"), F.col("record_type")).otherwise(F.raise_error(F.concat(F.lit("damaged record "), "record_id"))).alias("record_type"),
        row_id("refers_to").cast("long").alias("refers_to"),
    )
    found = stored(found)
    remove_folder(spark, files)
    return found


def align_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the ids of a byte-level and a sentencepiece vocabulary match up in each document, and how usual its links are."""
    files = new_folder(spark, "alignment")
    write_alignment(_table(spark, folder, "documents"), files, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    scores = stored(score_documents(spark, files, stored(link_counts(spark, files))))
    remove_folder(spark, files)
    return scores
