"""Merkle manifest, web archives and token alignment against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folio.llm import queries
from folio.llm.frames import new_folder
from folio.llm.merkle import digest, fold, merkle_manifest, siblings
from folio.llm.token_alignment import TokenAligner, aligned_groups, link_counts, score_documents, write_alignment
from folio.llm.warc import from_chunks, read_archives, row_id, to_chunks, write_archives


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes, fanout):
    """The root, and for each leaf its siblings to the left and right on every level."""
    paths, leaves = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for at in run:
                for leaf in leaves[at]:
                    paths[leaf].append(([nodes[i] for i in run if i < at], [nodes[i] for i in run if i > at]))
        nodes, leaves = [_sha("".join(nodes[i] for i in run)) for run in runs], [[x for i in run for x in leaves[i]] for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_merkle_proofs(spark, fanout):
    rnd = random.Random(2)
    rows = [(i, rnd.choice([None, "", "en", "é", "z"]), rnd.choice([None, "", "a:b", "ü" * 5000])) for i in range(-20, 60)] + [(100, "alone", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(5)
    found = merkle_manifest(docs, digest(F.col("doc_id"), F.col("leaf")), F.col("lang"), F.col("doc_id"), fanout)
    leaf, proof = F.col("leaf"), F.col("proof")
    found = found.withColumns({"others": siblings(proof), "folded": fold(leaf, proof), "wrong": fold(F.sha2(leaf, 256), proof)})
    got = {r["row"]["doc_id"]: r for r in found.collect()}
    item = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = []
    for lang in sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        members = sorted(r for r in rows if r[1] == lang)
        trees.append((members, *_tree([_sha(item(r[0]) + item(r[2])) for r in members], fanout)))
    root, above = _tree([t[1] for t in trees], fanout)
    for (members, subroot, paths), upper in zip(trees, above, strict=True):
        for (doc_id, _, text), path in zip(members, paths, strict=True):
            row = got[doc_id]
            assert (row["leaf"], row["subroot"], row["root"], row["folded"]) == (_sha(item(doc_id) + item(text)), subroot, root, root)
            assert row["others"] == "".join("".join(a + b) for a, b in path + upper) and row["wrong"] != root


def test_merkle_of_repeated_and_of_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")] * 5 + [(None, None)] * 3, "doc_id long, proof string")
    leaf = digest(F.col("doc_id"), F.col("proof"))
    found = merkle_manifest(docs, leaf, F.col("proof"), F.col("doc_id"))
    assert found.where(fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 8
    assert merkle_manifest(docs.limit(0), leaf, F.col("proof"), F.col("doc_id")).count() == 0


def test_merkle_levels_are_built_together(spark):
    # 13 levels, which a pass for each of them would turn into hundreds of jobs.
    context, group = spark.sparkContext, "merkle-levels"
    context.setJobGroup(group, group)
    docs = spark.range(5000).withColumn("leaf", digest(F.col("id")))
    found = merkle_manifest(docs, F.col("leaf"), F.lit("en"), F.col("id"))
    assert found.where((fold(F.col("leaf"), F.col("proof")) == F.col("root")) & (F.size("proof") == 13)).count() == 5000
    jobs = context.statusTracker().getJobIdsForGroup(group)
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 90


def test_archives_keep_every_byte(spark):
    # Pages that quote an archive, or break lines oddly, are made up for the test.
    quoted = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" * 9
    rows = [(3, "http://a/", quoted), (1, "x\r\ny", quoted), (2, None, None), (4, "é", "é漢" * 900), (5, "b", "é漢" * 900), (6, "b", "short"), (7, "b", "short"), (8, "WARC/1.1", "\r\n" * 80)]
    rows += [(9, "twice", "n" * 100)] * 2 + [(None, "no id", "n" * 100), (None, "no id", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string").repartition(3)
    for size in (40, 8192):
        folder = new_folder(spark, "archives")
        write_archives(pages, folder, segment_bytes=size)
        got = read_archives(spark, folder).withColumns({"id": row_id("record_id"), "to": row_id("refers_to")}).collect()
        assert all(r["intact"] for r in got) and len(got) == len(rows)
        expected = Counter((None if i is None else str(i), len((t or "").encode()), _sha(t or "")) for i, _, t in rows)
        assert Counter((r["id"], r["payload_bytes"], r["payload_digest"]) for r in got) == expected
        assert Counter((r["id"], r["to"]) for r in got if r["record_type"] == "revisit") == Counter({("3", "1"): 1, ("5", "4"): 1, ("9", "9"): 1, (None, "9"): 1})
        assert all(bytes(r["payload"]) == next(t or "" for i, _, t in rows if str(i) == r["id"]).encode() for r in got if r["id"] and r["record_type"] == "response")


def test_damaged_archives_are_noticed(spark):
    pages = spark.createDataFrame([(i, "u", f"{i}" * 300) for i in range(4)], "page_id long, url string, html string")
    folder, damaged = new_folder(spark, "archives"), new_folder(spark, "archives")
    write_archives(pages, folder, segment_bytes=100)
    records = spark.read.option("lineSep", "WARC/1.1\r\n").text(folder).where("value <> ''")
    missing = F.col("value").contains("row:1:") & F.col("value").contains("Segment-Number: 2\r\n")
    changed = F.when(F.col("value").contains("row:2:"), F.replace("value", F.lit("2222222222"), F.lit("2222222223"))).otherwise(F.col("value"))
    records.where(~missing).select(F.concat(F.lit("WARC/1.1\r\n"), F.regexp_replace(changed, "\r\n\r\n$", ""))).write.option("lineSep", "\r\n\r\n").text(damaged)
    assert {r["id"]: r["intact"] for r in read_archives(spark, damaged).withColumn("id", row_id("record_id")).collect()} == {"0": True, "1": False, "2": False, "3": True}


@pytest.mark.parametrize("payload", [b"", b"a", b"WARC/1.1" * 3000, bytes(range(256)) * 50])
def test_chunked_framing(payload):
    framed = to_chunks(payload)
    assert from_chunks(framed) == payload and b"WARC/1.1" not in framed
    assert from_chunks(framed[:-5]) is None and from_chunks(b"zz" + framed) is None


BYTES = {**{chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}}
BYTES |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if chr(b) not in BYTES)}


def _groups(a, b, text):
    """Groups of ids found by walking both tokenizations of the whole text byte by byte."""
    raw = (" " + text).encode() if text else b""
    first = a.encode(" " + text, add_special_tokens=False).ids if text else []
    second = b.encode(text) if text else []
    parts = [bytes(BYTES[c] for c in a.id_to_token(i)) for i in first], [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in second]
    if any(b"".join(p) != raw for p in parts):
        return []
    ends = [[sum(map(len, p[: k + 1])) for k in range(len(p))] for p in parts]
    out, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        out.append(tuple([i for i, e in zip(ids, es, strict=True) if start < e <= end] for ids, es in zip((first, second), ends, strict=True)))
        start = end
    return out


def test_alignment(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    rnd = random.Random(1)
    letters = [*"ab  \n\t.'s1é́\xa0 Σ漢😀\r{};)", "the", "<s>", "<0x41>", "\r\n", "    ", "\x00", "ing"]
    texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 30))) for _ in range(600)]
    texts += ["a▁b", "<|endoftext|> x", None, " ", "👩‍🔬" * 20, "word " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    groups = {i: _groups(a, b, t) for i, t in enumerate(texts)}
    links = {i: [(x, y) for xs, ys in g for x in xs for y in ys] for i, g in groups.items()}
    held = Counter(p for pairs in links.values() for p in set(pairs))
    best = {x: max(n for (z, _), n in held.items() if z == x) for x in {x for x, _ in held}}

    folder = new_folder(spark, "alignment")
    write_alignment(docs, folder, *paths)
    counts = link_counts(spark, folder)
    assert {(r["a"], r["b"]): (r["n_docs"], r["best"]) for r in counts.collect()} == {p: (n, n == best[p[0]]) for p, n in held.items()}
    for r in score_documents(spark, folder, counts).collect():
        g, pairs = groups[r["doc_id"]], links[r["doc_id"]]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        sizes = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(pairs))
        assert tuple(r)[1:] == (*sizes, sum(held[p] == best[p[0]] for p in pairs), sum(held[p] for p in pairs), _sha(text) if g else "")
    for r in aligned_groups(docs, *paths).collect():
        assert [(g["a"], g["b"]) for g in r["groups"]] == groups[r["doc_id"]]
        assert [g["start"] for g in r["groups"]] == [0, *(g["end"] for g in r["groups"])][: len(r["groups"])]


def test_aligner_forgets_long_pieces():
    aligner = TokenAligner(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")), most_text=50_000)
    for k in range(20):
        assert aligner.align([f"{k}" + "漢字" * 2000])["n_groups"][0] > 0
        assert sum(map(len, aligner.known)) < 60_000


def test_empty_tables(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    archives, alignment = new_folder(spark, "archives"), new_folder(spark, "alignment")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), archives)
    write_alignment(spark.createDataFrame([], "doc_id long, text string"), alignment, *paths)
    assert read_archives(spark, archives).count() == 0
    assert score_documents(spark, alignment, link_counts(spark, alignment)).count() == 0


def test_corpus_jobs(spark, small_dir):
    documents, pages = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "pages"))
    manifest = queries.build_manifest(spark, small_dir)
    changed = documents.where((F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()).count()
    assert manifest.where("not verified").count() == changed > 0 and manifest.count() == documents.count()
    assert queries.archive_pages(spark, small_dir).count() == pages.count()
    assert queries.align_vocabularies(spark, small_dir).count() == documents.count()
