"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folio.llm import near_dedup, packing
from folio.llm.components import connected_components
from folio.llm.exact_dedup import exact_duplicates
from folio.llm.frames import new_folder
from folio.llm.language_id import identify_languages
from folio.llm.mixing import mix_sources
from folio.llm.quality_rules import chance_of_at_most, judge_quality
from folio.llm.range_coder import decode_ids, encode_ids
from folio.llm.repeated_passages import remove_repeated_passages
from folio.llm.secret_scan import Rule, locate_findings, scan_versions
from folio.llm.token_files import read_token_digests, read_token_files, write_token_files
from folio.llm.tokens import PieceEncoder
from folio.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, kept boolean"


def _docs(spark, texts, parts=3):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, True) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    base = [" ".join(rnd.choice("abcdefgh") * rnd.randint(1, 3) for _ in range(n)) for n in (0, 1, 4, 19, 20, 60, 300)]
    out = [None, "", " \n\t", "a\x0bb  c", "x " * 50, "é\u00a0ü ß\n" * 12, "line one\nline one\n\nline two", "y" * 30_000]
    for t in base * 6:
        words = t.split()
        for _ in range(rnd.randint(0, 3)):
            if words:
                words[rnd.randrange(len(words))] = "new"
        out.append(" ".join(words))
    return list(enumerate(out))


def _words(text):
    return (text or "").encode().split()


def test_exact_duplicates(spark, texts):
    norm = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in texts}
    got = {r["doc_id"]: r for r in exact_duplicates(_docs(spark, texts)).collect()}
    groups = Counter(norm.values())
    for i, t in norm.items():
        keep = min(j for j, u in norm.items() if u == t)
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (keep, groups[t], keep == i)
        assert got[i]["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()


def test_repeated_passages(spark, texts):
    seen, expected = set(), {}
    for i, t in texts:
        words, cut = _words(t), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            cut |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(cut), b" ".join(w for k, w in enumerate(words) if k not in cut).decode())
    got = remove_repeated_passages(_docs(spark, texts), words_per_bucket=50).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == expected


def _bag(text):
    words = _words(text)
    return Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4)) if len(words) > 4 else Counter([tuple(words)] if words else [])


def test_near_duplicates(spark, texts, monkeypatch):
    bags, name = {i: _bag(t) for i, t in texts}, {i: i for i, _ in texts}
    for a in bags:
        for b in bags:
            total = max(1, (bags[a] | bags[b]).total())
            if bags[a] == bags[b] or (bags[a] & bags[b]).total() / total >= 0.8:
                low, high = sorted((name[a], name[b]))
                name = {k: low if v == high else v for k, v in name.items()}
    for small in (32, 1):
        monkeypatch.setattr(near_dedup, "SMALL_BAND", small)
        assert {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(_docs(spark, texts)).collect()} == name


def test_blocks_of_large_bands(spark, monkeypatch):
    """All texts of different classes meet, and one outsider among many copies needs one pass."""
    monkeypatch.setattr(near_dedup, "BLOCK", 50)
    schema = "band long, doc_id long, class_id long, n long"
    copies = [(1, i, 0, 2001) for i in range(2000)] + [(1, 5000, 5000, 2001)]
    mixed = [(2, i, i % 3, 300) for i in range(300)]
    groups = {}
    for r in near_dedup._blocks(spark.createDataFrame(copies + mixed, schema)).collect():
        groups.setdefault((r["band"], r["low"], r["high"]), []).append((r["doc_id"], r["class_id"]))
    assert sum(len(g) for (band, _, _), g in groups.items() if band == 1) <= 2000 + 41
    met = {(a, b) for (band, _, _), g in groups.items() if band == 2 for a, x in g for b, y in g if a < b and x != y}
    assert met == {(a, b) for a in range(300) for b in range(a + 1, 300) if a % 3 != b % 3}



def test_signatures_estimate_weighted_similarity():
    rng, errors = np.random.default_rng(1), []
    for _ in range(20):
        items = rng.integers(0, 2**63, 40).astype(np.uint64)
        a = rng.integers(0, 9, 40)
        b = np.where(rng.random(40) < 0.6, a, rng.integers(0, 9, 40))
        text = np.repeat([0, 1], [np.count_nonzero(a), np.count_nonzero(b)])
        signed = near_dedup.bag_signatures(text, np.concatenate([items[a > 0], items[b > 0]]), np.concatenate([a[a > 0], b[b > 0]]), 2, 2000)
        errors.append(np.mean(signed[0] == signed[1]) - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.01


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)]
    got = {r["node"]: r["class_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 150), 100)}


def test_quality_counts_and_certificates(spark, texts):
    labels = spark.createDataFrame([(i, 1) for i, _ in texts], "doc_id long, quality int")
    for r in judge_quality(_docs(spark, texts), labels).collect():
        text = dict(texts)[r["doc_id"]] or ""
        words, lines, again = _words(text), [x for x in text.split("\n") if _words(x)], Counter()
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        again.update(windows)
        covered = {k + j for k, w in enumerate(windows) if again[w] > 1 for j in range(8)}
        expected = (len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[1:6]) == expected
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert r["kept"] == (not r["base_failed"])  # too few labels to prove any further cutoff
    assert chance_of_at_most(0, 100, 0.03) == pytest.approx(0.97**100)


def test_proven_cutoffs_reject_junk(spark):
    # All texts are made up for the test; junk has a symbol after every other word.
    rnd, rows = random.Random(4), []
    for lang, n, mark in (("aa", 700, ""), ("bb", 700, "#"), ("cc", 320, ""), ("dd", 100, ""), (None, 700, "")):
        for i in range(n + 10):
            words = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(40)]
            rows.append((len(rows), " ".join(w + ("#" if i >= n else mark) * (k % 2) for k, w in enumerate(words)), lang, i < n))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean")
    labels = ("doc_id", F.col("good").cast("int").alias("quality"))

    def kept(docs):
        judged = judge_quality(docs, docs.select(*labels)).join(docs.select("doc_id", "good"), "doc_id")
        return {(r["stratum"], r["good"]): r["n"] for r in judged.where("kept").groupBy("stratum", "good").agg(F.count("*").alias("n")).collect()}

    # In bb such symbols are usual, so nothing is proven there, nor for all languages in step; cc has too few labels to stand alone, dd too few for any proof.
    good = {("aa", True): 700, ("bb", True): 700, ("cc", True): 320, ("dd", True): 100, (None, True): 700}
    assert kept(docs) == {**good, ("bb", False): 10, ("cc", False): 10, ("dd", False): 10}
    del good["bb", True]
    assert kept(docs.where("lang is null or lang <> 'bb'")) == {**good, ("dd", False): 10}


def test_secrets_are_scanned_once_and_found_everywhere(spark):
    # The credentials are made up for the test.
    secret = "é password = 'abc123' AKIA" + "Q" * 16 + " token:ab " + "0a" * 12
    versions = spark.createDataFrame([(1, secret), (2, secret), (3, None), (4, "secret=token: abcdefg")], "doc_id long, text string")
    ledger = scan_versions(versions)
    found = {r["path"]: [(f["kind"], secret[f["start"] : f["end"]]) for f in r["findings"]] for r in locate_findings(versions, ledger).collect()}
    assert found[1] == found[2] == [("assign", "password = 'abc123"), ("access", "AKIA" + "Q" * 16), ("hex", "0a" * 12)]
    assert found[3] == found[4] == []
    assert scan_versions(versions, ledger).count() == 0
    assert scan_versions(versions, ledger, (Rule("hex", "[0-9a-f]{24,}", version=2),)).count() == 3


def test_urls(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1")]
    urls = [None, "no scheme", "http://A.Example.ORG/es/x?q", "http://example.org/en/12", "http://notexample.org/es/", "http://example.org?x", "x://b.net/es/"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [r["rule"] for r in got] == [None, None, "example.org/es/", "example.org/en/1", "org/", None, None]
    assert (got[2]["host"], got[2]["path"], got[2]["verdict"]) == ("a.example.org", "/es/x", "block")


def test_languages_held_out(spark):
    rnd, rows = random.Random(1), []
    for i in range(600):
        lang, letters = (("aa", "abcde"), ("bb", "vwxyz"))[i % 2]
        rows.append((i, " ".join("".join(rnd.choices(letters + "mn", k=4)) for _ in range(30)), lang))
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 %", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in identify_languages(docs, F.col("doc_id") % 4 != 1).collect()}
    assert np.mean([got[i]["lang_pred"] == lang for i, _, lang in rows if i % 4 == 1]) > 0.95
    assert [tuple(got[i])[1:] for i in (900, 901)] == [("und", 0.0)] * 2


def test_mixture_reaches_its_weights(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").otherwise("small").alias("source"))
    got = mix_sources(docs, {"big": 1.0, "small": 1.0}).groupBy("source").count().collect()
    assert all(abs(r["count"] - 10_000) < 500 for r in got) and len(got) == 2


def test_mixture_draws_documents_without_an_id_apart(spark):
    docs = spark.range(20_000).select(F.when(F.col("id") % 2 > 0, 7).alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit("one").alias("source"))
    got = {r["doc_id"]: r for r in mix_sources(docs).groupBy("doc_id").agg(F.count("*").alias("n"), F.count_distinct("text").alias("texts")).collect()}
    assert all(abs(got[i]["n"] - 10_000) < 500 and abs(got[i]["texts"] - 6321) < 300 for i in (None, 7))


@pytest.mark.parametrize("ids", [[], [7], [3] * 5000, list(range(4000)), np.random.default_rng(2).integers(0, 50_000, 60_000)])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    block = encode_ids(ids, 50_000)
    assert (decode_ids(block) == ids).all()
    with pytest.raises(ValueError):
        decode_ids(block[:-1] + bytes([block[-1] ^ 1]))


def test_range_coder_with_the_largest_vocabulary():
    ids = np.tile(np.array([1_999_999, 0, 1_999_998, 1_048_577], np.uint32), 700)
    assert (decode_ids(encode_ids(ids, 2_000_000)) == ids).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_ids_equal_whole_ids(name):
    rnd, path = random.Random(3), os.path.join(os.environ["TOKENIZER_DIR"], name)
    odd = ["".join(rnd.choice("ab  \n\t.'s1é\u0301\xa0\u2003Σß") for _ in range(rnd.randint(0, 40))) for _ in range(3000)] + ["a <|endoftext|> b"]
    ids, counts = PieceEncoder(path).encode(odd)
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(odd, add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_token_files_and_packing(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, docs = Tokenizer.from_file(path), _docs(spark, texts)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts}
    folder = new_folder(spark, "tokens")
    write_token_files(docs, folder, path, 1)
    at = 0
    for r in sorted(read_token_digests(spark, folder).collect()):
        assert tuple(r)[1:] == (at, len(ids[r["doc_id"]]), zlib.crc32(ids[r["doc_id"]].tobytes()))
        at += r["n_tokens"]
    assert {r["doc_id"]: r["ids"] for r in read_token_files(spark, folder).collect()} == {i: x.tolist() for i, x in ids.items()}
    plan = packing.pack_documents(docs, path, 1, 256).toPandas().sort_values(["sequence_id", "offset"])
    assert plan.length.sum() == at and (plan.groupby("sequence_id").length.cumsum() - plan.length == plan.offset).all()
    assert plan.groupby("sequence_id").length.sum().max() <= 256
    assert all(zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in plan.itertuples())


def test_empty_table(spark):
    none, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [exact_duplicates(none), near_dedup.near_duplicates(none), remove_repeated_passages(none), judge_quality(none, labels)]
    results += [identify_languages(none), mix_sources(none), packing.pack_documents(none, path, 1), locate_findings(none, scan_versions(none))]
    assert [r.count() for r in results] == [0] * len(results)
