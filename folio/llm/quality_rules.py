"""Quality rules whose cutoffs are proven on labelled documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.frames import NO_ID, ship_package, stored, with_null_ids
from folio.llm.words import in_one_text, slices, span_hashes, window_hashes, word_bounds

ship_package()

#: Measures of a text and the cutoffs that may be chosen, mildest first; a text is rejected above the cutoff. Fixed before any label is seen.
CUTOFFS: dict[str, tuple[float, ...]] = {
    "symbols_per_word": (1.0, 0.5, 0.3, 0.2, 0.1, 0.05),
    "duplicate_lines_per_100_words": (10.0, 5.0, 3.0, 2.0, 1.0, 0.5),
    "repeated_word_share": (0.28, 0.25, 0.2, 0.15, 0.1, 0.05),
    "characters_per_word": (30.0, 20.0, 15.0, 12.0, 10.0, 8.0),
}
#: The order in which cutoffs come into force: the mildest of every measure, then the next of every measure.
SERIES = tuple(chain(*zip(*([(m, c) for c in grid] for m, grid in CUTOFFS.items()), strict=True)))
#: The part of the allowed doubt that goes to proofs for all strata together; the rest is divided among proofs for single strata.
TOGETHER = 0.9
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def _again(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal an earlier one of the same text, and which equal any other."""
    order = np.lexsort((key, text))
    same = (key[order][1:] == key[order][:-1]) & (text[order][1:] == text[order][:-1])
    later, other = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    return later, other


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[at])


def measure_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts for each text of (doc_id, stratum, text) batches."""
    for batch in batches:
        for begin, end, data, at in slices(batch):
            starts, ends, first = word_bounds(data, at)
            n = np.diff(first)
            inside = np.zeros(len(data) + 1, np.int8)
            inside[starts] += 1
            inside[ends] -= 1
            inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
            breaks = np.flatnonzero(data == 10)
            line_starts = np.union1d(at[:-1][n > 0], breaks + 1)
            line_ends = np.minimum(np.searchsorted(breaks, line_starts), len(breaks))
            line_ends = np.append(breaks, len(data))[line_ends]
            line_text = np.searchsorted(at, line_starts, "right") - 1
            line_ends = np.minimum(line_ends, np.append(at, len(data))[line_text + 1])
            worded = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
            line_starts, line_ends, line_text = line_starts[worded], line_ends[worded], line_text[worded]
            duplicate, _ = _again(line_text, span_hashes(data, line_starts, line_ends))
            words = span_hashes(data, starts, ends)
            text_of = np.repeat(np.arange(len(n)), n)
            whole = np.flatnonzero(in_one_text(first, 8))
            _, repeated = _again(text_of[whole], window_hashes(words, 8)[whole])
            covered = np.zeros(len(words) + 9, np.int32)
            np.add.at(covered, whole[repeated], 1)
            np.add.at(covered, whole[repeated] + 8, -1)
            rows = batch.slice(begin, end - begin)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    rows.column(1),
                    pa.array(n.astype(np.int64)),
                    pa.array(_sums(inside & ((data & 0xC0) != 0x80), at)),
                    pa.array(_sums(_IS_SYMBOL[data], at)),
                    pa.array(np.bincount(line_text[duplicate], minlength=len(n)).astype(np.int64)),
                    pa.array(_sums(np.cumsum(covered)[: len(words)] > 0, first)),
                ],
                names=["doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            )


def _measures() -> dict[str, Column]:
    per_word = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("n_words")), F.lit(0.0))
    return {
        "symbols_per_word": per_word("n_symbols"),
        "duplicate_lines_per_100_words": 100 * per_word("n_dup_lines"),
        "repeated_word_share": per_word("n_repeat_words"),
        "characters_per_word": per_word("word_chars"),
    }


def chance_of_at_most(k: int, n: int, risk: float) -> float:
    """Exact binomial probability of at most ``k`` events in ``n`` trials of chance ``risk``."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1)
    steps = np.log((n - i + 1) / i) + math.log(risk) - math.log1p(-risk)
    logs = n * math.log1p(-risk) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(min(1.0, np.exp(logs).sum()))


def labels_needed(risk: float, doubt: float) -> int:
    """The fewest good texts that can prove a cutoff which rejects none of them."""
    return math.ceil(math.log(TOGETHER * doubt) / math.log1p(-risk))


def certified_cutoffs(good: DataFrame, risk: float, doubt: float) -> DataFrame:
    """For each stratum how many cutoffs of ``SERIES`` are proven harmless together.

    ``good`` holds texts that people called good, each with its ``stratum``
    and ``breaks``, the place in ``SERIES`` of the first cutoff it exceeds.
    The first cutoffs up to some place are proven if, were their true share of
    rejected good texts as high as ``risk``, so few rejections would be seen
    with a chance below the allowed doubt. Places are tested in order and the
    first failure ends the series, so further tests cost no certainty.

    The series is walked twice: by all strata in step, each test with the part
    ``TOGETHER`` of ``doubt``, which suits strata with few labels; and by each
    stratum alone with an equal share of the rest, so that one whose good texts
    are unusual does not hold up the others. The longer of both counts. With
    confidence ``1 - doubt``, no stratum loses more than ``risk`` of its good
    texts. Strata with fewer than :func:`labels_needed` good texts are left out.
    """

    def proven(part: Column) -> Column:
        @F.pandas_udf("int")
        def length(rejected: pd.Series, n: pd.Series, doubt: pd.Series) -> pd.Series:
            passed = [[chance_of_at_most(int(k), int(m), risk) < d for k in ks] for ks, m, d in zip(rejected, n, doubt, strict=True)]
            return pd.Series([[*p, False].index(False) for p in passed], dtype="int32")

        return length("rejected", "n", part)

    rejected = F.array(*[F.count_if(F.col("breaks") <= i) for i in range(len(SERIES))])
    counts = good.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), rejected.alias("rejected")).where(F.col("n") >= labels_needed(risk, doubt))
    counts = stored(counts.withColumn("in_step", proven(F.lit(TOGETHER * doubt))))
    all_strata = counts.agg(F.count(F.lit(1)).alias("strata"), F.min("in_step").alias("together"))
    alone = proven((1 - TOGETHER) * doubt / F.col("strata"))
    return counts.crossJoin(F.broadcast(all_strata)).select("stratum", F.greatest("together", alone).alias("proven"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum_col: str = "lang", risk: float = 0.01, doubt: float = 0.05) -> DataFrame:
    """Measure every text, apply the fixed rules, then the cutoffs proven on labels.

    ``docs`` has ``doc_id``, ``text`` and a stratum column; ``labels`` has
    ``doc_id`` and ``quality`` (1 for good). Fixed rules reject texts of under
    20 words and those with more than 30% of their words in repeated 8-word
    windows; the cutoffs of :func:`certified_cutoffs` reject further ones. At
    most the share ``risk`` of the good texts of any stratum is lost to these,
    with confidence ``1 - doubt``.

    Returns for each row ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, stratum``. A null text has
    no words; a null stratum is one of its own; rows without labels only get
    judged. Without any labels only the fixed rules apply.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(stratum_col).cast("string").alias("stratum"), F.coalesce("text", F.lit("")).alias("text")
    )
    schema = "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    measured = rows.mapInArrow(measure_texts, schema)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measures = _measures()
    breaks = F.coalesce(*[F.when(measures[m] > c, F.lit(i)) for i, (m, c) in enumerate(SERIES)])
    measured = stored(measured.withColumns({"base_failed": failed, "breaks": breaks}))
    good = labels.where("quality = 1").select("doc_id").distinct()
    good = measured.where("not base_failed").join(good, "doc_id", "left_semi")
    cutoffs = certified_cutoffs(good, risk, doubt).withColumnRenamed("stratum", "of")
    rejected = F.coalesce(F.col("breaks") < F.col("proven"), F.lit(False))
    judged = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn("kept", ~F.col("base_failed") & ~rejected)
    return with_null_ids(judged, "doc_id").select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "stratum")
