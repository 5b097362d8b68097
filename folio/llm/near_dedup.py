"""Near duplicates by BagMinHash signatures, banding and checked overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from folio.llm.components import connected_components
from folio.llm.frames import ship_package, stored, texts, with_null_ids
from folio.llm.words import in_one_text, mixed, slices, span_hashes, window_hashes, word_bounds

ship_package()

_U = np.uint64
SHINGLE = 5
#: Signature components: 24 bands of 5. Two texts of similarity 0.8 share no band with a chance of 7 in 100,000.
BANDS, ROWS = 24, 5
#: Up to so many texts in a band are compared as listed pairs; larger bands are split into blocks of about so many.
SMALL_BAND, BLOCK, COMMON = 32, 1000, 32


def word_bags(data: np.ndarray, at: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words of each text: text number, hash and count, sorted.

    A text of fewer words has one run, all of its words.
    """
    starts, ends, first = word_bounds(data, at)
    words, n = span_hashes(data, starts, ends), np.diff(first)
    whole = np.flatnonzero(in_one_text(first, size))
    text = np.repeat(np.arange(len(n)), n)[whole]
    runs = window_hashes(words, size)[whole]
    for i in np.flatnonzero((n > 0) & (n < size)):
        text, runs = np.append(text, i), np.append(runs, window_hashes(words[first[i] : first[i + 1]], int(n[i])))
    order = np.lexsort((runs, text))
    text, runs = text[order], runs[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (runs[1:] != runs[:-1])])) if len(text) else np.zeros(0, np.int64)
    return text[new], runs[new], np.diff(np.append(new, len(text)))


def _exponential(x: np.ndarray) -> np.ndarray:
    return -np.log(((x >> _U(11)).astype(np.float64) + 0.5) * 2.0**-53)


def bag_signatures(text: np.ndarray, items: np.ndarray, counts: np.ndarray, n_texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash: components of two bags agree with the chance of their weighted Jaccard similarity.

    Think of each item as a Poisson process over time and weight, whose points
    fall on random components. A bag sees an item's points up to the item's
    count, and a component keeps the earliest time it sees. Weights are split
    into (0, 1], (1, 2], (2, 4], (4, 8] and so on; only the parts that a count
    reaches are played, and points above the count are dropped. Playing stops
    when every component must have its first point, so a long text costs
    little more than a short one. A text without items has NaN throughout.
    """
    out = np.full(n_texts * size, np.inf)
    total = np.bincount(text, counts, n_texts)
    reach, open_texts = np.log(size) + 7, total > 0
    parts = np.ceil(np.log2(counts)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(items)), parts)
    part = np.arange(len(item)) - np.repeat(np.cumsum(parts) - parts, parts)
    below = np.where(part == 0, 0, 1 << np.maximum(part - 1, 0))
    width = np.maximum(below, 1)
    seeds = mixed(items[item] + part.astype(_U) * _U(0xD1B54A32D192ED03))
    while open_texts.any():
        until = np.where(open_texts, reach / np.maximum(total, 1), -1.0)
        now = np.flatnonzero(open_texts[text[item]])
        state, time = seeds[now], np.zeros(len(now))
        limit, rate, base = until[text[item[now]]], width[now] * float(size), text[item[now]] * size
        room, wide = counts[item[now]] - below[now], width[now]
        while len(state):
            state = mixed(state + _U(0x9E3779B97F4A7C15))
            time = time + _exponential(state) / rate
            alive = time <= limit
            state, time, limit, rate, base, room, wide = (x[alive] for x in (state, time, limit, rate, base, room, wide))
            drawn = mixed(state ^ _U(0xA0761D6478BD642F))
            seen = (drawn >> _U(32)).astype(np.int64) % wide < room
            np.minimum.at(out, (base + (drawn & _U(0xFFFFFFFF)).astype(np.int64) % size)[seen], time[seen])
        open_texts &= np.isinf(out.reshape(n_texts, size)).any(axis=1)
        reach *= 2
    out[np.isinf(out)] = np.nan
    return out.reshape(n_texts, size)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end, data, at in slices(batch):
            n = end - begin
            text, items, counts = word_bags(data, at)
            times = bag_signatures(text, items, counts, n).view(_U).reshape(n, BANDS, ROWS)
            bands = np.zeros((n, BANDS), _U)
            for row in range(ROWS):
                bands = mixed(bands * _U(31) + times[:, :, row])
            bands = mixed(bands + np.arange(BANDS, dtype=_U))
            bag = [np.zeros(n, _U), np.zeros(n, _U)]
            for k, sums in enumerate(bag):
                np.add.at(sums, text, mixed(items + counts.astype(_U) * _U(0xE7037ED1A0B428DB + 2 * k)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, n), pa.array(bag[0].view(np.int64)), pa.array(bag[1].view(np.int64)), pa.array(np.bincount(text, counts, n).astype(np.int64)), lists],
                names=["doc_id", "bag_a", "bag_b", "size", "bands"],
            )


def _list_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's runs as a sorted array of numbers, the k-th copy of a run having a number of its own."""
    for batch in batches:
        for begin, end, data, at in slices(batch):
            text, items, counts = word_bags(data, at)
            copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            numbers = (mixed(np.repeat(items, counts) + copy.astype(_U)) >> _U(32)).astype(np.uint32).view(np.int32)
            text = np.repeat(text, counts)
            order = np.lexsort((numbers, text))
            bounds = np.searchsorted(text, np.arange(end - begin + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), pa.ListArray.from_arrays(pa.array(bounds), pa.array(numbers[order]))], names=["doc_id", "bag"])


@F.pandas_udf(DoubleType())
def overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of bags listed by :func:`_list_bags`."""
    out = np.ones(len(a))
    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        both = np.concatenate([x, y])
        both.sort(kind="stable")
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        out[i] = shared / max(1, len(both) - shared)
    return pd.Series(out)


def _verified(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts overlap by at least ``least``.

    Bags whose sizes differ too much for that are not looked at.
    """
    left, right = (bags.select(F.col("doc_id").alias(c), F.col("bag").alias(f"bag_{c}")) for c in "ab")
    return stored(pairs.join(left, "a").join(right, "b").where(overlap("bag_a", "bag_b") >= least).select("a", "b"))


def _linked_in_group(least: float):
    """For bags that share a band: links that join all texts of different classes which overlap enough.

    Runs that few of the bags hold add to the overlap of each two holders;
    those that more than ``COMMON`` hold are counted by matrix products. A walk over the texts keeps one link for
    each that it reaches, so links never outnumber texts.
    """

    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        n, lists = group.num_rows, group.column("bag").combine_chunks()
        doc, kind = (group.column(c).to_numpy() for c in ("doc_id", "class_id"))
        sizes = lists.value_lengths().to_numpy().astype(np.float32)
        owner = np.repeat(np.arange(n), sizes.astype(np.int64))
        order = np.argsort(lists.flatten().to_numpy(), kind="stable")
        owner, values = owner[order], lists.flatten().to_numpy()[order]
        first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
        often = np.diff(np.append(first, len(values)))
        shared = np.zeros((n, n), np.float32)
        for k in range(2, min(COMMON, n) + 1):
            holders = owner[first[often == k][:, None] + np.arange(k)]
            cells = (holders[:, :, None] * n + holders[:, None, :]).reshape(-1)
            np.add.at(shared.reshape(-1), cells, np.float32(1))
        common = np.flatnonzero(often > COMMON)
        for at in range(0, len(common), 1024):
            some = common[at : at + 1024]
            has = np.zeros((n, len(some)), np.float32)
            counts = often[some]
            entries = np.repeat(first[some] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            has[owner[entries], np.repeat(np.arange(len(some)), counts)] = 1
            shared += has @ has.T
        near = (shared >= least * (sizes[:, None] + sizes - shared)) & (kind[:, None] != kind)
        seen, links = np.zeros(n, bool), []
        for start in range(n):
            reached = [] if seen[start] else [start]
            seen[start] = True
            while reached:
                at = reached.pop()
                new = np.flatnonzero(near[at] & ~seen)
                seen[new] = True
                links += [(doc[at], x) for x in doc[new]]
                reached += new.tolist()
        return pa.table({c: pa.array([x[i] for x in links], pa.int64()) for i, c in enumerate("ab")})

    return link


def _blocks(places: DataFrame) -> DataFrame:
    """Groups of places in which each two texts of one band, but of different classes, meet.

    ``places`` has ``band, doc_id, class_id, n`` (texts in the band). Those
    outside the band's largest class are dealt into blocks (``low``), and so
    are all (``high``); each of the first blocks meets each of the others.
    The largest class is never compared with itself beyond a block, so a few
    outsiders among many copies cost no more than one pass over the band.
    """
    classes = places.groupBy("band", "class_id").agg(F.count(F.lit(1)).alias("size"))
    largest = classes.groupBy("band").agg(F.max(F.struct("size", "class_id")).alias("most"))
    dealt = places.join(largest, "band").withColumns(
        {"lows": F.ceil((F.col("n") - F.col("most.size")) / BLOCK).cast("int"), "highs": F.ceil(F.col("n") / BLOCK).cast("int")}
    )
    own = lambda blocks: F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    outside = dealt.where(F.col("class_id") != F.col("most.class_id"))
    met = outside.select("band", "doc_id", "class_id", own("lows").alias("low"), each("highs").alias("high"))
    return met.union(dealt.select("band", "doc_id", "class_id", each("lows").alias("low"), own("highs").alias("high"))).distinct()


def near_duplicates(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of texts linked by an overlap of at least ``least``.

    The overlap is the weighted Jaccard similarity of the texts' runs of five
    words, counted with their repetitions. Texts with equal bags are one from
    the start. Others that share a band of their signatures are compared:
    first each with the one of its band that shares bands with most texts,
    which is the original where the others are copies of it, so that a group
    of copies costs one comparison for each; then all that share a band but
    no class yet. In bands of up to ``SMALL_BAND`` texts these are listed as
    pairs. In larger ones, blocks of the texts outside the largest class are
    compared with blocks of all, in tasks that return links only.

    Returns for each row ``doc_id, class_id`` (the smallest id of its class)
    and ``kept`` (whether the row's id is that id). Texts without words form
    one class; a text of one to four words is a single run. Rows that repeat
    an id belong together, and so do rows without one. An empty table gives
    an empty result.
    """
    rows = texts(docs, id_col, text_col)
    signed = stored(rows.mapInArrow(_sign, "doc_id long, bag_a long, bag_b long, size long, bands array<long>"))
    same = signed.groupBy("bag_a", "bag_b").agg(F.min("doc_id").alias("first"))
    firsts = signed.join(same, ["bag_a", "bag_b"])
    alike = firsts.where("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    banded = firsts.where("doc_id = first").select("doc_id", "size", F.explode("bands").alias("band")).distinct()
    shared = banded.join(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "band")
    members = stored(shared.join(shared.groupBy("doc_id").agg(F.sum("n").alias("company")), "doc_id"))
    wanted = members.select(F.col("doc_id").alias("wanted")).distinct().hint("shuffle_hash")
    bags = stored(rows.join(wanted, F.col("doc_id") == F.col("wanted"), "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_list_bags, "doc_id long, bag array<int>"))
    sizes_fit = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * least

    def side(places: DataFrame, c: str) -> DataFrame:
        return places.select("band", F.col("doc_id").alias(c), F.col("size").alias(f"size_{c}"), F.col("class_id").alias(f"class_{c}"))

    places = members.withColumn("class_id", F.col("doc_id"))
    centre = F.min_by(F.struct("doc_id", "size", "class_id"), F.struct(-F.col("company"), "doc_id")).alias("centre")
    centres = side(places.groupBy("band").agg(centre).select("band", "centre.*"), "a")
    pairs = centres.join(side(places, "b"), "band").where(sizes_fit & (F.col("a") != F.col("b")))
    links = _verified(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), bags, least)

    classes = connected_components(links).withColumnRenamed("node", "doc_id")
    places = members.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    open_bands = places.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    places = stored(places.join(open_bands.select("band"), "band"))
    small = places.where(F.col("n") <= SMALL_BAND)
    pairs = side(small, "a").join(side(small, "b"), "band").where(sizes_fit & (F.col("a") < F.col("b")) & (F.col("class_a") != F.col("class_b")))
    links = links.union(_verified(pairs.select("a", "b").distinct(), bags, least))

    large = places.where(F.col("n") > SMALL_BAND).select("band", "doc_id", "class_id", "n")
    found = _blocks(large).join(bags, "doc_id").groupBy("band", "low", "high").applyInArrow(_linked_in_group(least), "a long, b long")

    classes = connected_components(links.union(found).union(alike)).withColumnRenamed("node", "doc_id")
    found = signed.select("doc_id").join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    return with_null_ids(found.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept")), "doc_id", "class_id")
