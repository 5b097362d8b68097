"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.frames import ship_package
from folio.llm.words import slices

ship_package()

#: Bytes in a window, widths of the filters and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 12
UNKNOWN = "und"


@dataclass(frozen=True)
class ByteNetwork:
    """Filters over one-hot bytes, the largest response of each in a window, and a softmax layer.

    ``filters[k, b]`` is what byte ``b`` at place ``k`` under the filters adds
    to each of them; narrower filters are zero at the later places.
    """

    languages: list[str]
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Each filter's response at each place of (n, WINDOW + widest - 1) bytes."""
        out = np.take(self.filters[0], windows[:, :WINDOW], axis=0)
        for k in range(1, len(self.filters)):
            out += np.take(self.filters[k], windows[:, k : k + WINDOW], axis=0)
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Chance of each language for each window."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for at in range(0, len(windows), 64):
            top = np.maximum(self.responses(windows[at : at + 64]).max(axis=1) + self.bias, 0)
            out[at : at + 64] = _softmax(top @ self.weights + self.offset)
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, zero-filled after each text's end, and how many each text has."""
    sizes = np.diff(at)
    counts = np.maximum(1, -(-sizes // WINDOW))
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    place = (np.repeat(at[:-1], counts) + nth * WINDOW)[:, None] + np.arange(WINDOW + max(WIDTHS) - 1)
    ends = np.repeat(at[1:], counts)[:, None]
    return np.where(place < ends, np.append(data, np.uint8(0))[np.minimum(place, len(data))], np.uint8(0)), counts


def train(texts: list[str], languages: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Fit a network to the first window of each text by Adam on the cross-entropy."""
    names = sorted(set(languages))
    raw = [t.encode()[:WINDOW] for t in texts]
    windows, _ = cut_windows(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    wanted = np.searchsorted(names, languages)
    random = np.random.default_rng(seed)
    n = len(WIDTHS) * FILTERS
    reach = np.repeat(WIDTHS, FILTERS)
    mask = (np.arange(max(WIDTHS))[:, None] < reach)[:, None, :]
    state = [random.normal(0, 0.1, (max(WIDTHS), 256, n)) * mask, np.zeros(n), random.normal(0, 0.1, (n, len(names))), np.zeros(len(names))]
    state = [x.astype(np.float32) for x in state]
    means, squares, step = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state], 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for begin in range(0, len(order), batch):
            rows = order[begin : begin + batch]
            network = ByteNetwork(names, *state)
            found = network.responses(windows[rows])
            best = found.argmax(axis=1)
            top = np.maximum(np.take_along_axis(found, best[:, None], axis=1)[:, 0] + state[1], 0)
            error = _softmax(top @ state[2] + state[3])
            error[np.arange(len(rows)), wanted[rows]] -= 1
            error /= len(rows)
            back = (error @ state[2].T) * (top > 0)
            slopes = [np.zeros_like(state[0]), back.sum(axis=0), top.T @ error, error.sum(axis=0)]
            for k in range(max(WIDTHS)):
                np.add.at(slopes[0][k], (windows[rows[:, None], best + k], np.arange(n)), back * mask[k])
            step += 1
            for x, slope, mean, square in zip(state, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(names, *state)


def training_sample(docs: DataFrame, usable: Column, per_language: int = 1500) -> tuple[list[str], list[str]]:
    """Pieces of labelled texts, about ``per_language`` for each language, and their languages.

    Documents are chosen by a hash of their id, and so is the place of the
    256 characters taken from each. At most twice the wanted number of pieces
    reaches the driver.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return [], []
    chance = lambda seed: F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) * F.lit(2.0**-53)
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(per_language / n)) for lang, n in sizes.items()])
    room = F.greatest(F.char_length("text") - WINDOW, F.lit(0)) + 1
    piece = F.substr("text", (1 + F.floor(chance(2) * room)).cast("int"), F.lit(WINDOW))
    rows = labelled.where(chance(1) < share).select("doc_id", piece.alias("text"), "lang").limit(2 * per_language * len(sizes)).collect()
    rows.sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"], r["text"]))
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def language_column(docs: DataFrame, usable: Column | None = None, per_language: int = 1500) -> Column:
    """A column for ``docs`` with the ``lang_pred`` and ``score`` of its ``text``.

    Trains on a bounded sample (:func:`training_sample`) of the documents for
    which ``usable`` holds and ``lang`` is known, then averages the network's
    judgement over all windows of each text. Only the text enters a
    prediction. A null text, or one without a letter, is ``und`` with score
    0, and so is every text where no labelled document is usable.
    """
    sample, languages = training_sample(docs, F.lit(True) if usable is None else usable, per_language)
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not sample:
        return unknown
    network = train(sample, languages)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, _, data, at in slices(pa.RecordBatch.from_arrays([texts], ["text"]), most_bytes=1 << 20):
            windows, counts = cut_windows(data, at)
            mean = np.add.reduceat(network.probabilities(windows), np.cumsum(counts) - counts, axis=0) / counts[:, None]
            best.append(mean.argmax(axis=1))
            score.append(mean.max(axis=1).astype(float))
        names = pa.array(network.languages).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(score))], ["lang_pred", "score"])

    return F.when(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)), predict(F.coalesce("text", F.lit("")))).otherwise(unknown)


def identify_languages(docs: DataFrame, usable: Column | None = None, per_language: int = 1500) -> DataFrame:
    """The language of every whole text: ``doc_id, lang_pred, score`` for each row.

    ``docs`` has ``doc_id, text, lang``; see :func:`language_column`. An empty
    table gives an empty result.
    """
    return docs.select("doc_id", language_column(docs, usable, per_language).alias("found")).select("doc_id", "found.*")
