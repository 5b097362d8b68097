"""URL rules looked up in a memory-mapped array of sorted digests."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.frames import send_file, ship_package

ship_package()


def split_rule(rule: str) -> tuple[str, str]:
    """Host in lower case (A-Z only) and path of a rule such as ``example.org/en/``."""
    host, slash, path = rule.partition("/")
    return host.translate({c: c + 32 for c in range(65, 91)}), slash + path


def digest_file(rules: Iterable[tuple[str, str]]) -> bytes:
    """(verdict, rule) pairs as one file: sorted 64-bit digests, text bounds, texts.

    Besides each rule the file holds each rule's host (after ``//``) with the
    lengths of the paths that follow it, so a lookup tries only those. Of two
    verdicts on one rule the last given holds.
    """
    entries: dict[str, str] = {}
    lengths: dict[str, set[int]] = {}
    for verdict, rule in rules:
        host, tail = split_rule(rule)
        entries[host + tail] = verdict
        lengths.setdefault(host, set()).add(len(tail))
    entries |= {f"//{host}": " ".join(map(str, sorted(n, reverse=True))) for host, n in lengths.items()}
    rows = sorted((xxhash.xxh64_intdigest(key), f"{key}\n{value}".encode()) for key, value in entries.items())
    bounds = np.cumsum([0, *(len(text) for _, text in rows)], dtype=np.uint64)
    digests = np.array([len(rows), *(digest for digest, _ in rows)], np.uint64)
    return b"".join([digests.tobytes(), bounds.tobytes(), *(text for _, text in rows)])


class Digests:
    """A memory-mapped file made by :func:`digest_file`; only the pages that lookups touch are read."""

    def __init__(self, path: str) -> None:
        self.raw = np.memmap(path, np.uint8, "r")
        n = int(self.raw[:8].view(np.uint64)[0])
        self.keys = self.raw[8 : 8 + 8 * n].view(np.uint64)
        self.bounds = self.raw[8 + 8 * n : 16 + 16 * n].view(np.uint64)
        self.texts = self.raw[16 + 16 * n :]

    def values(self, names: list[str]) -> list[str | None]:
        """The value of each name, or None; a digest that fits counts only if the stored text does too."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))
        left, right = (np.searchsorted(self.keys, digests, side) for side in ("left", "right"))
        out: list[str | None] = [None] * len(names)
        for i in np.flatnonzero(left < right):
            for at in range(left[i], right[i]):
                key, _, value = bytes(self.texts[int(self.bounds[at]) : int(self.bounds[at + 1])]).decode().rpartition("\n")
                if key == names[i]:
                    out[i] = value
        return out


def best_rules(digests: Digests, hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
    """The longest rule that fits each host and path, and its verdict; nulls where none does."""
    row, names = [], []
    for i, host in enumerate(hosts):
        while host:
            row.append(i)
            names.append(f"//{host}")
            host = host.partition(".")[2]
    tries: list[tuple[int, str]] = []
    for i, name, value in zip(row, names, digests.values(names), strict=True):
        path = paths.iat[i]
        tries += [(i, name[2:] + path[: int(n)]) for n in (value or "").split() if int(n) <= len(path)]
    best: dict[int, tuple[int, str, str]] = {}
    for (i, rule), verdict in zip(tries, digests.values([rule for _, rule in tries]), strict=True):
        if verdict is not None and len(rule) > best.get(i, (0,))[0]:
            best[i] = (len(rule), rule, verdict)
    found = [best.get(i, (0, None, None)) for i in range(len(hosts))]
    return pd.DataFrame({"rule": [x[1] for x in found], "verdict": [x[2] for x in found]}, dtype=object)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` are (verdict, rule) pairs such as ``("block", "example.org/es/")``.
    A rule fits its host and all subdomains where the URL's path starts with
    the rule's path. The rules' file is sent to each executor once and read
    there as a memory map.

    Returns ``<id_col>, host, path, rule, verdict`` for each row. The host is
    what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; the path follows up to ``?``, ``#`` or the end. A null
    URL or one without ``://`` has neither and gets ``otherwise``, as does
    every URL that no rule fits. An empty table gives an empty result.
    """
    name = send_file(pages.sparkSession, "url-rules", digest_file(rules))

    @F.pandas_udf("rule string, verdict string")
    def look_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        digests = Digests(SparkFiles.get(name))
        for hosts, paths in batches:
            yield best_rules(digests, hosts, paths)

    after = F.expr(f"case when instr(`{url_col}`, '://') > 0 then substr(`{url_col}`, instr(`{url_col}`, '://') + 3) else '' end")
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = pages.select(F.col(id_col), F.translate(host, upper, upper.lower()).alias("host"), path.alias("path"))
    judged = parts.withColumn("found", look_up("host", "path"))
    return judged.select(id_col, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
