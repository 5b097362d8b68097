"""Secret scanning over a content-addressed ledger of text versions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One kind of secret: a Java pattern, and how long its ``group`` must be to count.

    Raise ``version`` when a rule changes, so that known texts are scanned again.
    """

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0
    version: int = 1


#: Assigned passwords and tokens, cloud access keys, long hexadecimal strings, PEM private keys, signed web tokens, code-host tokens.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
_SPANS = "array<struct<start:int,end:int>>"


def _spans(text: Column, rule: Rule) -> Column:
    """Leftmost matches of a rule that do not overlap, as places in code points.

    Splitting at the pattern gives the texts between matches; their lengths
    and those of the matches, summed up, give each match's place.
    """
    sizes = [F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)), F.char_length) for g in (0, rule.group)]
    parts = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"), sizes[0].alias("size"), sizes[1].alias("counted"))
    parts = parts.cast("array<struct<gap:int,size:int,counted:int>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["counted"] >= rule.shortest, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), found).otherwise(none)


def _blobs(versions: DataFrame, path_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return versions.select(F.col(path_col).alias("path"), F.unhex(F.sha2(text, 256)).alias("blob_id"), text.alias("text"))


def scan_versions(
    versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, path_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Ledger entries for every text and rule version that ``ledger`` lacks.

    ``versions`` has a row for each path and historical version. Equal texts
    are one blob, named by its SHA-256 and scanned once however many paths
    hold it. Returns ``blob_id, kind, version, spans``, one row for each blob
    and rule, also where nothing was found: appended to the ledger, it keeps
    the pair from being scanned again. A null text is empty, a null path is a
    path like others, and an empty table gives no entries.
    """
    rows = _blobs(versions, path_col, text_col)
    due = rows.groupBy("blob_id").agg(F.min(F.struct("path")).alias("first"))
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    if ledger is None:
        due = due.withColumn("wanted", F.transform(wanted, lambda r: r["kind"]))
    else:
        due = (
            due.select("*", F.inline(wanted))
            .join(ledger.select("blob_id", "kind", "version").distinct(), ["blob_id", "kind", "version"], "left_anti")
            .groupBy("blob_id", "first")
            .agg(F.collect_set("kind").alias("wanted"))
        )
    due = due.select(F.col("blob_id").alias("due_id"), F.col("first.path").alias("due_path"), "wanted").hint("shuffle_hash")
    todo = rows.join(due, (F.col("blob_id") == F.col("due_id")) & F.col("path").eqNullSafe(F.col("due_path")))
    found = F.array(
        *[
            F.struct(
                F.lit(r.kind).alias("kind"),
                F.lit(r.version).alias("version"),
                F.when(F.array_contains("wanted", r.kind), _spans(F.col("text"), r)).alias("spans"),
            )
            for r in rules
        ]
    )
    return todo.select("blob_id", F.inline(found)).where("spans is not null")


def locate_findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES, path_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join a ledger's findings back to every path that holds the text.

    Returns ``path, blob_id, findings`` for each row of ``versions``: an array
    of ``start, rank, end, kind`` in order of place and then of the rules,
    empty where the text has none. Entries of other rule versions are left out.
    """
    current = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for i, r in enumerate(rules)])
    rule = F.try_element_at(F.filter(current, lambda r: (r["kind"] == F.col("kind")) & (r["version"] == F.col("version"))), F.lit(1))
    found = (
        ledger.where(F.size("spans") > 0)
        .select("blob_id", "kind", rule.alias("rule"), "spans")
        .where("rule is not null")
        .select("blob_id", F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("rule.rank").alias("rank"), s["end"].alias("end"), F.col("kind").alias("kind"))).alias("spans"))
        .groupBy("blob_id")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("findings"))
    )
    paths = _blobs(versions, path_col, text_col).select("path", "blob_id")
    return paths.join(found, "blob_id", "left").select("path", "blob_id", F.coalesce("findings", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")).alias("findings"))
