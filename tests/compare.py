"""Row-set comparison of a Spark result with a DuckDB result (used by the tests)."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = (
    "asset_quotations", "dim_asset", "dim_company", "dim_wrapper", "dim_customer", "share_plan_statement",
    "fund_platform_statement", "isa_cash_statement", "isa_transactions_statement", "pension_cash_statement",
    "pension_transactions_statement", "landing_manifest",
)


def duckdb_frame(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp) or type(v).__name__ == "datetime":
        if v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
            return str(v)[:10]
        return str(v.replace(tzinfo=None) if hasattr(v, "replace") else v)[:26]
    if type(v).__name__ == "date":
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row, float_cols):
    out = []
    for i, v in enumerate(row):
        if i in float_cols and isinstance(v, float):
            out.append((False, f"{v:.9g}"))
            continue
        out.append((v is None, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return str(a)[:10] == str(b)[:10]
    return a == b or str(a) == str(b)


def compare(spark_rows: list, columns: list[str], duck: pd.DataFrame, abs_: float = 1e-6) -> list[str]:
    """Return a list of differences (empty when the row multisets agree)."""
    problems = []
    dcols = list(duck.columns)
    if [c.lower() for c in dcols] != [c.lower() for c in columns]:
        return [f"columns differ: spark={columns} duckdb={dcols}"]
    s = [tuple(_norm(v) for v in r) for r in spark_rows]
    d = [tuple(_norm(v) for v in r) for r in duck.itertuples(index=False, name=None)]
    d = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in d]
    if len(s) != len(d):
        problems.append(f"row count spark={len(s)} duckdb={len(d)}")
    sample = s[:50] + d[:50]
    float_cols = {i for i in range(len(columns)) if any(isinstance(r[i], float) for r in sample)}
    s_sorted = sorted(s, key=lambda r: _key(r, float_cols))
    d_sorted = sorted(d, key=lambda r: _key(r, float_cols))
    bad = 0
    for a, b in zip(s_sorted, d_sorted):
        if not all(_close(x, y, abs_=abs_) for x, y in zip(a, b)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs:\n  spark ={a}\n  duckdb={b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
