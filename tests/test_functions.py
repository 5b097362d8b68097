"""Cleaning and calendar expressions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folio.functions.dates import parse_iso_date, parse_uk_date, uk_tax_year, weekdays_between
from folio.functions.isin import isin_check_holds, isin_valid_format
from folio.functions.numbers import clean_number, lenient_double, literal_double, strict_int, strict_long
from folio.functions.text import clean_code, clean_text, collapse_ws, norm_name, trim_ws


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_number(spark):
    vals = ["1234.5", "1,234.50", "£12.3", "-£12.3", "(12.30)", " 12.3 ", "n/a", "", None, "1e3", ".5", "-0.5", "( 7 )", "12.", "£(3)"]
    got = one_col(spark, vals, clean_number)
    assert got == [1234.5, 1234.5, 12.3, -12.3, -12.3, 12.3, None, None, None, None, 0.5, -0.5, -7.0, 12.0, -3.0]


def test_clean_number_with_line_ends(spark):
    """Cells, made up for this test, that only look like plain decimals."""
    assert one_col(spark, ["1.5\n", "1.5\u0085", "-2\u2028", "( 3 )", "1.5d", "1e3", "+4."], clean_number) == [1.5, 1.5, -2.0, -3.0, None, None, 4.0]


def test_collapse_ws_on_every_kind_of_text(spark):
    texts = ["plain text", "two  spaces", " before", "after ", "a\u00a0b", "tab\tin", "é è", " ", "", None]
    assert one_col(spark, texts, collapse_ws) == ["plain text", "two spaces", "before", "after", "a b", "tab in", "é è", "", "", None]


def test_lenient_double_matches_csv_typing(spark):
    vals = ["12.5", " 12.5 ", "1e3", "-1E-2", "NaN", "Inf", "-Inf", "Infinity", "abc", "1,234.50", "£12", "(5.00)", "", None]
    got = one_col(spark, vals, lenient_double)
    assert got[:4] == [12.5, 12.5, 1000.0, -0.01]
    assert got[4] != got[4]  # NaN
    assert got[5:8] == [float("inf"), float("-inf"), float("inf")]
    assert got[8:] == [None] * 6


def test_literal_double_rejects_special_values(spark):
    vals = [" 1e3 ", "-2.5", "NaN", "Inf", "1,2", "", None]
    assert one_col(spark, vals, literal_double) == [1000.0, -2.5, None, None, None, None, None]


def test_strict_integers(spark):
    vals = ["007", "7.0", "x", "2147483648", " 12", "-5", "+3", "", None]
    assert one_col(spark, vals, strict_int) == [7, None, None, None, None, -5, 3, None, None]
    assert one_col(spark, ["9223372036854775807", "12 ", " 12"], lambda c: strict_long(c, trim=True)) == [9223372036854775807, 12, 12]


def test_dates(spark):
    assert one_col(spark, ["05/03/2018", "5/3/2018", "31/02/2018", "2018-03-05", "5/3/18", None], parse_uk_date) == [
        dt.date(2018, 3, 5), dt.date(2018, 3, 5), None, None, None, None,
    ]
    assert one_col(spark, ["2018-03-05", "2018-3-5", "QZ0000000009", "", "2018-02-30"], parse_iso_date) == [
        dt.date(2018, 3, 5), None, None, None, None,
    ]


def test_text_cleaning(spark):
    nbsp = "\u00a0"
    assert one_col(spark, [f"  Quillon  Global{nbsp}", "\tA\nB ", ""], norm_name) == ["quillon global", "a b", ""]
    assert one_col(spark, [" a  b ", "   ", None], clean_text) == ["a b", None, None]
    assert one_col(spark, [" qz0000000009 ", "", None], clean_code) == ["QZ0000000009", None, None]
    assert one_col(spark, [f"x{nbsp} "], trim_ws) == ["x"]


def _luhn_isin(s: str) -> bool:
    digits = "".join(str(int(c, 36)) for c in s)
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = int(ch)
        if i % 2 == 1:
            d *= 2
            if d > 9:
                d -= 9
        total += d
    return total % 10 == 0


def test_isin_check_digit_against_brute_force(spark):
    # Made-up identifiers plus two public-format examples.
    vals = ["US0378331005", "GB0002634946", "US0378331006", "QZ0000000009", "QZ0000000010", "qz0000000009", "QZ00000000", "12345678901X"]
    fmt = one_col(spark, vals, isin_valid_format)
    chk = one_col(spark, vals, isin_check_holds)
    import re

    for v, f, c in zip(vals, fmt, chk):
        expect_fmt = bool(re.fullmatch(r"[A-Z]{2}[A-Z0-9]{9}[0-9]", v))
        assert f == expect_fmt, v
        assert c == (expect_fmt and _luhn_isin(v)), v


@pytest.mark.parametrize("start", [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(7)])
def test_weekdays_between_brute_force(spark, start):
    rows = [(start, start + dt.timedelta(days=k)) for k in range(1, 20)]
    df = spark.createDataFrame(rows, "p date, t date")
    got = [r[0] for r in df.select(weekdays_between(F.col("p"), F.col("t"))).collect()]
    want = [sum(1 for d in range(1, (t - p).days) if (p + dt.timedelta(days=d)).weekday() < 5) for p, t in rows]
    assert got == want


def test_uk_tax_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 4, 5),), (dt.date(2024, 4, 6),), (dt.date(2025, 1, 1),)], "d date")
    assert [r[0] for r in df.select(uk_tax_year(F.col("d"))).collect()] == [2023, 2024, 2024]


def test_isin_check_spells_out_each_value_once():
    # Inside the steps of the sum, a value would be split into characters again for every digit.
    assert str(isin_check_holds(F.col("isin"))).count("split(isin") == 1
