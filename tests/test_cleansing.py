"""Column cleaners against hand-written edge cases and brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeledger.functions import (
    calendar_columns,
    clean_currency,
    clean_dates,
    coerce_numeric,
    concat_name,
    page_path,
    python_float_text,
    round_money,
    round_to_int,
    row_hash,
    validate_email,
)
from lakeledger.plans.staging import SPECS, stage_frame
from lakeledger.schemas import RAW_SCHEMAS

DATE_CASES = [
    ("2024-3-5", dt.datetime(2024, 3, 5)),
    ("03/04/2024", dt.datetime(2024, 4, 3)),
    ("12/25/2024", dt.datetime(2024, 12, 25)),
    ("2024-03-05 7:08:09", dt.datetime(2024, 3, 5, 7, 8, 9)),
    ("05-03-2024", dt.datetime(2024, 3, 5)),
    ("2024/03/05", dt.datetime(2024, 3, 5)),
    ("2024-03-05T10:11:12", dt.datetime(2024, 3, 5, 10, 11, 12)),
    ("2024-03-05T10:11:12+03:00", dt.datetime(2024, 3, 5, 10, 11, 12)),
    ("2024-03-05T10:11:12Z", dt.datetime(2024, 3, 5, 10, 11, 12)),
    ("03/04/2024 10:00:00", dt.datetime(2024, 3, 4, 10)),
    ("25/03/2024 10:00:00", dt.datetime(2024, 3, 25, 10)),
    ("12-25-2024", dt.datetime(2024, 12, 25)),
    ("05.03.2024", dt.datetime(2024, 5, 3)),
    ("25.03.2024", dt.datetime(2024, 3, 25)),
    ("20240305", dt.datetime(2024, 3, 5)),
    ("March 5, 2024", dt.datetime(2024, 3, 5)),
    ("Mar 5, 2024", dt.datetime(2024, 3, 5)),
    ("5 Mar 2024", dt.datetime(2024, 3, 5)),
    ("  2024-03-05 10:11:12\t", dt.datetime(2024, 3, 5, 10, 11, 12)),
    ("31/02/2024", None),
    ("junk", None),
    ("TBD", None),
    ("N/A", None),
    ("", None),
    (None, None),
]


def test_clean_dates(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATE_CASES], "s string")
    got = [r[0] for r in df.select(clean_dates("s")).collect()]
    assert got == [want for _, want in DATE_CASES]


CURRENCY_CASES = [
    ("$1,234.50", "1234.5"), ("€ 99", "99"), ("£-5", "-5"), ("12,50", "1250"),
    ("1.234,56", "1.23456"), ("1e3", "1000"), ("1.23e3", "1230"), ("(12.00)", "0"),
    ("₽100", "0"), ("₽100.00", "0"), ("12d", "0"), ("nan", "0"), ("1_000", "0"),
    ("N/A", "0"), ("", "0"), ("  42.10 ", "42.1"), ("\t12", "0"), (None, "0"),
]


def test_clean_currency(spark):
    df = spark.createDataFrame([(s,) for s, _ in CURRENCY_CASES], "s string")
    got = [r[0] for r in df.select(clean_currency("s")).collect()]
    assert got == [Decimal(w) for _, w in CURRENCY_CASES]


NUMERIC_CASES = [("12.7", "12.7"), ("-5", "-5"), ("99999", "99999"), (" 30 ", "30"),
                 ("abc", "0"), ("", "0"), (None, "0"), ("1e3", "0"), ("+4", "4")]


def test_coerce_numeric(spark):
    df = spark.createDataFrame([(s,) for s, _ in NUMERIC_CASES], "s string")
    got = [r[0] for r in df.select(coerce_numeric("s")).collect()]
    assert got == [Decimal(w) for _, w in NUMERIC_CASES]


EMAILS = ["a+b@example.com", "\ta@example.com\n", "a..b@example.com", "a@example.c",
          "я@example.com", None, "", "no-at.example.com", "a@@example.com", "a@example",
          "UPPER@EXAMPLE.COM", " x@example.org ", "a@b.co", "a b@example.com"]


def test_validate_email_matches_python(spark):
    pattern = re.compile(r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$")

    def expected(e):
        return bool(e is not None and pattern.fullmatch(e.strip()))

    df = spark.createDataFrame([(e,) for e in EMAILS], "e string")
    got = [r[0] for r in df.select(validate_email("e")).collect()]
    assert got == [expected(e) for e in EMAILS]


def test_rounding_and_overflow(spark):
    df = spark.createDataFrame([(Decimal("2.675"), 2.5), (Decimal("-0.005"), 3.5),
                                (None, None)], "m decimal(38,10), q double")
    rows = df.select(round_money("m").alias("m"), round_to_int("q").alias("q")).collect()
    assert [(r.m, r.q) for r in rows] == [(Decimal("2.68"), 2), (Decimal("-0.01"), 4),
                                          (None, None)]
    nan = spark.createDataFrame([(float("nan"),)], "q double")
    assert nan.select(round_to_int("q"), round_money("q")).first() == (None, None)
    too_big = spark.createDataFrame([(Decimal("123456789.00"),)], "m decimal(38,10)")
    with pytest.raises(Exception):
        too_big.select(round_money("m")).collect()


def test_row_hash_equals_python_md5(spark):
    rows = [("ORD1", None, "P1", 3.0, "$1.00"), ("ab", "c", None, 2.5, None),
            ("a", "bc", None, 2.5, None), (None, None, None, None, None),
            ("Ü", "x", "y", 500.0, "1"), ("e", "", "", 12345678.5, ""), ("e", "", "", 0.0005, ""),
            ("e", "", "", -0.00012345, "")]

    def py_text(v):
        return "None" if v is None else (repr(v) if isinstance(v, float) else str(v))

    df = spark.createDataFrame(rows, "a string, b string, c string, q double, d string")
    got = [r[0] for r in df.select(row_hash("a", "b", "c", python_float_text("q"), "d")).collect()]
    want = [hashlib.md5("".join(py_text(v) for v in row).encode()).hexdigest() for row in rows]
    assert got == want
    assert got[1] == got[2]


def test_concat_name_keeps_space_and_page_path(spark):
    df = spark.createDataFrame([("Ann", None, "/search?q=x"), (None, "Lee", "/"),
                                (None, None, None)], "f string, l string, p string")
    rows = df.select(concat_name("f", "l"), page_path("p")).collect()
    assert [tuple(r) for r in rows] == [("Ann ", "/search"), (" Lee", "/"), (" ", None)]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 5, 4),)], "d date")
    rows = df.select(*[c.alias(n) for n, c in calendar_columns("d").items()]).collect()
    first, second = rows[0].asDict(), rows[1].asDict()
    assert first == {"year": 2024, "quarter": 4, "month": 12, "month_name": "December ",
                     "week": 1, "day_of_week": 1, "day_name": "Monday   ",
                     "is_weekend": False, "is_holiday": False}
    assert second["month_name"] == "May      " and second["is_weekend"] is True
    assert second["day_of_week"] == 6


PRIMARY = ["%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%Y-%m-%d %H:%M:%S", "%d-%m-%Y", "%Y/%m/%d"]
FALLBACK = ["%Y-%m-%dT%H:%M:%S", "%m/%d/%Y %H:%M:%S", "%d/%m/%Y %H:%M:%S", "%m-%d-%Y",
            "%m.%d.%Y", "%d.%m.%Y", "%Y%m%d", "%B %d, %Y", "%b %d, %Y", "%d %b %Y"]


def _python_parse(text):
    if text is None:
        return None
    s = text.strip()
    if re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}(Z|[+-]\d{2}:?\d{2})", s):
        s = re.sub(r"(Z|[+-]\d{2}:?\d{2})$", "", s)
    for fmt in PRIMARY + FALLBACK:
        if fmt == "%Y%m%d" and not re.fullmatch(r"\d{8}", s):
            continue
        if "%Y" in fmt and fmt != "%Y%m%d" and not re.search(r"(^|\D)\d{4}($|\D)", s):
            continue
        try:
            return dt.datetime.strptime(s, fmt)
        except ValueError:
            continue
    return None


def test_clean_dates_matches_python_on_all_delivered_texts(spark, data_root):
    import os
    folder = os.path.join(data_root, "sf0.01")
    texts = set()
    for table, column in [("raw_orders", "order_date"), ("raw_payments", "payment_date"),
                          ("raw_events", "event_date")]:
        texts |= {r[0] for r in spark.read.parquet(f"{folder}/{table}.parquet")
                  .select(column).distinct().collect()}
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r.s: r.p for r in df.select("s", clean_dates("s").alias("p")).collect()}
    assert got == {t: _python_parse(t) for t in texts}


def test_date_parsing_stays_small_enough_to_be_compiled(spark, capsys):
    """The JVM only interprets methods above 8,000 bytes, which is many times slower."""
    texts = spark.range(10).select(F.col("id").cast("string").alias("d"))
    texts.select(clean_dates("d").alias("parsed")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_staging_cleans_each_text_once_however_often_rounding_refers_to_it(spark, capsys):
    for dataset, text, times in (("events", "regexp_replace(duration_seconds", 2),
                                 ("orders", "translate(total_amount", 2)):
        stage_frame(spark.createDataFrame([], RAW_SCHEMAS[dataset]), SPECS[dataset]).explain("extended")
        plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical")[0]
        assert 1 <= plan.count(text) <= times      # once to test the text, once to read the number
