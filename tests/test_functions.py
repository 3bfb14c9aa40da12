"""Cell-level rules: missing markers, repairs, money, dates, fingerprints, rounding."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_audit.functions import clean_text, fingerprint, pct_half_up, repair_text_expr
from retail_audit.functions.dates import parse_strict_dmy, with_event_ts
from retail_audit.functions.money import with_amounts


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"row_id bigint, {name} string")


def test_clean_text_markers_and_unicode_space(spark):
    values = ["nan", " nan ", "", "   ", " SP001\t", "N/A", "a b", None, "NULL", "null ", "x"]
    got = [r[0] for r in one_column(spark, values).orderBy("row_id").select(clean_text(F.col("v"))).collect()]
    assert got == [None, "nan", None, None, "SP001", None, "a b", None, None, "null", "x"]


def test_repairs_are_literal_and_ordered(spark):
    values = ["Sa?a", "SA?DA", "Entrada manual", "NÃ£o\tinventariado", "NÃ£o", "Sala", None, "Entrada  x"]
    got = [r[0] for r in one_column(spark, values).orderBy("row_id").select(repair_text_expr(F.col("v"))).collect()]
    assert got == ["Saída", "SAIDA", "Entradamanual", "Nãoinventariado", "Não", "Sala", None, "Entrada x"]


@pytest.mark.parametrize(
    "text, value, ok",
    [
        ("R$ 10,50", "10.50", True),
        ("-3,2", "-3.20", True),
        ("12.5", "12.50", True),
        ("1.234,56", "1234.56", True),
        ("R$1234,56", "1234.56", True),
        (" R$ -1.000.000,005 ", "-1000000.01", True),
        ("10,555", "10.56", True),
        ("abc", "0.00", False),
        ("NaN", "0.00", False),
        ("12,3,4", "0.00", False),
        ("-", "0.00", False),
        ("R$ ", "0.00", False),
        ("1.23.4,5", "0.00", False),
        (None, "0.00", False),
    ],
)
def test_amounts(spark, text, value, ok):
    df = spark.createDataFrame([(1, text)], "row_id bigint, v string")
    row = with_amounts(df, {"v": "a"}, ["row_id"]).first()
    assert row.a == Decimal(value) and row.a_ok is ok


@pytest.mark.parametrize(
    "text, expected",
    [
        ("15/01/2025", dt.datetime(2025, 1, 15)),
        ("5/1/2025", dt.datetime(2025, 1, 5)),
        ("05/01/25", dt.datetime(2025, 1, 5)),
        ("20/01", dt.datetime(2025, 1, 20)),
        ("2025-01-15", dt.datetime(2025, 1, 15)),
        ("2025-01-15 10:20:30", dt.datetime(2025, 1, 15, 10, 20, 30)),
        ("2025-01-15T23:59:59", dt.datetime(2025, 1, 15, 23, 59, 59)),
        ("  23/07/2024 ", dt.datetime(2024, 7, 23)),
        ("1/1/2052", dt.datetime(2052, 1, 1)),
        ("29/02/2024", dt.datetime(2024, 2, 29)),
        ("29/02/2025", None),
        ("31/02/2025", None),
        ("2025", None),
        ("ontem", None),
        ("00/00/0000", None),
        ("2025-01-15 24:00:00", None),
        ("2025-01-15 10:20", None),
        ("2025-1-5", None),
        ("", None),
        (None, None),
    ],
)
def test_dates(spark, text, expected):
    df = spark.createDataFrame([(1, text)], "row_id bigint, v string")
    assert with_event_ts(df, "v", ["row_id"], "ts", 2025).first().ts == expected


def test_strict_dates(spark):
    values = ["15/01/2025", "5/1/2025", "05/01/25", "2025-01-15", "31/02/2025", " 1/2/2025 "]
    got = [r[0] for r in one_column(spark, values).orderBy("row_id").select(parse_strict_dmy(F.col("v"))).collect()]
    assert got == [dt.date(2025, 1, 15), dt.date(2025, 1, 5), None, None, None, dt.date(2025, 2, 1)]


def test_fingerprint_matches_hashlib(spark):
    df = spark.createDataFrame([("a", None, " b ", "Sa?a"), ("nan", "", "x|y", "NÃ£o\t")], "c1 string, c2 string, c3 string, c4 string")
    got = [r[0] for r in df.select(fingerprint([F.col(c) for c in df.columns])).collect()]
    want = [
        hashlib.sha256("a|nan|b|Saída".encode()).hexdigest(),
        hashlib.sha256("nan|nan|x|y|Não".encode()).hexdigest(),
    ]
    assert got == want


@pytest.mark.parametrize("num, den, pct", [(7, 11, "63.64"), (1, 8, "12.50"), (1, 3, "33.33"), (2, 3, "66.67"), (1, 200, "0.50"), (1, 400, "0.25"), (1, 800, "0.13"), (0, 0, "0.00"), (5, 5, "100.00")])
def test_percent_half_up(spark, num, den, pct):
    df = spark.createDataFrame([(num, den)], "a bigint, b bigint")
    assert df.select(pct_half_up(F.col("a"), F.col("b"))).first()[0] == Decimal(pct)


def test_staged_cleaner_equals_expression(spark):
    from retail_audit.functions.text import with_clean_text

    # Made-up cells with escapes, quotes and Unicode spaces.
    values = ["  x ", "a\\b ", "it's", "\t", "NA", " NA", "x　y", None, "\\", "Sa?a "]
    df = one_column(spark, values)
    staged = [r.v for r in with_clean_text(df, ["v"], ["row_id"], repair=True).orderBy("row_id").collect()]
    direct = [r[0] for r in df.orderBy("row_id").select(clean_text(repair_text_expr(F.col("v")))).collect()]
    assert staged == direct == ["x", "a\\b", "it's", None, None, "NA", "x　y", None, "\\", "Saída"]
