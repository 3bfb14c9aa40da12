"""Money text as typed in Brazilian exports, read as DECIMAL(18,2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_audit.functions.text import WHITESPACE_CLASS

# Accepted shapes once 'R$' and white space are removed.
THOUSANDS_COMMA = r"^-?\d{1,3}(\.\d{3})+,\d+$"  # 1.234,56
PLAIN_COMMA = r"^-?\d+,\d+$"  # 1234,56
PLAIN_DOT = r"^-?\d+(\.\d+)?$"  # 1234.56 or 1234

AMOUNT_TYPE = "decimal(18,2)"


def compact_amount(c: Column) -> Column:
    """The cell without any 'R$' and without white space."""
    return F.regexp_replace(F.replace(c, F.lit("R$"), F.lit("")), WHITESPACE_CLASS, "")


def amount_value(s: Column) -> Column:
    """DECIMAL(18,2) of compacted money text, rounded half up; NULL if it is not money."""
    text = (
        F.when(s.rlike(THOUSANDS_COMMA), F.replace(F.replace(s, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
        .when(s.rlike(PLAIN_COMMA), F.replace(s, F.lit(","), F.lit(".")))
        .when(s.rlike(PLAIN_DOT), s)
    )
    return text.try_cast(AMOUNT_TYPE)


def parse_amount(c: Column) -> tuple[Column, Column]:
    """(amount, ok): the value, 0.00 and false when invalid.  See `with_amounts` for tables."""
    typed = amount_value(compact_amount(c))
    return F.coalesce(typed, F.lit(0).cast(AMOUNT_TYPE)), typed.isNotNull()


def with_amounts(df: DataFrame, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """Project `keep` plus, per source -> name, `name` DECIMAL(18,2) and `name_ok`.

    Each step is its own projection so that the compacted text and the typed
    value are computed once per cell.
    """
    staged = df.select(*keep, *[compact_amount(F.col(src)).alias(f"_{n}_s") for src, n in columns.items()])
    typed = staged.select(*keep, *[amount_value(F.col(f"_{n}_s")).alias(f"_{n}_v") for n in columns.values()])
    out = list(keep)
    for n in columns.values():
        v = F.col(f"_{n}_v")
        out += [F.coalesce(v, F.lit(0).cast(AMOUNT_TYPE)).alias(n), v.isNotNull().alias(f"{n}_ok")]
    return typed.select(*out)
