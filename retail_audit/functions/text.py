"""Text cleanup of exported cells.

Exports carry blanks, missing-value markers typed by spreadsheets and
pandas, stray padding and a few broken accents.  These expressions turn
such cells into NULL or repaired text without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): ASCII controls \t \n \v \f \r,
# NEL, and the separator categories Zs, Zl and Zp.  Valid in Java regex and RE2.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# Cells that mean "no value": the empty string and the missing-value markers
# that spreadsheet and pandas exports write.  Matched exactly, before trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Literal fixes for broken accents, applied in this order to every text cell:
# (search, replacement).
TEXT_REPAIRS = (
    ("Sa?a", "Saída"),
    ("SA?DA", "SAIDA"),
    ("Entrada ", "Entrada"),
    ("NÃ£o\t", "Não"),
    ("NÃ£o", "Não"),
)

# The characters of WHITESPACE_CLASS, for trimming without a regular expression.
WHITESPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(WHITESPACE))


def clean_text(c: Column) -> Column:
    """NULL for missing markers or blank text, else the text without edge spaces."""
    kept = F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)
    return F.nullif(strip_space(kept), F.lit(""))


def repair_text_expr(c: Column, fixes=TEXT_REPAIRS) -> Column:
    """Apply the ordered literal replacements; NULL stays NULL."""
    out = c
    for search, replacement in fixes:
        out = F.replace(out, F.lit(search), F.lit(replacement))
    return out


def _sql_literal(text: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOKENS_SQL = ", ".join(_sql_literal(t) for t in MISSING_TOKENS)
_WHITESPACE_SQL = _sql_literal(WHITESPACE)


def with_clean_text(df, columns: list[str], keep: list[str], repair: bool = False):
    """Project `keep` plus `columns` cleaned as `clean_text` does (repaired first when asked).

    Each step is its own projection, so every cell is repaired, checked and
    stripped once; the single-expression form evaluates some steps twice.
    Steps are written as SQL expressions, one parse per column and step.
    """
    cur = df.select(*keep, *[(repair_text_expr(F.col(c)) if repair else F.col(c)).alias(c) for c in columns])
    cur = cur.select(
        *keep, *[F.expr(f"CASE WHEN `{c}` IN ({_TOKENS_SQL}) THEN NULL ELSE `{c}` END").alias(c) for c in columns]
    )
    cur = cur.select(*keep, *[F.expr(f"btrim(`{c}`, {_WHITESPACE_SQL})").alias(c) for c in columns])
    return cur.select(*keep, *[F.expr(f"nullif(`{c}`, '')").alias(c) for c in columns])
