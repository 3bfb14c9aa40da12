"""Content fingerprint that makes repeated loads idempotent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_audit.functions.text import clean_text, repair_text_expr

FINGERPRINT_SEPARATOR = "|"
MISSING_RENDERING = "nan"


def fingerprint(columns: list[Column]) -> Column:
    """SHA-256 hex of the repaired, cleaned values joined by '|' in the given order.

    NULL renders as 'nan' so that rows differing only in which cell is missing
    still hash apart; the separator is not escaped, by design of the format.
    """
    parts = [F.coalesce(clean_text(repair_text_expr(c)), F.lit(MISSING_RENDERING)) for c in columns]
    return non_null(F.sha2(F.concat_ws(FINGERPRINT_SEPARATOR, *parts), 256))


def non_null(digest: Column) -> Column:
    """The digest declared non-nullable (a hash of a non-NULL text is never NULL).

    Joins on a nullable key make Spark add an is-not-null filter that it
    pushes below the projection, computing the hash twice; a non-nullable
    key needs no such filter.
    """
    return F.coalesce(digest, F.lit(""))


def with_fingerprint(df, columns: list[str], keep: list[str], name: str = "_hash"):
    """Project `keep` plus `name`, the fingerprint of `columns`, in staged projections."""
    from retail_audit.functions.text import with_clean_text

    alias = {c: f"_fp{i}" for i, c in enumerate(columns)}
    renamed = df.select(*keep, *[F.col(c).cast("string").alias(alias[c]) for c in columns])
    cleaned = with_clean_text(renamed, list(alias.values()), keep, repair=True)
    parts = [F.coalesce(F.col(alias[c]), F.lit(MISSING_RENDERING)) for c in columns]
    return cleaned.select(*keep, non_null(F.sha2(F.concat_ws(FINGERPRINT_SEPARATOR, *parts), 256)).alias(name))
