"""Helpers every corpus operator needs: row keys and free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_audit.session import materialize


def free_name(columns: list[str], wanted: str) -> str:
    """`wanted`, with underscores in front until no column has that name in any case."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def with_row_key(df: DataFrame) -> tuple[DataFrame, str]:
    """`df` with a key that tells repeated and null ids apart, and the key's name.

    The key is the row's place in the table.  Spark can deal a table out
    differently each time it reads it, so the keyed rows are written once and
    all later steps read that copy.
    """
    key = free_name(df.columns, "row_key")
    return materialize(df.withColumn(key, F.monotonically_increasing_id()), df.sparkSession, "keyed-rows"), key
