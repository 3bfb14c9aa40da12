"""Money checks and rankings on small tables made up for the tests."""
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_audit.operators import priorities
from retail_audit.operators.movements import MOVEMENTS_SCHEMA
from retail_audit.operators.ordering import with_position_in_group


def movements(spark, rows):
    """Movements from (kind, row_id, sku, store, user_id, movement_type, amount), undated."""
    full = [(0, i, sku, store, user, None, kind_type, amount, None, kind) for kind, i, sku, store, user, kind_type, amount in rows]
    return spark.createDataFrame(full, MOVEMENTS_SCHEMA)


def test_positions_in_groups_of_any_size(spark):
    """A group that holds most rows spans several ranges and is still numbered without gaps."""
    rows = spark.range(0, 5000, 1, 16).select(
        F.when(F.col("id") % 10 < 8, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 97)).alias("key"),
        (F.col("id") * 7919 % 5003).alias("value"),
    )
    found = with_position_in_group(rows, ["key"], [F.desc("value")]).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.key, []).append((r.position, r.value))
    assert sum(map(len, groups.values())) == 5000 and len(groups["hot"]) == 4000
    for own in groups.values():
        own.sort()
        assert [p for p, _ in own] == list(range(1, len(own) + 1))
        assert [v for _, v in own] == sorted((v for _, v in own), reverse=True)


def test_ranking_counts_each_named_entity(spark):
    moved = movements(spark, [("return", i, "p", "s" if i % 2 else None, "u", None, Decimal(1)) for i in range(6)])
    found = spark.createDataFrame(
        [(1, "HIGH", "p", "s", None), (7, "MEDIUM", "p", None, None), (6, "MEDIUM", None, None, "u"), (2, "MEDIUM", "q", None, None)],
        "type_rank int, risk string, sku string, store string, user_id string",
    )
    ranked = {tuple(r) for r in priorities.risk_ranking(moved, found).collect()}
    assert ranked == {
        ("store", 1, "s", 1, 0, 1, 3),
        ("customer", 1, "u", 0, 1, 1, 6),
        ("product", 1, "p", 1, 1, 2, 6),
        ("product", 2, "q", 0, 1, 1, 0),
    }
