"""Per-store, per-customer and per-SKU counters over movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_audit.functions import pct_half_up
from retail_audit.operators.movements import MOVEMENTS_SQL, is_exchange
from retail_audit.operators.sql_parts import sql_pct


def _kind_counters():
    return [
        F.count(F.lit(1)).alias("n_occurrences"),
        F.count_if((F.col("kind") == "return") & is_exchange(F.col("movement_type"))).alias("n_exchanges"),
        F.count_if(F.col("kind") == "cancellation").alias("n_cancellations"),
        F.count_if(F.col("kind") == "adjustment").alias("n_adjustments"),
    ]


def store_stats(movements: DataFrame) -> DataFrame:
    """Per store: returns, exchanges, cancellations and the two rates.

    The denominator of both rates is returns plus cancellations; adjustments
    play no part.  48 stores means the partial aggregate is tiny.
    """
    counts = (
        movements.filter(F.col("store").isNotNull() & F.col("kind").isin("return", "cancellation"))
        .groupBy("store")
        .agg(
            F.count(F.lit(1)).alias("n_movements"),
            F.count_if(F.col("kind") == "return").alias("n_returns"),
            F.count_if((F.col("kind") == "return") & is_exchange(F.col("movement_type"))).alias("n_exchanges"),
            F.count_if(F.col("kind") == "cancellation").alias("n_cancellations"),
        )
    )
    return counts.select(
        "store",
        "n_movements",
        "n_returns",
        "n_exchanges",
        "n_cancellations",
        pct_half_up(F.col("n_exchanges"), F.col("n_movements")).alias("exchange_pct"),
        pct_half_up(F.col("n_cancellations"), F.col("n_movements")).alias("cancellation_pct"),
    )


def customer_stats(movements: DataFrame, with_sets: bool = True) -> DataFrame:
    """Per customer over all kinds: counters plus the sorted distinct stores and SKUs."""
    aggs = _kind_counters()
    if with_sets:
        aggs += [F.collect_set("store").alias("_stores"), F.collect_set("sku").alias("_skus")]
    out = movements.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(*aggs)
    if not with_sets:
        return out
    return out.select(
        "user_id",
        "n_occurrences",
        "n_exchanges",
        "n_cancellations",
        "n_adjustments",
        F.size("_stores").cast("bigint").alias("n_stores"),
        F.size("_skus").cast("bigint").alias("n_skus"),
        F.array_sort("_stores").alias("stores"),
        F.array_sort("_skus").alias("skus"),
    )


def product_stats(movements: DataFrame) -> DataFrame:
    """Per SKU over all kinds: counters, sorted distinct stores and distinct users.

    The users of a hot SKU are counted, never listed: counting distinct
    users is planned as a (sku, user) pre-aggregation followed by a count,
    so no task holds one SKU's user set.
    """
    out = (
        movements.filter(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            *_kind_counters(),
            F.count_distinct("user_id").alias("n_users"),
            F.collect_set("store").alias("_stores"),
        )
    )
    return out.select(
        "sku",
        "n_occurrences",
        "n_exchanges",
        "n_cancellations",
        "n_adjustments",
        F.size("_stores").cast("bigint").alias("n_stores"),
        "n_users",
        F.array_sort("_stores").alias("stores"),
    )


# Oracle SQL (DuckDB).

STORE_STATS_SQL = f"""
WITH c AS (
  SELECT store, count(*) AS n_movements, count_if(kind = 'return') AS n_returns,
         count_if(kind = 'return' AND coalesce(contains(upper(movement_type), 'TROCA'), false)) AS n_exchanges,
         count_if(kind = 'cancellation') AS n_cancellations
  FROM ({MOVEMENTS_SQL}) m WHERE store IS NOT NULL AND kind IN ('return', 'cancellation') GROUP BY store)
SELECT store, n_movements, n_returns, n_exchanges, n_cancellations,
       {sql_pct('n_exchanges', 'n_movements')} AS exchange_pct,
       {sql_pct('n_cancellations', 'n_movements')} AS cancellation_pct
FROM c
"""

_COUNTERS_SQL = """
count(*) AS n_occurrences,
count_if(kind = 'return' AND coalesce(contains(upper(movement_type), 'TROCA'), false)) AS n_exchanges,
count_if(kind = 'cancellation') AS n_cancellations,
count_if(kind = 'adjustment') AS n_adjustments
"""

CUSTOMER_STATS_SQL = f"""
SELECT user_id, {_COUNTERS_SQL},
       count(DISTINCT store) AS n_stores, count(DISTINCT sku) AS n_skus,
       coalesce(list_sort(list_distinct(list(store))), []) AS stores,
       coalesce(list_sort(list_distinct(list(sku))), []) AS skus
FROM ({MOVEMENTS_SQL}) m WHERE user_id IS NOT NULL GROUP BY user_id
"""

PRODUCT_STATS_SQL = f"""
SELECT sku, {_COUNTERS_SQL},
       count(DISTINCT store) AS n_stores, count(DISTINCT user_id) AS n_users,
       coalesce(list_sort(list_distinct(list(store))), []) AS stores
FROM ({MOVEMENTS_SQL}) m WHERE sku IS NOT NULL GROUP BY sku
"""


def store_daily_rates(movements: DataFrame) -> DataFrame:
    """Per store and calendar day: returns, exchanges, cancellations and the two rates.

    The same counters and denominators as store_stats, split by day, to show
    when a store's exchange or cancellation rate moved.  Undated rows are
    left out.
    """
    counts = (
        movements.filter(
            F.col("store").isNotNull() & F.col("event_ts").isNotNull() & F.col("kind").isin("return", "cancellation")
        )
        .groupBy("store", F.to_date("event_ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("n_movements"),
            F.count_if((F.col("kind") == "return") & is_exchange(F.col("movement_type"))).alias("n_exchanges"),
            F.count_if(F.col("kind") == "cancellation").alias("n_cancellations"),
        )
    )
    return counts.select(
        "store",
        "event_date",
        "n_movements",
        "n_exchanges",
        "n_cancellations",
        pct_half_up(F.col("n_exchanges"), F.col("n_movements")).alias("exchange_pct"),
        pct_half_up(F.col("n_cancellations"), F.col("n_movements")).alias("cancellation_pct"),
    )


STORE_DAILY_RATES_SQL = f"""
WITH c AS (
  SELECT store, CAST(event_ts AS DATE) AS event_date, count(*) AS n_movements,
         count_if(kind = 'return' AND coalesce(contains(upper(movement_type), 'TROCA'), false)) AS n_exchanges,
         count_if(kind = 'cancellation') AS n_cancellations
  FROM ({MOVEMENTS_SQL}) m
  WHERE store IS NOT NULL AND event_ts IS NOT NULL AND kind IN ('return', 'cancellation') GROUP BY ALL)
SELECT store, event_date, n_movements, n_exchanges, n_cancellations,
       {sql_pct('n_exchanges', 'n_movements')} AS exchange_pct,
       {sql_pct('n_cancellations', 'n_movements')} AS cancellation_pct
FROM c
"""
