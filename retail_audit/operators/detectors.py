"""The seven rule-based fraud detectors over movements.

Every detector is a declarative plan.  Hot SKUs are expected: a single SKU
may hold a large share of all rows, so joins and windows keyed by SKU are
split by time bucket or salted, and nothing collects one SKU's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_audit.functions import ratio_half_up
from retail_audit.operators.movements import MOVEMENTS_SQL as _M
from retail_audit.operators.profiles import customer_stats, product_stats, store_stats
from retail_audit.settings import DEFAULT_SETTINGS, AuditSettings

HIGH, MEDIUM = "HIGH", "MEDIUM"
# Rows of one key and time are dealt to tasks in blocks of 2 ** so many row ids.
ID_BLOCK_BITS = 16
# Returns of one SKU and day that one task pairs with adjustments: 2 ** so many.
OVERLAP_BLOCK_BITS = 12


def _near(a: F.Column, b: F.Column, hours: int) -> F.Column:
    """Both times present and at most `hours` apart, inclusive, either order."""
    span = F.make_dt_interval(F.lit(0), F.lit(hours))
    return a.isNotNull() & b.isNotNull() & (a <= b + span) & (b <= a + span)


def _hour_index(ts: F.Column) -> F.Column:
    """Whole hours since 1970-01-01 of a wall-clock timestamp (no time zone)."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 24 + F.hour(ts)


def time_bucket(ts: F.Column, hours: int) -> F.Column:
    """Bucket of `hours` width; two times `hours` apart or less share or neighbour a bucket."""
    return F.floor(_hour_index(ts) / F.lit(hours)).cast("bigint")


def return_volume_outliers(movements: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """SKU and store pairs whose return count exceeds a multiple of the mean per pair."""
    returns = movements.filter(F.col("kind") == "return")
    return volume_outliers(returns.groupBy("sku", "store").agg(F.count(F.lit(1)).alias("n_returns")), settings)


def volume_outliers(counts: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """return_volume_outliers over its return counts, one row per SKU and store.

    Totals come from one scalar subquery over the grouped counts; the tests
    are exact integer comparisons (n * pairs > 3 * total).
    """
    totals = counts.select(F.struct(F.sum("n_returns").alias("total"), F.count(F.lit(1)).alias("pairs"))).scalar()
    total, pairs = totals.getField("total"), totals.getField("pairs")
    weighted = F.col("n_returns").cast("decimal(38,0)") * pairs.cast("decimal(38,0)")
    return (
        counts.filter(weighted > total.cast("decimal(38,0)") * settings.volume_medium_factor)
        .select(
            "sku",
            "store",
            "n_returns",
            (total.cast("double") / pairs.cast("double")).alias("mean_returns"),
            ratio_half_up((weighted - total.cast("decimal(38,0)")) * 100, total, 2, "decimal(18,2)").alias(
                "excess_pct"
            ),
            F.when(weighted > total.cast("decimal(38,0)") * settings.volume_high_factor, F.lit(HIGH))
            .otherwise(F.lit(MEDIUM))
            .alias("risk"),
        )
    )


_OVERLAP_COLUMNS = [
    "return_row_id",
    "adjustment_row_id",
    "sku",
    "return_store",
    "adjustment_store",
    "return_ts",
    "adjustment_ts",
    "risk",
]


def _returns_for_overlap(movements: DataFrame) -> DataFrame:
    return movements.filter(
        (F.col("kind") == "return") & F.col("sku").isNotNull() & F.col("event_ts").isNotNull()
    ).select(
        F.col("row_id").alias("return_row_id"),
        "sku",
        F.col("store").alias("return_store"),
        F.col("event_ts").alias("return_ts"),
    )


def _busy_days(returns: DataFrame, block_bits: int) -> DataFrame:
    """SKU and bucket pairs with more than 2 ** `block_bits` returns and the number of parts to cut each into.

    Days are counted of busy SKUs only, so that quiet ones are not exchanged.
    There is one row per 2 ** `block_bits` returns at most.
    """
    size = 1 << block_bits
    busy = returns.groupBy("sku").agg(F.count("*").alias("n")).filter(F.col("n") > size).select("sku")
    days = returns.join(F.broadcast(busy), "sku", "left_semi").groupBy("sku", "bucket").agg(F.count("*").alias("n"))
    return days.filter(F.col("n") > size).select("sku", "bucket", F.ceil(F.col("n") / size).cast("int").alias("parts"))


def adjustment_return_overlap(
    movements: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS, block_bits: int = OVERLAP_BLOCK_BITS
) -> DataFrame:
    """Returns paired with adjustments of their SKU within the near interval.

    'last' pairs each return with the SKU's last-loaded adjustment (largest
    row_id, whatever its date), 'all' with every adjustment.  The join is on
    SKU and time bucket, so returns meet only nearby adjustments.  A bucket
    with more than 2 ** `block_bits` returns is dealt to several tasks; only its
    adjustments are copied, once to each part, so that copies stay few beside
    the pairs they make.
    """
    hours = settings.near_hours
    adjustments = movements.filter((F.col("kind") == "adjustment") & F.col("sku").isNotNull())
    if settings.adjustment_choice == "last":
        last = adjustments.groupBy("sku").agg(F.max(F.struct("row_id", "store", "event_ts")).alias("a"))
        adjustments = last.select("sku", "a.*")
    elif settings.adjustment_choice != "all":
        raise ValueError(f"adjustment_choice must be 'last' or 'all', not {settings.adjustment_choice!r}")
    near_buckets = F.array(*[time_bucket(F.col("event_ts"), hours) + F.lit(k) for k in (-1, 0, 1)])
    span = F.make_dt_interval(F.lit(0), F.lit(hours))
    # The limits are worked out once per adjustment, not once per pair.
    adjustments = adjustments.filter(F.col("event_ts").isNotNull()).select(
        "sku",
        F.col("row_id").alias("adjustment_row_id"),
        F.col("store").alias("adjustment_store"),
        F.col("event_ts").alias("adjustment_ts"),
        (F.col("event_ts") - span).alias("near_from"),
        (F.col("event_ts") + span).alias("near_to"),
        F.explode(near_buckets).alias("bucket"),
    )
    returns = _returns_for_overlap(movements).withColumn("bucket", time_bucket(F.col("return_ts"), hours))
    busy = F.broadcast(_busy_days(returns, block_bits))
    parts = F.coalesce("parts", F.lit(1))
    returns = returns.join(busy, ["sku", "bucket"], "left").withColumn("part", F.pmod(F.xxhash64("return_row_id"), parts).cast("int"))
    adjustments = adjustments.join(busy, ["sku", "bucket"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    joined = returns.drop("parts").join(adjustments.drop("parts"), ["sku", "bucket", "part"])
    return joined.filter(F.col("return_ts").between(F.col("near_from"), F.col("near_to"))).select(
        *[c for c in _OVERLAP_COLUMNS if c != "risk"], F.lit(HIGH).alias("risk")
    )


def store_exchange_rate(stats: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stores whose exchange share of returns plus cancellations is above the limit."""
    n, m = F.col("n_exchanges"), F.col("n_movements")
    return stats.filter(n * 100 > m * settings.exchange_limit_pct).select(
        "store",
        "exchange_pct",
        F.lit(settings.exchange_limit_pct).cast("decimal(5,2)").alias("limit_pct"),
        "n_exchanges",
        "n_movements",
        F.when(n * 100 > m * settings.exchange_high_pct, F.lit(HIGH)).otherwise(F.lit(MEDIUM)).alias("risk"),
    )


def store_cancellation_rate(stats: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stores whose cancellation share of returns plus cancellations is above the limit."""
    n, m = F.col("n_cancellations"), F.col("n_movements")
    return stats.filter(n * 100 > m * settings.cancellation_limit_pct).select(
        "store",
        "cancellation_pct",
        F.lit(settings.cancellation_limit_pct).cast("decimal(5,2)").alias("limit_pct"),
        "n_cancellations",
        "n_movements",
        F.when(n * 100 > m * settings.cancellation_high_pct, F.lit(HIGH)).otherwise(F.lit(MEDIUM)).alias("risk"),
    )


_EVENT_ORDER = ["event_ts", "kind_rank", "row_id"]
_EVENT = [*_EVENT_ORDER, "kind", "user_id", "movement_type", "amount"]


def _order_parts(ts: F.Column, kind_rank: F.Column, row_id: F.Column, block_bits: int) -> list[F.Column]:
    """Columns that cut the order by time, kind and row id into consecutive parts.

    A part is an hour.  Cells without a time of day all fall on the hour, so
    rows exactly on it are cut further, by kind and block of row ids.
    """
    on_hour = (F.minute(ts) == 0) & (F.extract(F.lit("SECOND"), ts) == 0)
    return [
        _hour_index(ts).alias("hour"),
        F.when(on_hour, kind_rank).otherwise(1 << 30).alias("part"),
        F.when(on_hour, F.shiftright(row_id, block_bits)).otherwise(0).alias("block"),
    ]


def consecutive_movements(
    movements: DataFrame, columns: list[str], order: list[str], hours: int, block_bits: int = ID_BLOCK_BITS
) -> DataFrame:
    """Movements of one SKU at one store that follow each other in `order` at most `hours` apart.

    One row per pair: `columns` of the first movement, and those of the second
    named next_*.  `columns` begins with `order`, which begins with event_ts,
    kind_rank and row_id.

    Most pairs of SKU and store have few rows and are ordered whole.  One with
    more than 2 ** `block_bits` rows is cut into parts of that order, so that it
    doesn't land in one task; its pairs that cross from one part to the next are
    found from the parts' first and last rows.
    """
    rows = movements.filter(
        F.col("sku").isNotNull() & F.col("store").isNotNull() & F.col("event_ts").isNotNull()
    ).select("sku", "store", *columns)
    # One row per 2 ** block_bits movements at most, so small enough to broadcast.
    busy = rows.groupBy("sku", "store").agg(F.count("*").alias("n")).filter(F.col("n") > (1 << block_bits))
    rows = rows.join(F.broadcast(busy.select("sku", "store", F.lit(True).alias("busy"))), ["sku", "store"], "left")
    order_parts = _order_parts(F.col("event_ts"), F.col("kind_rank"), F.col("row_id"), block_bits)
    parts = ["hour", "part", "block"]
    rows = rows.select("*", *[F.when(F.col("busy"), c).alias(name) for c, name in zip(order_parts, parts, strict=True)])

    inner_w = Window.partitionBy("sku", "store", *parts).orderBy(*order)
    inner = rows.select("sku", "store", *columns, *[F.lead(c).over(inner_w).alias(f"next_{c}") for c in columns])

    event = F.struct(*columns)
    ends = rows.filter("busy").groupBy("sku", "store", *parts).agg(F.min(event).alias("first"), F.max(event).alias("last"))
    across_w = Window.partitionBy("sku", "store").orderBy(*parts)
    across = ends.select("sku", "store", "last", F.lead("first").over(across_w).alias("next")).select(
        "sku", "store", "last.*", *[F.col(f"next.{c}").alias(f"next_{c}") for c in columns]
    )
    return inner.unionByName(across).filter(_near(F.col("event_ts"), F.col("next_event_ts"), hours))


def rapid_movements(
    movements: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS, block_bits: int = ID_BLOCK_BITS
) -> DataFrame:
    """Consecutive movements of one SKU at one store at most `near_hours` apart.

    Order within (sku, store) is time, then kind (return, adjustment,
    cancellation), then row_id.
    """
    pairs = consecutive_movements(movements, _EVENT, _EVENT_ORDER, settings.near_hours, block_bits)
    return pairs.select(
        "sku",
        "store",
        F.col("kind").alias("first_kind"),
        F.col("row_id").alias("first_row_id"),
        F.col("next_kind").alias("second_kind"),
        F.col("next_row_id").alias("second_row_id"),
        "user_id",
        F.col("event_ts").alias("first_ts"),
        F.col("next_event_ts").alias("second_ts"),
        F.col("movement_type").alias("first_type"),
        F.col("next_movement_type").alias("second_type"),
        F.col("amount").alias("first_amount"),
        F.col("next_amount").alias("second_amount"),
        F.lit(HIGH).alias("risk"),
    )


def repeat_customers(
    movements: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS, with_sets: bool = True
) -> DataFrame:
    """Customers with at least the minimum number of movements over all time."""
    stats = customer_stats(movements, with_sets=with_sets)
    n = F.col("n_occurrences")
    cols = ["user_id", "n_occurrences", "n_exchanges", "n_cancellations", "n_adjustments"]
    if with_sets:
        cols += ["stores", "skus"]
    return stats.filter(n >= settings.min_occurrences).select(
        *cols,
        F.when(n > settings.customer_high_occurrences, F.lit(HIGH)).otherwise(F.lit(MEDIUM)).alias("risk"),
    )


def repeat_products(
    movements: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS, with_sets: bool = True
) -> DataFrame:
    """SKUs with at least the minimum number of movements over all time.

    Without `with_sets` only the counters are computed: no distinct users or
    store list, which saves a shuffle when only the flags are needed.
    """
    n = F.col("n_occurrences")
    risk = F.when(n > settings.product_high_occurrences, F.lit(HIGH)).otherwise(F.lit(MEDIUM)).alias("risk")
    if not with_sets:
        from retail_audit.operators.profiles import _kind_counters

        counts = movements.filter(F.col("sku").isNotNull()).groupBy("sku").agg(*_kind_counters())
        return counts.filter(n >= settings.min_occurrences).select(
            "sku", "n_occurrences", "n_exchanges", "n_cancellations", "n_adjustments", risk
        )
    stats = product_stats(movements)
    return stats.filter(n >= settings.min_occurrences).select(
        "sku",
        "n_occurrences",
        "n_exchanges",
        "n_cancellations",
        "n_adjustments",
        "n_stores",
        "n_users",
        "stores",
        risk,
    )


__all__ = [
    "adjustment_return_overlap",
    "rapid_movements",
    "repeat_customers",
    "repeat_products",
    "return_volume_outliers",
    "store_cancellation_rate",
    "store_exchange_rate",
    "store_stats",
]


# Oracle SQL (DuckDB) with default settings.



RETURN_VOLUME_OUTLIERS_SQL = f"""
WITH c AS (SELECT sku, store, count(*) AS n FROM ({_M}) m WHERE kind = 'return' GROUP BY sku, store),
t AS (SELECT sum(n) AS total, count(*) AS pairs FROM c)
SELECT sku, store, n AS n_returns, total / pairs AS mean_returns,
       CAST(((CAST(n AS HUGEINT) * pairs - total) * 20000 + total) // (2 * total) / 100.0 AS DECIMAL(18,2)) AS excess_pct,
       CASE WHEN CAST(n AS HUGEINT) * pairs > 5 * total THEN 'HIGH' ELSE 'MEDIUM' END AS risk
FROM c, t WHERE CAST(n AS HUGEINT) * pairs > 3 * total
"""

_OVERLAP_BASE = f"""
m AS ({_M}),
r AS (SELECT row_id, sku, store, event_ts FROM m WHERE kind = 'return' AND sku IS NOT NULL AND event_ts IS NOT NULL),
a AS (SELECT row_id, sku, store, event_ts FROM m WHERE kind = 'adjustment' AND sku IS NOT NULL)
"""

_OVERLAP_SELECT = """
SELECT r.row_id AS return_row_id, a.row_id AS adjustment_row_id, r.sku, r.store AS return_store,
       a.store AS adjustment_store, r.event_ts AS return_ts, a.event_ts AS adjustment_ts, 'HIGH' AS risk
"""

_NEAR = "a.event_ts IS NOT NULL AND r.event_ts <= a.event_ts + INTERVAL 24 HOURS AND a.event_ts <= r.event_ts + INTERVAL 24 HOURS"

ADJUSTMENT_RETURN_OVERLAP_SQL = f"""
WITH {_OVERLAP_BASE},
last AS (SELECT a.* FROM a JOIN (SELECT sku, max(row_id) AS row_id FROM a GROUP BY sku) l USING (sku, row_id))
{_OVERLAP_SELECT} FROM r JOIN last a ON a.sku = r.sku WHERE {_NEAR}
"""

ADJUSTMENT_RETURN_OVERLAP_ALL_SQL = f"""
WITH {_OVERLAP_BASE}
{_OVERLAP_SELECT} FROM r JOIN a ON a.sku = r.sku WHERE {_NEAR}
"""

RAPID_MOVEMENTS_SQL = f"""
WITH s AS (SELECT * FROM ({_M}) m WHERE sku IS NOT NULL AND store IS NOT NULL AND event_ts IS NOT NULL),
o AS (
  SELECT *, lead(kind) OVER w AS kind2, lead(row_id) OVER w AS row_id2, lead(event_ts) OVER w AS ts2,
         lead(movement_type) OVER w AS type2, lead(amount) OVER w AS amount2
  FROM s WINDOW w AS (PARTITION BY sku, store ORDER BY event_ts, kind_rank, row_id))
SELECT sku, store, kind AS first_kind, row_id AS first_row_id, kind2 AS second_kind, row_id2 AS second_row_id,
       user_id, event_ts AS first_ts, ts2 AS second_ts, movement_type AS first_type, type2 AS second_type,
       amount AS first_amount, amount2 AS second_amount, 'HIGH' AS risk
FROM o WHERE ts2 IS NOT NULL AND ts2 <= event_ts + INTERVAL 24 HOURS
"""


def _store_rate_sql(n: str, limit: int, high: int, pct: str) -> str:
    from retail_audit.operators.profiles import STORE_STATS_SQL

    return f"""
SELECT store, {pct}, CAST({limit} AS DECIMAL(5,2)) AS limit_pct, {n}, n_movements,
       CASE WHEN {n} * 100 > {high} * n_movements THEN 'HIGH' ELSE 'MEDIUM' END AS risk
FROM ({STORE_STATS_SQL}) WHERE {n} * 100 > {limit} * n_movements
"""


STORE_EXCHANGE_RATE_SQL = _store_rate_sql("n_exchanges", 15, 25, "exchange_pct")
STORE_CANCELLATION_RATE_SQL = _store_rate_sql("n_cancellations", 10, 15, "cancellation_pct")


def _repeat_sql() -> tuple[str, str]:
    from retail_audit.operators.profiles import CUSTOMER_STATS_SQL, PRODUCT_STATS_SQL

    customers = f"""
SELECT user_id, n_occurrences, n_exchanges, n_cancellations, n_adjustments, stores, skus,
       CASE WHEN n_occurrences > 10 THEN 'HIGH' ELSE 'MEDIUM' END AS risk
FROM ({CUSTOMER_STATS_SQL}) WHERE n_occurrences >= 3
"""
    products = f"""
SELECT sku, n_occurrences, n_exchanges, n_cancellations, n_adjustments, n_stores, n_users, stores,
       CASE WHEN n_occurrences > 15 THEN 'HIGH' ELSE 'MEDIUM' END AS risk
FROM ({PRODUCT_STATS_SQL}) WHERE n_occurrences >= 3
"""
    return customers, products


REPEAT_CUSTOMERS_SQL, REPEAT_PRODUCTS_SQL = _repeat_sql()
