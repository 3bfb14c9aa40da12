"""Networks of repeat customers who move the same products in the same places.

Two customers are linked if both moved one SKU at one store on one day.  Such a
cell of a busy product can hold a large share of all customers, so its pairs are
never listed.  Networks come from tying each member to the cell's first one.
The number of direct links is counted over sets of cells: the union of a
customer's cells is the sum of the cells' sizes less the customers that
two of them share, and so on.  That takes all subsets of the customer's cells, so
customers with many cells are left out of these counts.  For them the cells'
sizes are added up, and whoever shares several cells with them, which is rare, is
found by pairs of cells and counted once.  Only the links of the very few with
more cells still, which are as many as their result says, are listed one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_audit.operators.components import component_roots
from retail_audit.operators.detectors import repeat_customers
from retail_audit.operators.movements import MOVEMENTS_SQL
from retail_audit.session import materialize
from retail_audit.settings import DEFAULT_SETTINGS, AuditSettings

# Customers with more cells have their links counted by pairs of cells.
MAX_SUBSET_CELLS = 5
# Customers with more cells have their links counted one by one.
MAX_PAIRED_CELLS = 64
# Members of one cell that a task compares with the cell's customers of many cells.
BLOCK_MEMBERS = 4096


def shared_cells(movements: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(user_id, cell, size, first): repeat customers in each SKU, store and day that two or more of them share."""
    customers = repeat_customers(movements, settings, with_sets=False).select("user_id")
    dated = movements.select("user_id", "sku", "store", F.to_date("event_ts").alias("day")).dropna()
    visits = materialize(dated.distinct().join(customers, "user_id"), movements.sparkSession, "customer-visits")
    sizes = visits.groupBy("sku", "store", "day").agg(F.count("*").alias("size"), F.min("user_id").alias("first")).filter("size > 1")
    cells = materialize(sizes.withColumn("cell", F.monotonically_increasing_id()), movements.sparkSession, "shared-cells")
    return visits.join(cells, ["sku", "store", "day"]).select("user_id", "cell", "size", "first")


def _links_by_subsets(few: DataFrame) -> DataFrame:
    """(user_id, n): how many customers of `few` are in any cell of each one, itself left out."""
    own = few.groupBy("user_id").agg(F.array_sort(F.collect_list("cell")).alias("cells"))
    spark = few.sparkSession
    own = materialize(own, spark, "customer-cells")
    alike = own.groupBy("cells").agg(F.count("*").alias("n"))

    def subset(mask: F.Column) -> F.Column:
        return F.filter("cells", lambda cell, i: F.getbit(mask, i) == 1)

    masks = F.expr("sequence(1L, shiftleft(1L, size(cells)) - 1)")
    subsets = alike.select("cells", "n", F.explode(F.transform(masks, subset)).alias("subset"))
    shared = subsets.groupBy("subset").agg(F.sum("n").alias("members"))
    signed = F.when(F.size("subset") % 2 == 1, F.col("members")).otherwise(-F.col("members"))
    reached = subsets.join(shared, "subset").groupBy("cells").agg((F.sum(signed) - 1).alias("n"))
    return own.join(reached, "cells").select("user_id", "n")


def _links_by_cell_pairs(members: DataFrame) -> DataFrame:
    """(user_id, n): links between customers of many cells and others, counted on both sides; of two such customers too.

    Customers with the same cells are taken together.
    """
    spark = members.sparkSession
    own = members.groupBy("user_id", "many").agg(F.array_sort(F.collect_list("cell")).alias("cells"))
    own = materialize(own, spark, "customer-cells")
    sets = own.groupBy("cells", "many").agg(F.min("user_id").alias("id"), F.count("*").alias("alike"))
    sets = materialize(sets, spark, "cell-sets")
    held = sets.select("id", "many", "alike", "cells", F.posexplode("cells").alias("place", "cell"))
    sizes = held.groupBy("cell").agg(F.sum("alike").alias("all"), F.sum(F.when(F.col("many"), F.col("alike")).otherwise(0)).alias("of_many"))
    met = held.join(sizes, "cell").select("id", F.when(F.col("many"), F.col("all") - 1).otherwise(F.col("of_many")).alias("n"))

    # Whoever shares m cells was met m times and is taken off m - 1 times.
    same = sets.filter("many").select("id", (-(F.col("alike") - 1) * (F.size("cells") - 1)).alias("n"))
    later = F.slice("cells", F.col("place") + 2, F.size("cells"))
    pairs = held.select("id", "many", "alike", F.col("cell").alias("cell_1"), F.explode(later).alias("cell_2"))
    others = pairs.filter("many").select(F.col("id").alias("other"), F.col("alike").alias("other_alike"), "cell_1", "cell_2")
    shared = pairs.join(others, ["cell_1", "cell_2"]).filter("id != other").groupBy("id", "many", "alike", "other", "other_alike")
    # m shared cells make m * (m - 1) / 2 pairs.
    again = shared.agg(F.round((F.sqrt(8 * F.count("*") + 1) - 1) / 2).cast("long").alias("again"))
    again = materialize(again, spark, "met-again")
    of_many = again.select(F.col("other").alias("id"), (-F.col("again") * F.col("alike")).alias("n"))
    of_others = again.filter("not many").select("id", (-F.col("again") * F.col("other_alike")).alias("n"))
    reached = met.union(same).union(of_many).union(of_others).groupBy("id").agg(F.sum("n").alias("n"))
    return own.join(sets.join(reached, "id").select("cells", "n"), "cells").select("user_id", "n")


def _links_one_by_one(members: DataFrame, block_members: int) -> DataFrame:
    """(user_id, n): links between customers of many cells and others, counted on both sides; of two such customers too."""
    blocks = F.ceil(F.col("size") / block_members)
    many = members.filter("many").select(F.col("user_id").alias("other"), "cell", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    dealt = members.select("user_id", "many", "cell", F.pmod(F.xxhash64("user_id"), blocks).alias("block"))
    pairs = dealt.join(many, ["cell", "block"]).filter("user_id != other").select("user_id", "other", "many").distinct()
    pairs = materialize(pairs, members.sparkSession, "customer-links")
    of_many = pairs.groupBy(F.col("other").alias("user_id")).agg(F.count("*").alias("n"))
    return of_many.union(pairs.filter("not many").groupBy("user_id").agg(F.count("*").alias("n")))


def customer_networks(
    movements: DataFrame,
    settings: AuditSettings = DEFAULT_SETTINGS,
    max_subset_cells: int = MAX_SUBSET_CELLS,
    block_members: int = BLOCK_MEMBERS,
    max_paired_cells: int = MAX_PAIRED_CELLS,
) -> DataFrame:
    """Repeat customers linked to others: user_id, network_id, n_links, network_size.

    network_id is the smallest user_id that can be reached over links, n_links
    the number of customers linked directly.  Movements without user, SKU,
    store or time link nobody.
    """
    spark = movements.sparkSession
    visits = materialize(shared_cells(movements, settings), spark, "shared-visits")
    n_cells = visits.groupBy("user_id").agg(F.count("*").alias("n_cells"))
    members = materialize(visits.join(n_cells, "user_id"), spark, "cell-members")
    n = F.col("n_cells")
    links = _links_by_subsets(members.filter(n <= max_subset_cells))
    links = links.union(_links_by_cell_pairs(members.filter(n <= max_paired_cells).withColumn("many", n > max_subset_cells)))
    links = links.union(_links_one_by_one(members.withColumn("many", n > max_paired_cells), block_members))
    links = links.groupBy("user_id").agg(F.sum("n").alias("n_links"))

    ties = visits.filter("user_id != first").select(F.col("user_id").alias("a"), F.col("first").alias("b")).distinct()
    roots = component_roots(ties, spark).select(F.col("node").alias("user_id"), F.col("root").alias("network_id"))
    placed = links.join(roots, "user_id", "left").withColumn("network_id", F.coalesce("network_id", "user_id"))
    sizes = placed.groupBy("network_id").agg(F.count("*").alias("network_size"))
    return placed.join(sizes, "network_id").select("user_id", "network_id", "n_links", "network_size")


# Oracle SQL (DuckDB) with default settings.

CUSTOMER_NETWORKS_SQL = f"""
WITH RECURSIVE m AS ({MOVEMENTS_SQL}),
repeat AS (SELECT user_id FROM m WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 3),
visits AS (
  SELECT DISTINCT user_id, sku, store, CAST(event_ts AS DATE) AS day FROM m JOIN repeat USING (user_id)
  WHERE sku IS NOT NULL AND store IS NOT NULL AND event_ts IS NOT NULL),
links AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM visits a JOIN visits b USING (sku, store, day) WHERE a.user_id <> b.user_id),
reached AS (SELECT a AS user_id, b AS other FROM links UNION SELECT r.user_id, l.b FROM reached r JOIN links l ON l.a = r.other),
networks AS (SELECT user_id, min(other) AS network_id, count(*) AS network_size FROM reached GROUP BY user_id)
SELECT user_id, network_id, (SELECT count(*) FROM links WHERE a = user_id) AS n_links, network_size FROM networks
"""
