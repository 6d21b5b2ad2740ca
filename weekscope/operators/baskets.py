"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(events: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance (``lift`` above 1).

    Purchase events with the same transaction id are one order, so page reloads change nothing. An event without an id
    is an order of its own; exact repeats of it count once.
    """
    known = F.trim("ecommerce.transaction_id")
    event = F.concat(F.lit("event "), F.sha2(F.to_json(F.struct(*events.columns)), 256))
    order = F.when(known.isNull() | known.isin("", "(not set)"), event).otherwise(F.concat(F.lit("id "), "ecommerce.transaction_id"))
    lines = events.where("event_name = 'purchase'").select(order.alias("order_key"), F.explode("items.item_id").alias("item"))
    bought = lines.where("item is not null").select("order_key", "item").distinct()
    orders = bought.agg(F.count_distinct("order_key").alias("all_orders"))
    items = bought.groupBy("item").agg(F.count("*").alias("orders"))
    pairs = bought.withColumnRenamed("item", "item_a").join(bought.withColumnRenamed("item", "item_b"), "order_key").where("item_a < item_b")
    counted = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("orders_both"))
    of = lambda side: items.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}"))
    lift = F.col("orders_both").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.join(of("a"), "item_a").join(of("b"), "item_b").join(F.broadcast(orders)).select("item_a", "item_b", "orders_a", "orders_b", "orders_both", lift.alias("lift"))


# Reference SQL (DuckDB) used by the tests; reads the ga_events view.
BOUGHT_TOGETHER_SQL = """
WITH p AS (
  SELECT DISTINCT * FROM ga_events WHERE event_name = 'purchase'
),
o AS (
  SELECT CASE WHEN trim(ecommerce.transaction_id, ' ') IN ('', '(not set)') OR ecommerce.transaction_id IS NULL
    THEN 'row ' || row_number() OVER () ELSE 'id ' || ecommerce.transaction_id END AS k, items FROM p
),
b AS (SELECT DISTINCT k, i.item_id AS item FROM (SELECT k, unnest(items) AS i FROM o) WHERE i.item_id IS NOT NULL),
n AS (SELECT item, count(*) AS n FROM b GROUP BY item)
SELECT x.item AS item_a, y.item AS item_b, any_value(nx.n) AS orders_a, any_value(ny.n) AS orders_b, count(*) AS orders_both,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT k) FROM b) / (CAST(any_value(nx.n) AS DOUBLE) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.k = y.k AND x.item < y.item JOIN n nx ON nx.item = x.item JOIN n ny ON ny.item = y.item
GROUP BY 1, 2
"""
