"""Profiling of the raw export: overview, event and parameter inventories, mixes and placeholders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekscope.functions.numeric import MONEY_SUM_TYPE
from weekscope.functions.placeholders import usable_completeness, usable_products, usable_signals
from weekscope.operators.events import event_date



def _is_purchase() -> Column:
    return F.col("event_name") == "purchase"


def _purchase_revenue() -> Column:
    return F.round(F.sum(F.when(_is_purchase(), F.coalesce(F.col("ecommerce.purchase_revenue"), F.lit(0.0))).otherwise(F.lit(0.0)).cast(MONEY_SUM_TYPE)), 2).cast("double")


def profile_overview(events: DataFrame) -> DataFrame:
    """One row: first and last day, events, distinct visitors, purchases and purchase revenue."""
    return events.agg(
        F.min(event_date()).alias("first_day"),
        F.max(event_date()).alias("last_day"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_if(_is_purchase()).alias("purchases"),
        _purchase_revenue().alias("revenue"),
    )


def event_inventory(events: DataFrame) -> DataFrame:
    """Events and distinct visitors per event name, most frequent first."""
    counts = events.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("users"))
    # One row per distinct event name: the ranking window sees a handful of rows.
    order = Window.orderBy(F.desc("events"), F.asc("event_name"))
    return counts.withColumn("rank", F.row_number().over(order))


SLOTS = [("string", "string_value"), ("int", "int_value"), ("double", "double_value"), ("float", "float_value")]


def param_inventory(events: DataFrame) -> DataFrame:
    """Per parameter key: occurrences, non-null values per slot, dominant slot and first six event names."""
    entries = events.select("event_name", F.inline("event_params"))
    agg = entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("occurrences"),
        *[F.count_if(F.col(f"value.{slot}").isNotNull()).alias(f"n_{name}") for name, slot in SLOTS],
        F.collect_set("event_name").alias("names"),
    )
    # Ties go to string, then int, then double, then float: a larger priority wins among equal counts.
    candidates = F.array(*[F.struct(F.col(f"n_{name}").alias("n"), F.lit(len(SLOTS) - i).alias("p"), F.lit(name).alias("slot"))
                           for i, (name, _) in enumerate(SLOTS)])
    best = F.array_max(candidates)
    return agg.select(
        "key", "occurrences", "n_string", "n_int", "n_float", "n_double",
        F.when(best["n"] > 0, best["slot"]).alias("dominant_slot"),
        F.array_join(F.slice(F.array_sort("names"), 1, 6), ", ").alias("event_names"),
    )


def daily_revenue(events: DataFrame) -> DataFrame:
    """Purchases and purchase revenue per event day, days without a purchase included."""
    return events.groupBy(event_date().alias("day")).agg(
        F.count_if(_is_purchase()).alias("purchases"), _purchase_revenue().alias("revenue"))


def _top_pairs(events: DataFrame, a: Column, b: Column, names: tuple[str, str], n: int) -> DataFrame:
    counts = events.groupBy(a.alias(names[0]), b.alias(names[1])).agg(F.count_distinct("user_pseudo_id").alias("users"))
    order = Window.orderBy(F.desc("users"), F.asc_nulls_first(names[0]), F.asc_nulls_first(names[1]))
    # The ranking runs over distinct pairs only; the top-n filter becomes a window group limit.
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def first_touch_mix(events: DataFrame, n: int = 20) -> DataFrame:
    """Top first-touch source and medium pairs by distinct visitors."""
    return _top_pairs(events, F.col("traffic_source.source"), F.col("traffic_source.medium"), ("source", "medium"), n)


def device_country_mix(events: DataFrame, n: int = 20) -> DataFrame:
    """Top device category and country pairs by distinct visitors."""
    return _top_pairs(events, F.col("device.category"), F.col("geo.country"), ("device", "country"), n)


PLACEHOLDER_FIELDS = {
    "source": "traffic_source.source",
    "medium": "traffic_source.medium",
    "campaign": "traffic_source.name",
    "device": "device.category",
    "country": "geo.country",
}


def drop_placeholders(events: DataFrame) -> DataFrame:
    """Every distinct segment value with its usability under the three placeholder profiles."""
    members = F.array(*[F.struct(F.lit(f).alias("field"), F.col(path).alias("value")) for f, path in PLACEHOLDER_FIELDS.items()])
    values = events.select(F.inline(members)).distinct()
    v = F.col("value")
    return values.select("field", "value", usable_completeness(v).alias("usable_completeness"),
                         usable_products(v).alias("usable_products"), usable_signals(v).alias("usable_signals"))


def data_dictionary(events: DataFrame) -> DataFrame:
    """A readable dictionary of the export: overview facts, event names and parameter keys with slots."""
    overview = profile_overview(events)
    facts = overview.select(F.inline(F.array(
        F.struct(F.lit("Date range").alias("item"), F.concat_ws(" to ", F.col("first_day").cast("string"), F.col("last_day").cast("string")).alias("description")),
        F.struct(F.lit("Events").alias("item"), F.format_number("events", 0).alias("description")),
        F.struct(F.lit("Users").alias("item"), F.format_number("users", 0).alias("description")),
        F.struct(F.lit("Purchase events").alias("item"), F.format_number("purchases", 0).alias("description")),
        F.struct(F.lit("Purchase revenue").alias("item"), F.format_number("revenue", 2).alias("description")),
    ))).select(F.lit("overview").alias("section"), F.lit(0).alias("position"), "item", "description")
    names = event_inventory(events).select(
        F.lit("event_names").alias("section"), F.col("rank").alias("position"), F.col("event_name").alias("item"),
        F.format_string("%s events from %s users", F.format_number("events", 0), F.format_number("users", 0)).alias("description"))
    params = param_inventory(events).select(
        F.lit("parameters").alias("section"), F.lit(0).alias("position"), F.col("key").alias("item"),
        F.format_string("%s occurrences; mostly %s (string %d, int %d, float %d, double %d); seen on %s",
                        F.format_number("occurrences", 0), F.coalesce("dominant_slot", F.lit("empty")),
                        "n_string", "n_int", "n_float", "n_double", "event_names").alias("description"))
    return facts.unionByName(names).unionByName(params)


# Reference SQL (DuckDB) of the profiling operators, used by the tests; reads the ga_events view.
_REVENUE_SQL = ("round(CAST(coalesce(sum(CAST(coalesce(ecommerce.purchase_revenue, 0) AS DECIMAL(38, 9))) "
                "FILTER (WHERE event_name = 'purchase'), 0) AS DOUBLE), 2)")

PROFILE_OVERVIEW_SQL = f"""
SELECT min(try_strptime(event_date, '%Y%m%d')::DATE) AS first_day, max(try_strptime(event_date, '%Y%m%d')::DATE) AS last_day,
  count(*) AS events, count(DISTINCT user_pseudo_id) AS users,
  count(*) FILTER (WHERE event_name = 'purchase') AS purchases, {_REVENUE_SQL} AS revenue
FROM ga_events
"""

EVENT_INVENTORY_SQL = """
SELECT event_name, count(*) AS events, count(DISTINCT user_pseudo_id) AS users,
  row_number() OVER (ORDER BY count(*) DESC, event_name) AS rank
FROM ga_events GROUP BY event_name
"""

PARAM_INVENTORY_SQL = """
WITH e AS (SELECT event_name, unnest(event_params) AS p FROM ga_events),
a AS (
  SELECT p.key AS key, count(*) AS occurrences,
    count(p.value.string_value) AS n_string, count(p.value.int_value) AS n_int,
    count(p.value.float_value) AS n_float, count(p.value.double_value) AS n_double,
    list_sort(list_distinct(list(event_name))) AS names
  FROM e GROUP BY p.key
)
SELECT key, occurrences, n_string, n_int, n_float, n_double,
  CASE WHEN greatest(n_string, n_int, n_float, n_double) = 0 THEN NULL
       WHEN n_string = greatest(n_string, n_int, n_float, n_double) THEN 'string'
       WHEN n_int = greatest(n_string, n_int, n_float, n_double) THEN 'int'
       WHEN n_double = greatest(n_string, n_int, n_float, n_double) THEN 'double'
       ELSE 'float' END AS dominant_slot,
  array_to_string(names[1:6], ', ') AS event_names
FROM a
"""

DAILY_REVENUE_SQL = f"""
SELECT try_strptime(event_date, '%Y%m%d')::DATE AS day, count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
  {_REVENUE_SQL} AS revenue
FROM ga_events GROUP BY 1
"""


def _top_pairs_sql(a: str, b: str, na: str, nb: str) -> str:
    return f"""
SELECT * FROM (
  SELECT {a} AS {na}, {b} AS {nb}, count(DISTINCT user_pseudo_id) AS users,
    row_number() OVER (ORDER BY count(DISTINCT user_pseudo_id) DESC, {a} ASC NULLS FIRST, {b} ASC NULLS FIRST) AS rank
  FROM ga_events GROUP BY 1, 2
) WHERE rank <= 20
"""


FIRST_TOUCH_MIX_SQL = _top_pairs_sql("traffic_source.source", "traffic_source.medium", "source", "medium")
DEVICE_COUNTRY_MIX_SQL = _top_pairs_sql("device.category", "geo.country", "device", "country")

DROP_PLACEHOLDERS_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM (
    SELECT 'source' AS field, traffic_source.source AS value FROM ga_events
    UNION ALL SELECT 'medium', traffic_source.medium FROM ga_events
    UNION ALL SELECT 'campaign', traffic_source.name FROM ga_events
    UNION ALL SELECT 'device', device.category FROM ga_events
    UNION ALL SELECT 'country', geo.country FROM ga_events)
)
SELECT field, value,
  coalesce(trim(value, ' ') NOT IN ('', '<Other>', '(not set)', '(data deleted)'), false) AS usable_completeness,
  coalesce(value NOT IN ('', '<Other>', '(not set)', '(data deleted)'), false) AS usable_products,
  coalesce(value NOT IN ('', '<Other>', '(not set)', '(data deleted)', '(none) / (none)', '<Other> / <Other>')
    AND NOT contains(value, '<Other>') AND NOT contains(value, '(data deleted)'), false) AS usable_signals
FROM v
"""
