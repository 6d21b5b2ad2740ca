"""Declared schemas of the raw inputs.

Reading with a declared schema skips inference, keeps the nested layout stable across files and lets
the Parquet reader prune nested fields that a query does not use.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("float_value", T.DoubleType()),
    T.StructField("double_value", T.DoubleType()),
])

ITEM = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("item_revenue", T.DoubleType()),
    T.StructField("item_brand", T.StringType()),
    T.StructField("item_variant", T.StringType()),
])

GA_EVENTS = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("event_params", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", PARAM_VALUE),
    ]))),
    T.StructField("traffic_source", T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("device", T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("language", T.StringType()),
    ])),
    T.StructField("geo", T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
    ])),
    T.StructField("ecommerce", T.StructType([
        T.StructField("transaction_id", T.StringType()),
        T.StructField("purchase_revenue", T.DoubleType()),
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("unique_items", T.LongType()),
        T.StructField("shipping_value", T.DoubleType()),
        T.StructField("tax_value", T.DoubleType()),
    ])),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("event_previous_timestamp", T.LongType()),
    T.StructField("event_server_timestamp_offset", T.LongType()),
    T.StructField("event_bundle_sequence_id", T.LongType()),
    T.StructField("user_first_touch_timestamp", T.LongType()),
    T.StructField("platform", T.StringType()),
])

BRIEF_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("week_start", T.DateType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("reply_text", T.StringType()),
    T.StructField("latency_s", T.DoubleType()),
    T.StructField("prompt_tokens", T.LongType()),
    T.StructField("completion_tokens", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("week_text", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("direction", T.StringType()),
])

CALENDAR_DAYS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("event_name", T.StringType()),
])

WEEKLY_HISTORY = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("week_start", T.DateType()),
    T.StructField("run_no", T.LongType()),
    T.StructField("stored_at", T.TimestampType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("dimension_value", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in (
        "days_in_data", "users", "new_users", "sessions", "engaged_sessions", "sessions_with_product_view",
        "sessions_with_add_to_cart", "sessions_with_checkout", "converting_sessions", "transactions")],
    T.StructField("revenue", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "ga_events": GA_EVENTS,
    "brief_replies": BRIEF_REPLIES,
    "lookup_requests": LOOKUP_REQUESTS,
    "calendar_days": CALENDAR_DAYS,
    "weekly_history": WEEKLY_HISTORY,
}
