"""Streaming jobs over the arriving export.

Rows may arrive in any order and however late. Appending jobs (landing the raw rows, the order fact table) use the
file sink, whose commit log makes every micro-batch land exactly once across restarts. Aggregating jobs (daily
revenue, product funnel, visits, abandoned carts) store each micro-batch's mergeable partial aggregates in a folder of their own, and
reading the table merges them. No state is kept between batches, so no row is ever too late. Once many batches have
gathered, their merged partials are stored as one. Progress lies in the checkpoint folder, so a restarted job
continues where it stopped; a batch that is repeated then counts once.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekscope.functions.numeric import MONEY_SUM_TYPE
from weekscope.operators import carts, marts
from weekscope.operators import events as ev
from weekscope.operators import sessions as se
from weekscope.sources.readers import table_path
from weekscope.sources.schemas import GA_EVENTS
from weekscope.storage import dataset_store


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The export as a stream, with the declared schema.

    ``source`` is a folder that receives export files, or a single file (read through a one-file
    pattern, since the file source lists folders and patterns).
    """
    path = source if _is_dir(spark, source) else source[:-1] + "[" + source[-1] + "]"
    reader = spark.readStream.schema(GA_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = os.path.join(dataset_store(spark, data_dir), "streams", name)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def _run(writer, wait: bool = True):
    query = writer.trigger(availableNow=True).start()
    if wait:
        query.awaitTermination()
    return query


def spread_by_date(events: DataFrame) -> DataFrame:
    """Deals out rows so that each task gets few dates and a bounded share of the rows, however large the files are.

    A task sorts its rows by date before it writes them, so its memory grows with its share.
    """
    share = F.pmod(F.xxhash64("user_pseudo_id", "event_timestamp"), F.lit(8))
    return events.withColumn("_share", share).hint("rebalance", 200, F.col("event_date"), F.col("_share")).drop("_share")


def ingest_events(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Lands every arriving row once, unchanged, in a table partitioned by ``event_date``."""
    stream = spread_by_date(event_stream(spark, source, files_per_batch))
    _run(stream.writeStream.format("parquet").partitionBy("event_date").option("checkpointLocation", checkpoint).option("path", out))
    return spark.read.schema(GA_EVENTS).parquet(out)


def append_transactions(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Appends each arriving purchase event to the order fact table."""
    facts = ev.fct_transactions(event_stream(spark, source, files_per_batch))
    _run(facts.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out))
    return spark.read.schema(facts.schema).parquet(out)


Partials = Callable[[DataFrame], DataFrame]
COMPACT_AFTER = 50


def _partial_folders(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """The batch number and folder of each stored part of a table, without those that a merged part covers."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root) if fs.exists(s.getPath().suffix("/_SUCCESS"))] if fs.exists(root) else []
    merged = max((name for name in names if "-merged-" in name), default="")
    covered = int(merged.split("-")[0]) if merged else -1
    batches = {int(name.split("-")[0]): name for name in sorted(names) if "-merged-" not in name}  # one attempt of each
    parts = [(covered, merged)] * bool(merged) + [(batch, name) for batch, name in batches.items() if batch > covered]
    return [(batch, os.path.join(table, name)) for batch, name in parts]


def _maintain(stream: DataFrame, partials: Partials, merge: Partials, table: str, checkpoint: str) -> DataFrame:
    """Stores the partials of all rows that have arrived since the last run, and returns those of all runs merged."""
    spark = stream.sparkSession

    def store(batch: DataFrame, number: int) -> None:
        partials(batch).write.parquet(os.path.join(table, f"{number:012d}-batch-{uuid.uuid4().hex[:8]}"))

    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store))
    parts = _partial_folders(spark, table)
    if not parts:
        return merge(partials(spark.createDataFrame([], GA_EVENTS)))
    merged = merge(spark.read.parquet(*(folder for _, folder in parts)))
    if len(parts) > COMPACT_AFTER:
        folder = os.path.join(table, f"{parts[-1][0]:012d}-merged-{uuid.uuid4().hex[:8]}")
        merged.write.parquet(folder)
        merged = spark.read.parquet(folder)
    return merged


def daily_revenue(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Purchases and purchase revenue per event day, kept current as rows arrive."""
    purchase = F.col("event_name") == "purchase"
    revenue = F.when(purchase, F.coalesce(F.col("ecommerce.purchase_revenue"), F.lit(0.0))).otherwise(F.lit(0.0))

    def partials(events: DataFrame) -> DataFrame:
        return events.groupBy(ev.event_date().alias("day")).agg(F.count_if(purchase).alias("purchases"), F.sum(revenue.cast(MONEY_SUM_TYPE)).alias("revenue_dec"))

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("day").agg(F.sum("purchases").alias("purchases"), F.sum("revenue_dec").cast("decimal(38,9)").alias("revenue_dec"))

    days = _maintain(event_stream(spark, source, files_per_batch), partials, merge, table, checkpoint)
    return days.select("day", "purchases", F.round("revenue_dec", 2).cast("double").alias("revenue"))


def product_daily(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """The product funnel per day and product, kept current as rows arrive."""
    keys = ["date", *marts.PRODUCT_KEYS]

    def partials(events: DataFrame) -> DataFrame:
        return marts.product_lines(events).groupBy(*keys).agg(*marts.product_partials())

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys).agg(*(F.sum(c).cast(t).alias(c) for c, t in parts.dtypes if c not in keys))

    return marts.finish_products(_maintain(event_stream(spark, source, files_per_batch), partials, merge, table, checkpoint))


def visits(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """The visit table; late rows correct the visits that they belong to."""

    def partials(events: DataFrame) -> DataFrame:
        return se.visit_events(events).groupBy(*se.VISIT_KEYS).agg(*se.visit_partials())

    def merge(parts: DataFrame) -> DataFrame:
        merged = se.merge_visit_partials(parts)
        return merged.select(*(F.col(c).cast(t).alias(c) for c, t in parts.dtypes))

    return se.finish_visits(_maintain(event_stream(spark, source, files_per_batch), partials, merge, table, checkpoint))


def abandoned_carts(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None, wait_hours: int = 24) -> DataFrame:
    """Carts left without an order for ``wait_hours``, so that visitors can be reminded.

    A late order withdraws a cart and a late addition changes it. Open carts are part of the stored table.
    """
    stream = event_stream(spark, source, files_per_batch)
    return carts.abandoned_carts(_maintain(stream, carts.cart_partials, carts.merge_cart_partials, table, checkpoint), wait_hours)


def run_stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = stream_paths(spark, data_dir, "ingest_events")
    return ingest_events(spark, table_path(data_dir, "ga_events"), out, ck)


def run_stream_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = stream_paths(spark, data_dir, "transactions")
    return append_transactions(spark, table_path(data_dir, "ga_events"), out, ck).select(
        "transaction_date", "transaction_ts", "user_pseudo_id", "transaction_id", "revenue")


def run_stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = stream_paths(spark, data_dir, "daily_revenue")
    return daily_revenue(spark, table_path(data_dir, "ga_events"), out, ck)


def run_stream_product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = stream_paths(spark, data_dir, "product_daily")
    return product_daily(spark, table_path(data_dir, "ga_events"), out, ck)


def run_stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = stream_paths(spark, data_dir, "sessions")
    return visits(spark, table_path(data_dir, "ga_events"), out, ck).select(
        "session_key", "user_pseudo_id", "session_date", "events", "transactions", "revenue", "source")


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = stream_paths(spark, data_dir, "abandoned_carts")
    return abandoned_carts(spark, table_path(data_dir, "ga_events"), out, ck)
