"""Jobs that build the event-level tables and the seven model tables."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekscope.operators import events as ev
from weekscope.operators import marts
from weekscope.operators import sessions as se
from weekscope.plans.context import WeeklyContext
from weekscope.sources.readers import scan_events
from weekscope.sources.sinks import current_version, write_table
from weekscope.storage import dataset_store, input_fingerprint, listed_files

MODEL_TABLES = ["sessions", "fct_transactions", "dim_users", "daily_metrics", "product_daily",
                "field_completeness", "weekly_dimensions"]
FROM_EVENTS = {"sessions", "fct_transactions", "product_daily"}
# The marts the weekly layer reads.
WEEKLY_MARTS = ["weekly_dimensions", "product_daily", "field_completeness", "fct_transactions"]


def marts_path(spark: SparkSession, data_dir: str, table: str) -> str:
    return os.path.join(dataset_store(spark, data_dir), "marts", table)


def run_load_events_window(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Raw events of an inclusive ``yyyyMMdd`` range (all when unbounded), read with the declared schema."""
    return scan_events(spark, data_dir, start, end)


def run_extract_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.extract_params(scan_events(spark, data_dir))


def run_flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.flatten_events(scan_events(spark, data_dir))


def run_session_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.session_attribution(scan_events(spark, data_dir))


def run_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.landing_pages(scan_events(spark, data_dir))


def run_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.session_funnel(scan_events(spark, data_dir))


def build_table(ctx: WeeklyContext, table: str) -> DataFrame:
    """One model table from the context's events."""
    builders = {
        "sessions": lambda: ctx.sessions,
        "fct_transactions": lambda: ctx.transactions,
        "dim_users": lambda: marts.dim_users(ctx.sessions),
        "daily_metrics": lambda: marts.daily_metrics(ctx.sessions),
        "product_daily": lambda: ctx.product_daily,
        "field_completeness": lambda: ctx.completeness,
        "weekly_dimensions": lambda: ctx.weekly,
    }
    return builders[table]()


def _write_model(spark: SparkSession, data_dir: str, table: str, ctx: WeeklyContext | None = None) -> DataFrame:
    ctx = ctx or WeeklyContext(spark, data_dir)
    return write_table(build_table(ctx, table), marts_path(spark, data_dir, table))


def run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the visit table (replacing the previous one) and returns it."""
    return _write_model(spark, data_dir, "sessions")


def run_fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_model(spark, data_dir, "fct_transactions")


def run_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_model(spark, data_dir, "dim_users")


def run_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_model(spark, data_dir, "daily_metrics")


def run_product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_model(spark, data_dir, "product_daily")


def run_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_model(spark, data_dir, "field_completeness")


def run_weekly_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_model(spark, data_dir, "weekly_dimensions")


def run_weekly_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return WeeklyContext(spark, data_dir).weekly_products


def run_approx_weekly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.approx_weekly_users(WeeklyContext(spark, data_dir).sessions)




def bytes_read(spark: SparkSession, df: DataFrame) -> int:
    """Total size of the files a DataFrame scans (after partition pruning)."""
    jvm = spark.sparkContext._jvm
    wanted = {jvm.org.apache.hadoop.fs.Path(f).toUri().getPath() for f in df.inputFiles()}
    files = listed_files(spark, sorted({os.path.dirname(p) for p in wanted}))
    return sum(files.get(p, (0, 0))[0] for p in wanted)


def stored_marts(ctx: WeeklyContext, out_dir: str | None = None) -> str:
    """Where the model tables of this date range and of the export's present files are stored.

    Tables of another range, or of an export that has changed since, lie elsewhere and are never taken for these.
    """
    root = out_dir or os.path.join(dataset_store(ctx.spark, ctx.data_dir), "marts")
    return os.path.join(root, f"{ctx.start or 'first'}-{ctx.end or 'last'}-{input_fingerprint(ctx.events)}")


def build_models(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Rebuilds the seven model tables in dependency order; one row per table with rows, seconds and bytes.

    Visits are built first and materialized, so the four tables that read them never rescan the export.
    ``bytes_read`` is the size of the files each table's plan scans (the export or the materialized visits).
    """
    ctx = WeeklyContext(spark, data_dir, start, end, reuse_marts=False)
    root = stored_marts(ctx, out_dir)
    rows = []
    for table in MODEL_TABLES:
        began = time.time()
        df = build_table(ctx, table)
        # Tables built straight from the export count the export files they scan.
        scanned = bytes_read(spark, ctx.events if table in FROM_EVENTS else df)
        written = write_table(df, os.path.join(root, table))
        rows.append((table, written.count(), round(time.time() - began, 3), scanned))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, seconds double, bytes_read bigint")


def run_build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_models(spark, data_dir).select("table_name", "row_count")


def refresh_marts(spark: SparkSession, data_dir: str, refresh: bool = False, out_dir: str | None = None) -> tuple[dict, DataFrame]:
    """The four weekly marts: stored copies are reused unless missing or ``refresh`` is set.

    A mart counts as stored only when a version's write finished (``_SUCCESS`` present), so a run
    stopped halfway resumes by rebuilding exactly the marts it had not finished.
    """
    ctx = WeeklyContext(spark, data_dir, reuse_marts=not refresh)
    root = stored_marts(ctx, out_dir)
    tables, rows = {}, []
    for mart in WEEKLY_MARTS:
        path = os.path.join(root, mart)
        stored = current_version(spark, path)
        rebuilt = refresh or stored is None
        if rebuilt:
            df = write_table(build_table(ctx, mart), path)
        else:
            df = spark.read.parquet(stored)
        for c, t in df.dtypes:
            if c in ("date", "week_start", "transaction_date") and t != "date":
                df = df.withColumn(c, F.to_date(c))
        tables[mart] = df
        rows.append((mart, df.count(), rebuilt))
    return tables, spark.createDataFrame(rows, "mart string, row_count bigint, rebuilt boolean")


def run_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_marts(spark, data_dir)[1]
