"""Readers for the raw export and its side tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekscope.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; tables without one are read as stored."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def scan_events(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Raw events whose ``event_date`` (``yyyyMMdd`` text) lies in ``[start, end]``, both optional.

    The comparison is on the stored text, so it prunes Parquet row groups by their statistics, and
    it prunes whole directories when the export is stored partitioned by ``event_date``.
    """
    events = read_table(spark, data_dir, "ga_events")
    if start is not None:
        events = events.filter(F.col("event_date") >= F.lit(start))
    if end is not None:
        events = events.filter(F.col("event_date") <= F.lit(end))
    return events
