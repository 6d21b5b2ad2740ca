"""Profiling jobs over the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekscope.operators import profiling
from weekscope.sources.readers import scan_events


def run_profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_overview(scan_events(spark, data_dir))


def run_event_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.event_inventory(scan_events(spark, data_dir))


def run_param_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.param_inventory(scan_events(spark, data_dir))


def run_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.daily_revenue(scan_events(spark, data_dir))


def run_first_touch_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.first_touch_mix(scan_events(spark, data_dir))


def run_device_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.device_country_mix(scan_events(spark, data_dir))


def run_drop_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.drop_placeholders(scan_events(spark, data_dir))


def run_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.data_dictionary(scan_events(spark, data_dir))
