"""Keeps the model tables up to date day by day, without rebuilding them from the whole export.

Visits are stored as sums that further events can be added to. A new day's events are summed up by visit, and the
visits that they continue are looked up among the stored ones, so only the dates of those visits change. All other
tables follow from the stored visits, or from the new events alone.
"""

from __future__ import annotations

import copy
import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekscope.operators import events as ev
from weekscope.operators import marts
from weekscope.operators import sessions as se
from weekscope.sources.parts import PartStore, State, input_files
from weekscope.sources.readers import scan_events
from weekscope.sources.schemas import GA_EVENTS
from weekscope.storage import dataset_store

DATE_OF = {"sessions": "session_date", "fct_transactions": "transaction_date", "daily_metrics": "date", "product_daily": "date", "weekly_dimensions": "week_start"}
MODEL_TABLES = [*DATE_OF, "dim_users", "field_completeness"]
_VISITS = "visit_sums"


def _monday(day: str) -> str:
    date = dt.date.fromisoformat(day)
    return str(date - dt.timedelta(days=date.weekday()))


def _week(monday: str) -> set[str]:
    return {str(dt.date.fromisoformat(monday) + dt.timedelta(days=i)) for i in range(7)}


def visit_sums(events: DataFrame) -> DataFrame:
    """One row per visit of sums that can be merged with those of other days."""
    return se.visit_events(events).groupBy(*se.VISIT_KEYS).agg(*se.visit_partials())


class DailyMarts:
    """The seven model tables of an export, stored once for each day that they were brought up to."""

    def __init__(self, spark: SparkSession, data_dir: str, path: str | None = None):
        self.spark, self.data_dir = spark, data_dir
        self.store = PartStore(spark, path or os.path.join(dataset_store(spark, data_dir), "daily-marts"))
        self.events = scan_events(spark, data_dir)
        self.files = input_files(self.events)
        nothing = spark.createDataFrame([], GA_EVENTS)
        visits = visit_sums(nothing)
        self.schemas = {_VISITS: visits.schema} | {t: df.schema for t, df in self._tables(visits, nothing).items()}

    def _tables(self, visits: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
        sessions, products = se.finish_visits(visits), marts.product_daily(events)
        return {
            "sessions": sessions, "fct_transactions": ev.fct_transactions(events), "daily_metrics": marts.daily_metrics(sessions), "product_daily": products,
            "weekly_dimensions": marts.weekly_dimensions(sessions), "dim_users": marts.dim_users(sessions), "field_completeness": marts.field_completeness(sessions, products),
        }

    def _still_right(self, state: State) -> bool:
        """Whether a stored state is right for the export as it is now.

        It is if no file that it was made from has changed, and files that came later hold later days only.
        """
        if not state.inputs.items() <= self.files.items():
            return False
        later = [path for path in self.files if path not in state.inputs]
        if not later:
            return True
        first = self.spark.read.schema(GA_EVENTS).parquet(*later).agg(F.min("event_date")).first()[0]
        return first is None or first > state.name

    def up_to(self, day: str) -> State:
        """The tables over all events up to ``day`` (``yyyyMMdd``), brought up to date first if need be."""
        stored = sorted((s for s in self.store.states() if s.name <= day and self._still_right(s)), key=lambda s: s.name)
        if stored and stored[-1].name == day:
            return stored[-1]
        before = stored[-1] if stored else State("")
        return self.store.commit(self._with_days(before, day))

    def _with_days(self, before: State, day: str) -> State:
        state = State(day, copy.copy(before.parts), self.files)
        new = scan_events(self.spark, self.data_dir, end=day).where(F.col("event_date") > before.name)
        store, read = self.store, lambda table, parts=None: self.store.read(state, table, self.schemas[table], parts)

        fresh = visit_sums(new)
        # Of the stored visits only keys and dates are read here; the sums are read for the dates found.
        continued = read(_VISITS).select("session_key", "p_date").join(fresh.select(F.col("session_key").alias("key")), F.expr("session_key <=> key"), "left_semi")
        dates = {str(r.p_date or "none") for r in continued.select("p_date").distinct().collect()}
        merged = se.merge_visit_partials(read(_VISITS, dates).unionByName(fresh))
        merged = merged.select(*(F.col(f.name).cast(f.dataType) for f in self.schemas[_VISITS]))
        dates = store.replace(state, _VISITS, merged, F.col("p_date"), dates)

        sessions = lambda parts=None: read("sessions", parts)
        dates = store.replace(state, "sessions", se.finish_visits(read(_VISITS, dates)), F.col("session_date"), dates)
        store.replace(state, "daily_metrics", marts.daily_metrics(sessions(dates)), F.col("date"), dates)
        weeks = {_monday(date) for date in dates if date != "none"} | ({"none"} & dates)
        days = set().union(*(_week(week) for week in weeks if week != "none"), {"none"} & dates)
        store.replace(state, "weekly_dimensions", marts.weekly_dimensions(sessions(days)), F.col("week_start"), weeks)
        store.replace(state, "fct_transactions", ev.fct_transactions(new), F.col("transaction_date"), set())
        store.replace(state, "product_daily", marts.product_daily(new), F.col("date"), set())
        store.replace(state, "dim_users", marts.dim_users(sessions()), None)
        store.replace(state, "field_completeness", marts.field_completeness(sessions(), read("product_daily")), None)
        return state

    def table(self, state: State, name: str) -> DataFrame:
        return self.store.read(state, name, self.schemas[name])


CHANGES = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("date", T.DateType()), T.StructField("rows_before", T.LongType()), T.StructField("rows_after", T.LongType())])


def update_marts_by_day(spark: SparkSession, data_dir: str, day: str | None = None, path: str | None = None) -> DataFrame:
    """Brings the model tables up to ``day`` (``yyyyMMdd``; default: the export's latest) and lists the dates that the day changed.

    One row per table and date with other rows than before the day, with the number of rows before and after. Days
    that were never taken in are taken in on the way. Taking in a day again changes nothing.
    """
    held = DailyMarts(spark, data_dir, path)
    days = held.events.select("event_date")
    day = day or days.agg(F.max("event_date")).first()[0]
    if day is None:
        return spark.createDataFrame([], CHANGES)
    earlier = days.where(F.col("event_date") < day).agg(F.max("event_date")).first()[0]
    before = (held.up_to(earlier) if earlier else State("")).parts
    after = held.up_to(day).parts
    none = ("", 0, "")
    rows = [(table, None if part == "none" else dt.date.fromisoformat(part), before.get((table, part), none)[1], after.get((table, part), none)[1])
            for table, part in sorted(before.keys() | after.keys())
            if table in DATE_OF and before.get((table, part), none)[1:] != after.get((table, part), none)[1:]]
    return spark.createDataFrame(rows, CHANGES)
