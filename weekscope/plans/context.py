"""Shared intermediates of the weekly jobs, each built once per job run.

Visits are the one expensive aggregate over the raw export: they are materialized once (written to
the shared checkpoint folder), and every mart, KPI, signal and report reads the written copy. The
small per-week tables that many sections reuse (complete weeks, ranked signals) are materialized too,
so a report plan does not re-derive them once per section.
"""

from __future__ import annotations

import hashlib
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from weekscope.config import DEFAULT_RULES, Rules
from weekscope.operators import briefs, customers, grounding, history, kpis, marts, payload, products, signals, summaries
from weekscope.operators import events as ev
from weekscope.operators import sessions as se
from weekscope.sources.readers import read_table, scan_events
from weekscope.storage import cached_table, dataset_store, input_fingerprint, materialize


class WeeklyContext:
    """Lazily built marts and weekly tables of one event export (optionally one ``yyyyMMdd`` range).

    With ``reuse_marts`` (the default) the marts built from the raw export (visits, order facts,
    product days) are stored under a fingerprint of the export's files and the date range, and later
    jobs over the same, unchanged export read them instead of rescanning it.
    """

    def __init__(self, spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                 rules: Rules = DEFAULT_RULES, persist: bool = True, reuse_marts: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.start = start
        self.end = end
        self.rules = rules
        self.persist = persist
        self.reuse_marts = reuse_marts and persist

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.persist else df

    @cached_property
    def _mart_folder(self) -> str:
        key = f"{input_fingerprint(self.events)}-{self.start or ''}-{self.end or ''}"
        return os.path.join(dataset_store(self.spark, self.data_dir), "mart-cache", key)

    def _mart(self, name: str, build) -> DataFrame:
        """A mart built from the raw export, reused while the export is unchanged."""
        if not self.reuse_marts:
            return self._keep(build())
        return cached_table(self.spark, os.path.join(self._mart_folder, name), build)

    @cached_property
    def _rules_key(self) -> str:
        return hashlib.sha1(repr(self.rules).encode()).hexdigest()[:12]

    def _weekly_table(self, name: str, build, calendar: bool = False) -> DataFrame:
        """A weekly table, reused while the export, the rules and (if read) the calendar are unchanged."""
        if not self.reuse_marts:
            return self._keep(build())
        key = f"{name}-{self._rules_key}" + (f"-{input_fingerprint(self.calendar)}" if calendar else "")
        return cached_table(self.spark, os.path.join(self._mart_folder, key), build)

    # Raw inputs
    @cached_property
    def events(self) -> DataFrame:
        return scan_events(self.spark, self.data_dir, self.start, self.end)

    @cached_property
    def calendar(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "calendar_days")

    @cached_property
    def replies(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "brief_replies")

    @cached_property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "lookup_requests")

    # Marts
    @cached_property
    def sessions(self) -> DataFrame:
        return self._mart("sessions", lambda: se.sessions(self.events))

    @cached_property
    def transactions(self) -> DataFrame:
        return self._mart("fct_transactions", lambda: ev.fct_transactions(self.events))

    @cached_property
    def weekly(self) -> DataFrame:
        return self._mart("weekly_dimensions", lambda: marts.weekly_dimensions(self.sessions))

    @cached_property
    def rated(self) -> DataFrame:
        return kpis.kpi_rates(self.weekly)

    @cached_property
    def weeks(self) -> DataFrame:
        return self._keep(kpis.complete_weeks(self.weekly))

    @cached_property
    def product_daily(self) -> DataFrame:
        return self._mart("product_daily", lambda: marts.product_daily(self.events))

    @cached_property
    def weekly_products(self) -> DataFrame:
        return marts.weekly_products(self.product_daily)

    @cached_property
    def channel_visitors(self) -> DataFrame:
        return self._mart("channel_visitors", lambda: summaries.channel_visitors(self.sessions))

    @cached_property
    def weekly_order_values(self) -> DataFrame:
        return self._mart("weekly_order_values", lambda: summaries.weekly_order_values(self.transactions))

    @cached_property
    def completeness(self) -> DataFrame:
        return self._keep(marts.field_completeness(self.sessions, self.product_daily))

    # KPIs
    @cached_property
    def kpi_comparison(self) -> DataFrame:
        return kpis.kpi_comparison(self.rated, self.weeks)

    @cached_property
    def funnel_comparison(self) -> DataFrame:
        return kpis.funnel_comparison(self.rated, self.weeks)

    @cached_property
    def funnel_leak(self) -> DataFrame:
        return kpis.funnel_leak(self.rated, self.weeks)

    @cached_property
    def top_segments(self) -> DataFrame:
        return kpis.top_segments(self.rated, self.weeks)

    @cached_property
    def calendar_events(self) -> DataFrame:
        return kpis.calendar_events(self.weeks, self.calendar)

    @cached_property
    def quality_notes(self) -> DataFrame:
        return kpis.quality_notes(self.completeness, self.rules)

    # Signals
    @cached_property
    def eligible(self) -> DataFrame:
        return signals.eligible_segments(self.rated, self.weeks, self.rules)

    @cached_property
    def gapped(self) -> DataFrame:
        return signals.gap_vs_total(self.eligible, self.rated, self.weeks, self.rules)

    @cached_property
    def zscores(self) -> DataFrame:
        return signals.baseline_zscores(self.rated, self.weeks, self.rules)

    @cached_property
    def severities(self) -> DataFrame:
        return signals.signal_severity(self.gapped, self.zscores, self.rules)

    @cached_property
    def divergence(self) -> DataFrame:
        return signals.traffic_revenue_divergence(self.rated, self.weeks, self.rules)

    @cached_property
    def ranked(self) -> DataFrame:
        return self._weekly_table("ranked_signals", lambda: signals.rank_signals(self.severities, self.divergence, self.rules))

    @cached_property
    def top_signals(self) -> DataFrame:
        return signals.top_signals(self.ranked, self.rules)

    @cached_property
    def signal_counts(self) -> DataFrame:
        return signals.signal_counts(self.ranked)

    @cached_property
    def headlines(self) -> DataFrame:
        return signals.weekly_headline(self.top_signals, self.kpi_comparison, self.weeks)

    # Customers and products
    @cached_property
    def purchaser_mix(self) -> DataFrame:
        return customers.purchaser_mix(self.transactions, self.weeks)

    @cached_property
    def buyer_snapshots(self) -> DataFrame:
        return self._keep(customers.buyer_snapshots(self.transactions, self.weeks))

    @cached_property
    def rfm_features(self) -> DataFrame:
        return self._keep(customers.rfm_features(self.transactions, self.weeks, self.rules, snaps=self.buyer_snapshots))

    @cached_property
    def rfm_sizes(self) -> DataFrame:
        return self._keep(customers.segment_sizes(self.rfm_features))

    @cached_property
    def rfm_segments(self) -> DataFrame:
        return customers.rfm_segments(self.rfm_features, self.weeks, self.rfm_sizes)

    @cached_property
    def rfm_movement(self) -> DataFrame:
        return customers.rfm_movement(self.rfm_features, self.weeks, self.rfm_sizes)

    @cached_property
    def named_products(self) -> DataFrame:
        return self._keep(products.named_products(self.weekly_products, self.weeks))

    @cached_property
    def product_movers(self) -> DataFrame:
        return products.product_movers(self.weekly_products, self.weeks, self.rules, self.named_products)

    @cached_property
    def low_conversion(self) -> DataFrame:
        return products.low_conversion_products(self.weekly_products, self.weeks, self.rules, self.named_products)

    @cached_property
    def categories(self) -> DataFrame:
        return products.category_revenue(self.weekly_products, self.weeks, self.rules)

    # Report record and history
    @cached_property
    def payloads(self) -> DataFrame:
        return self._weekly_table("weekly_payloads", self._build_payloads, calendar=True)

    def _build_payloads(self) -> DataFrame:
        rfm = self.rfm_segments.join(self.rfm_movement.drop("customers"), ["week_start", "segment"], "left")
        return (payload.weekly_payload(
            self.weeks, self.kpi_comparison, self.funnel_comparison, self.funnel_leak, self.top_signals,
            self.signal_counts, self.top_segments, self.purchaser_mix, rfm, self.product_movers,
            self.low_conversion, self.categories, self.completeness, self.quality_notes, self.calendar_events))

    @cached_property
    def snapshots(self) -> DataFrame:
        return history.metric_snapshots(self.rated, self.rules)

    def run_rows(self, mode: str = "replay") -> DataFrame:
        return history.run_rows(self.kpi_comparison, self.signal_counts, self.headlines, self.weeks, mode)

    # Brief audit
    @cached_property
    def allowed(self) -> DataFrame:
        return self._keep(grounding.allowed_numbers(self.payloads))

    @cached_property
    def assessed(self) -> DataFrame:
        return self._keep(briefs.assess_replies(self.replies, self.allowed))

    @cached_property
    def resolved(self) -> DataFrame:
        return briefs.resolve_attempts(self.assessed)

    @cached_property
    def fallbacks(self) -> DataFrame:
        return briefs.fallback_briefs(self.payloads)

    @cached_property
    def scores(self) -> DataFrame:
        return briefs.score_briefs(self.resolved, self.payloads, self.fallbacks)
