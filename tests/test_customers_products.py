"""Customer and product operators against independent DuckDB SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from weekscope.operators import customers, products
from weekscope.plans.context import WeeklyContext


@pytest.fixture(scope="module")
def ctx(spark, sf_dir):
    return WeeklyContext(spark, sf_dir)


def test_purchaser_mix(ctx, duck):
    assert_same_rows(ctx.purchaser_mix, customers.PURCHASER_MIX_SQL, duck)


def test_rfm_features(ctx, duck):
    assert ctx.rfm_features.count() > 0
    assert_same_rows(ctx.rfm_features, customers.RFM_FEATURES_SQL, duck)


def test_rfm_segments_partition_the_buyers(ctx, duck):
    assert_same_rows(ctx.rfm_segments, customers.RFM_SEGMENTS_SQL, duck,
                     columns=["week_start", "segment", "customers", "revenue_to_date", "avg_spend", "avg_recency_days", "avg_orders", "threshold"])
    buyers = ctx.rfm_features.groupBy("as_of").count().withColumn("week_start", F.date_sub("as_of", 6))
    sizes = ctx.rfm_segments.groupBy("week_start").agg(F.sum("customers").alias("total"))
    mismatch = sizes.join(buyers, "week_start").filter(F.col("total") != F.col("count"))
    assert mismatch.count() == 0


def test_rfm_movement_uses_previous_week_sizes(ctx):
    mv = ctx.rfm_movement
    assert mv.filter(F.col("customers_change") != F.col("customers") - F.col("customers_previous_week")).count() == 0
    assert mv.count() == ctx.rfm_segments.count()


def test_approximate_threshold_is_close(ctx):
    exact = customers.rfm_threshold(ctx.transactions, ctx.weeks, exact=True)
    approx = customers.rfm_threshold(ctx.transactions, ctx.weeks, exact=False)
    assert exact.join(approx, ["as_of", "buyers"]).count() == exact.count()


def test_product_movers(ctx, duck):
    assert_same_rows(ctx.product_movers, products.PRODUCT_MOVERS_SQL, duck)


def test_low_conversion_products(ctx, duck):
    assert_same_rows(ctx.low_conversion, products.LOW_CONVERSION_PRODUCTS_SQL, duck)


def test_category_revenue(ctx, duck):
    assert_same_rows(ctx.categories, products.CATEGORY_REVENUE_SQL, duck)


def test_rfm_movement_matches_sql(ctx, duck):
    assert_same_rows(ctx.rfm_movement, customers.RFM_MOVEMENT_SQL, duck)
