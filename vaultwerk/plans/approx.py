"""Approximate aggregates: distinct customers, refund quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwerk.model import FACT_RETURNS, ORDER_SOURCE
from vaultwerk.plans.build import ShopBuild
from vaultwerk.sources.extracts import ShopInputs

# A theta sketch is exact up to 2^14 distinct values; beyond, its relative
# standard error is 1 / sqrt(2^14) = 0.8 %.
THETA_LOG_ENTRIES = 14
# Rank accuracy of the quantile sketch: 1 / 10,000 of the group's rows.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct ordering customers per month from one theta sketch per month."""
    orders = (
        ShopInputs(spark, sf_dir)
        .extract(ORDER_SOURCE)
        .filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select(F.trunc("order_date", "month").alias("month"), "customer_id")
    )
    sketch = F.theta_sketch_agg("customer_id", THETA_LOG_ENTRIES)
    return orders.groupBy("month").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("customers"))


def approx_refund_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of refunds per product category from
    a mergeable quantile sketch; every value returned is an actual refund."""
    returns = ShopBuild.from_folder(spark, sf_dir).current(FACT_RETURNS, "refund_amount", "category")
    current = returns.filter(F.col("refund_amount").isNotNull())
    out = current.groupBy("category").agg(
        F.count("*").alias("refunds"),
        F.percentile_approx("refund_amount", list(QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )
    return out.select(
        "category", "refunds", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_products(spark: SparkSession, sf_dir: str, share: float = 0.01) -> DataFrame:
    """Products on more than ``share`` of all valid order rows.

    Counts per product are combined map-side before the shuffle, so the
    heaviest product costs one row per task; the total is a scalar
    subquery, not a join.
    """
    orders = ShopInputs(spark, sf_dir).extract(ORDER_SOURCE).filter(F.col("order_id").isNotNull())
    counts = orders.groupBy("product_id").agg(F.count("*").alias("rows"))
    total = orders.select(F.count("*")).scalar()
    return counts.filter(F.col("rows") > F.lit(share) * total).select("product_id", "rows")
