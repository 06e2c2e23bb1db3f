"""Queries on facts move each order or return row by its key once, for link and satellite together."""

import pytest

from tests.compare import moved_columns, moves
from vaultwerk.model import FACT_ORDERS, FACT_RETURNS
from vaultwerk.plans import approx, reports, tables
from vaultwerk.plans.build import ShopBuild

CURRENT = {
    "active_customers_by_month": reports.active_customers_by_month,
    "return_rate_by_category": reports.return_rate_by_category,
    "approx_refund_quantiles": approx.approx_refund_quantiles,
    "monthly_revenue_by_category": reports.monthly_revenue_by_category,
    "net_revenue_by_month": reports.net_revenue_by_month,
    "top_products_by_revenue": reports.top_products_by_revenue,
    "customer_revenue": reports.customer_revenue,
    "duplicate_grain_check": tables.duplicate_grain_check,
}


@pytest.fixture
def no_small_tables(spark):
    """Spark takes every table for too large to broadcast unless it is told otherwise."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name", CURRENT)
def test_current_facts_are_built_from_latest_states(spark, small_dir, no_small_tables, name):
    found = CURRENT[name](spark, small_dir)
    # Link tuples would be moved by their text, customers' names and addresses along with the orders.
    assert not moved_columns(found) & {"_text", "customer_name", "email"}
    # Once by their own key, not again to look up customers and products.
    assert len([m for m in moves(found) if {"customer_id", "product_id"} <= m]) <= 1


@pytest.mark.parametrize("fact", [FACT_ORDERS, FACT_RETURNS], ids=lambda f: f.name)
def test_facts_get_link_and_satellite_from_one_move(spark, small_dir, fact):
    assert "_text" not in moved_columns(ShopBuild.from_folder(spark, small_dir).fact_timelines(fact))


def test_orders_for_pairing_products_are_moved_once(spark, small_dir):
    orders = reports.current_orders(ShopBuild.from_folder(spark, small_dir))
    assert not moved_columns(orders) & {"_text", "customer_name", "email"}
