"""Queries that plain SQL can state, compared with DuckDB on the smallest
tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from tests.compare import duck_rows, same_rows
from vaultwerk.plans import approx, oracle, pipeline, quality, tables

CASES = [
    (quality.quarantine_report, oracle.QUARANTINE_REPORT_SQL),
    (quality.orphan_report, oracle.ORPHAN_REPORT_SQL),
    (quality.late_orders, oracle.LATE_ORDERS_SQL),
    (tables.hub_customer, oracle.HUB_CUSTOMER_SQL),
    (tables.hub_product, oracle.HUB_PRODUCT_SQL),
    (tables.hub_order, oracle.HUB_ORDER_SQL),
    (tables.link_order, oracle.LINK_ORDER_SQL),
    (tables.link_return, oracle.LINK_RETURN_SQL),
    (tables.mask_customer_pii, oracle.MASKED_CUSTOMERS_SQL),
    (pipeline.nullify_subjects, oracle.NULLIFIED_CUSTOMERS_SQL),
    (quality.latest_customers, oracle.LATEST_CUSTOMERS_SQL),
    (quality.early_returns, oracle.EARLY_RETURNS_SQL),
    (quality.price_history, oracle.PRICE_HISTORY_SQL),
    (approx.approx_top_products, oracle.HEAVY_PRODUCTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    df = query(spark, path)
    cols, rows = duck_rows(path, sql)
    assert df.columns == cols
    same_rows(df.collect(), rows, cols)
