"""Reports against plain Python over the collected facts and extracts."""

from collections import defaultdict

from tests.compare import moved_columns, moves, plan_text
from vaultwerk.model import FACT_ORDERS, HUBS, LINKS, ORDER_SOURCE, SATELLITES
from vaultwerk.plans import approx, quality, reports, tables
from vaultwerk.plans.build import ShopBuild
from vaultwerk.session import scratch_path
from vaultwerk.sources.extracts import ShopInputs


def test_unpriced_lines_add_no_units(spark, odd_dir):
    expected = defaultdict(lambda: [0, 0, 0.0])
    facts = ShopBuild.from_folder(spark, odd_dir).fact(FACT_ORDERS).filter("is_current").collect()
    assert any(r.price is None and r.quantity for r in facts)
    for r in facts:
        expected[r.category][0] += 1
        if r.price is not None and r.quantity is not None:
            expected[r.category][1] += r.quantity
            expected[r.category][2] += r.quantity * r.price
    for r in reports.revenue_by_category(spark, odd_dir).collect():
        lines, units, revenue = expected.pop(r.category)
        assert (r.order_lines, r.units or 0) == (lines, units) and abs((r.revenue or 0) - revenue) < 1e-6 * max(1, revenue)
    assert not expected


def test_changes_lead_from_one_load_to_the_next(spark, small_dir):
    def current(upto):
        rows = ShopBuild.from_folder(spark, small_dir, upto).fact(FACT_ORDERS).filter("is_current").collect()
        return {(r.order_id, r.customer_id, r.product_id): r.record_hk for r in rows}

    before, after = current(3), current(6)
    changes = reports.fact_orders_changes(spark, small_dir, 3, 6).collect()
    for r in changes:
        key = (r.order_id, r.customer_id, r.product_id)
        assert (r.change == "insert") == (key not in before) and before.get(key) != r.record_hk
        before[key] = r.record_hk
    assert changes and before == after


def test_links_against_hubs(spark, odd_dir):
    build = ShopBuild.from_folder(spark, odd_dir)
    hubs = {h.key: {r[0] for r in build.hub(h).select(h.key).collect()} for h in HUBS}
    expected = set()
    for link in LINKS:
        rows = build.link(link).collect()
        for member in set(link.members) & set(hubs):
            values = [r[member] for r in rows]
            missing = sum(v is not None and v not in hubs[member] for v in values)
            expected.add((link.name, member, len(rows), values.count(None), missing))
    found = quality.link_hub_integrity(spark, odd_dir)
    assert {tuple(r) for r in found.select("link_name", "member", "link_rows", "null_members", "missing_in_hub").collect()} == expected


def test_small_months_are_counted_exactly(spark, small_dir):
    months = defaultdict(set)
    for r in ShopInputs(spark, small_dir).extract(ORDER_SOURCE).collect():
        if None not in (r.order_id, r.customer_id, r.order_date):
            months[r.order_date.replace(day=1)].add(r.customer_id)
    found = approx.approx_active_customers(spark, small_dir)
    assert {r.month: r.customers for r in found.collect()} == {m: len(c) for m, c in months.items()}


def test_orphans_are_looked_up_once_per_key(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        moved = moves(quality.orphan_report(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert any("customer_id" in columns for columns in moved)
    # Single order rows name both; counts per key name one.
    assert not any({"customer_id", "product_id"} <= columns for columns in moved)


def test_changes_are_counted_from_one_pass_per_satellite(spark, small_dir):
    assert plan_text(tables.change_detection(spark, small_dir)).count(") Scan parquet") == len(SATELLITES)


def test_customer_versions_are_not_numbered_for_orders(spark, small_dir):
    moved = moved_columns(reports.orders_with_customer_version(spark, small_dir))
    assert "customer_id" in moved and "_bucket" not in moved
