import datetime as dt

from pyspark.sql import functions as F

from tests.compare import moved_columns
from vaultwerk.model import DIM_CUSTOMER, FACT_ORDERS
from vaultwerk.plans import tables
from vaultwerk.plans.build import ShopBuild

OPEN = dt.datetime(9999, 12, 31)


def _check_intervals(rows, key):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[key], []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r.valid_from)
        assert sum(1 for v in versions if v.is_current) == 1
        assert versions[-1].is_current and versions[-1].valid_to == OPEN
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from
            assert a.record_hk != b.record_hk


def test_dimension_laws(spark, odd_dir):
    rows = tables.dim_customer(spark, odd_dir).collect()
    _check_intervals(rows, "customer_id")
    assert len({r.sk for r in rows}) == len(rows)


def test_surrogate_keys_are_stable(spark, small_dir):
    early = {(r.customer_id, r.valid_from): r.sk for r in ShopBuild.from_folder(spark, small_dir, upto=4).dimension(DIM_CUSTOMER).collect()}
    late = {(r.customer_id, r.valid_from): r.sk for r in ShopBuild.from_folder(spark, small_dir).dimension(DIM_CUSTOMER).collect()}
    assert early and all(late[k] == v for k, v in early.items())


def test_fact_versions_match_per_batch_rebuild(spark, small_dir):
    """The change-point build equals rebuilding the current fact at every batch."""
    full = ShopBuild.from_folder(spark, small_dir).fact(FACT_ORDERS)
    cols = list(FACT_ORDERS.record)
    full_rows = full.collect()
    _check_intervals(full_rows, "link_hk")
    for n in (1, 3, 5):
        at_n = ShopBuild.from_folder(spark, small_dir, upto=n).fact(FACT_ORDERS).filter("is_current")
        ts = spark.read.parquet(f"{small_dir}/load_batches.parquet").filter(F.col("batch_id") == n).first().load_ts
        from_full = {tuple(r[c] for c in cols) for r in full_rows if r.valid_from <= ts < r.valid_to}
        assert {tuple(r[c] for c in cols) for r in at_n.collect()} == from_full


def test_pit_has_keys_times_instants(spark, odd_dir):
    pit = tables.pit_customer(spark, odd_dir)
    keys = tables.hub_customer(spark, odd_dir).count()
    assert pit.count() == keys * 10
    early = pit.filter(F.col("ref_ts") == dt.datetime(2023, 12, 31)).filter(F.col("load_ts").isNotNull()).count()
    assert early == 0


def test_facts_move_rows_without_their_hashes(spark, small_dir):
    facts = ShopBuild.from_folder(spark, small_dir).fact(FACT_ORDERS, numbered=False)
    moved = moved_columns(facts)
    assert moved and not moved & {"link_hk", "record_hk", "hash_diff"}
