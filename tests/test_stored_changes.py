"""What happens to a stored warehouse after its loads: corrections, purges, new sources, stops."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vaultwerk.model import FACT_CHECKOUTS, FACT_ORDERS, LINK_ORDER, PRODUCT_SOURCE, SAT_ORDER_DETAIL, SHOP, SHOP_WITH_DETAILS
from vaultwerk.operators.history import with_intervals
from vaultwerk.plans import pipeline
from vaultwerk.plans.build import ShopBuild
from vaultwerk.plans.warehouse import DuplicateGrain, Warehouse
from vaultwerk.session import scratch_path
from vaultwerk.sources.extracts import LoadCalendar, ShopInputs

BATCHES = 4


def inputs_upto(spark, folder, n=BATCHES):
    inputs = ShopInputs(spark, folder)
    inputs._calendar = LoadCalendar(inputs.calendar.upto(n))
    return inputs


def rows(df, *left_out):
    return sorted(map(str, df.select(*[c for c in df.columns if c not in left_out]).collect()))


def assert_equals_build(wh, inputs, model=SHOP):
    build = ShopBuild(wh.spark, inputs, BATCHES)
    for table in (*model.vault, *model.star):
        stored = wh.table(table.name)
        made = build.fact(table) if table in model.facts else build.dimension(table) if table in model.dimensions else None
        made = made if made is not None else build.satellite(table) if table in model.satellites else build.table(table.name)
        columns = [c for c in stored.columns if c not in ("sk", "batch_id")]
        assert rows(stored.select(*columns)) == rows(made.select(*columns)), table.name


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    """A loaded warehouse; tests that change it work on a copy under another root."""
    wh = Warehouse(spark, scratch_path(spark, "test-changes"), inputs_upto(spark, small_dir))
    wh.run()
    return wh


def copy(wh, model=SHOP):
    other, _ = wh.rewritten(scratch_path(wh.spark, "test-copy"), lambda name, df: df)
    return Warehouse(wh.spark, other.root, inputs_upto(wh.spark, wh.inputs.folder), model)


def test_a_corrected_delivery_gives_what_the_right_data_would(spark, loaded):
    wh = copy(loaded)
    first = wh.inputs.delivery(PRODUCT_SOURCE, 2)
    before = rows(wh.table("fact_orders"), "sk")
    wh.inputs.redeliver(PRODUCT_SOURCE, 2, first.filter("price is not null").withColumn("price", F.col("price") * 2))
    wh.replay(PRODUCT_SOURCE, 2)
    assert rows(wh.table("fact_orders"), "sk") != before
    assert_equals_build(wh, wh.inputs)
    for table in ("dim_product", "fact_returns"):
        last = wh.loads(table)[BATCHES]
        stored = wh.table(table)
        assert (last["total_rows"], last["current_rows"]) == (stored.count(), stored.filter("is_current").count())
        assert rows(spark.table(f"starSchema.{table}")) == rows(stored)
    wh.inputs.redeliver(PRODUCT_SOURCE, 2, first)
    wh.replay(PRODUCT_SOURCE, 2)
    assert rows(wh.table("fact_orders"), "sk") == before


def test_a_new_source_gets_its_whole_history(spark, loaded):
    wh = copy(loaded, SHOP_WITH_DETAILS)
    wh.run()
    assert_equals_build(wh, wh.inputs, SHOP_WITH_DETAILS)
    assert spark.table("starSchema.fact_checkouts").count() == wh.table(FACT_CHECKOUTS.name).count() > 0
    assert set(wh.loads(SAT_ORDER_DETAIL.name)) == set(range(1, BATCHES + 1))
    audit = wh.audit().count()
    assert wh.run().count() == audit  # nothing is left to load


def in_force(wh, table, at):
    if table.startswith("sat_"):
        key = next(s.key for s in wh.model.satellites if s.name == table)
        seen = wh.table(table).filter(F.col("load_ts") <= F.lit(at))
        latest = seen.groupBy(key).agg(F.max("load_ts").alias("load_ts"))
        return rows(seen.join(latest, [key, "load_ts"]))
    return rows(wh.table(table).filter((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to") > F.lit(at))))


def test_purging_keeps_what_was_in_force_since(spark, small_dir, loaded):
    load_ts = loaded.calendar.load_ts
    purged, sizes = pipeline.purge(loaded, scratch_path(spark, "test-purged"), load_ts(3))
    assert sizes["raw_order_extract"][0] > sizes["raw_order_extract"][1]
    assert sizes["sat_customer"][0] > sizes["sat_customer"][1] and sizes["fact_orders"][0] > sizes["fact_orders"][1]
    assert all(before == after for name, (before, after) in sizes.items() if name[:4] in ("hub_", "link"))
    for table in ("sat_customer", "sat_order", "dim_customer", "dim_product", "fact_orders"):
        for at in (load_ts(3), load_ts(3) + dt.timedelta(days=9), load_ts(4)):
            assert in_force(purged, table, at) == in_force(loaded, table, at)
    assert spark.table("starSchema.fact_orders").count() == sizes["fact_orders"][1]
    again, sizes = pipeline.purge(purged, scratch_path(spark, "test-purged"), load_ts(3))
    assert all(before == after for before, after in sizes.values())
    _, sizes = pipeline.purge(again, scratch_path(spark, "test-purged"), load_ts(1) - dt.timedelta(days=1))
    assert all(before == after for before, after in sizes.values())
    later = []
    for wh in (purged, copy(loaded)):
        more = Warehouse(spark, wh.root, inputs_upto(spark, small_dir, BATCHES + 1))
        more.run()
        later.append({t: rows(more.read(t, only=BATCHES + 1)) for step in more.steps.values() for t in step})
    assert later[0] == later[1]


def test_a_link_stored_twice_stops_the_load_before_it_writes(spark, small_dir, loaded):
    wh = copy(loaded)
    wh.read(LINK_ORDER.name, only=1).limit(1).drop("batch_id").write.mode("append").parquet(f"{wh.path(LINK_ORDER.name)}/batch_id=1")
    (link,) = [r for r in wh.read(LINK_ORDER.name).groupBy("link_hk", "product_id").count().filter("count > 1").collect()]
    wh = Warehouse(spark, wh.root, inputs_upto(spark, small_dir, BATCHES + 1))
    price = F.when(F.col("product_id") == link.product_id, 1234.5).otherwise(F.col("price"))
    wh.inputs.redeliver(PRODUCT_SOURCE, BATCHES + 1, wh.inputs.delivery(PRODUCT_SOURCE, 1).withColumn("batch_id", F.lit(BATCHES + 1).cast("long")).withColumn("price", price))
    with pytest.raises(DuplicateGrain):
        wh.run()
    assert wh.read(FACT_ORDERS.name, only=BATCHES + 1).count() == 0
    assert wh.last_loaded() == BATCHES and wh.table("fact_orders").count() == loaded.table("fact_orders").count()


def test_a_stop_before_publishing_is_made_up_for(spark, loaded, monkeypatch):
    wh = copy(loaded)
    wh.inputs.redeliver(PRODUCT_SOURCE, BATCHES, wh.inputs.delivery(PRODUCT_SOURCE, BATCHES).withColumn("price", F.lit(7.25)))

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            wh.replay(PRODUCT_SOURCE, BATCHES)
    published = spark.table("starSchema.dim_product")
    assert published.filter("price = 7.25").isEmpty()
    Warehouse(spark, wh.root, wh.inputs).run()
    assert rows(spark.table("starSchema.dim_product")) == rows(wh.table("dim_product"))


def test_rows_of_an_unfinished_step_stay_hidden(spark, small_dir, loaded):
    """A later batch's audit doesn't make an earlier, unfinished table visible."""
    wh = copy(loaded)
    audit = [r.asDict() for r in wh.audit().filter("batch_id = 3").collect()]
    wh._write_audit(3, [r for r in audit if r["table_name"] != "hub_order"], "overwrite")
    reader = Warehouse(spark, wh.root, wh.inputs)
    assert reader.read("hub_order").filter("batch_id = 3").isEmpty() and not reader.read("hub_product").isEmpty()


def test_published_tables_are_never_gone(spark, loaded, monkeypatch):
    loaded.publish()
    count, write = spark.table("starSchema.dim_customer").count(), Warehouse.table

    def read_meanwhile(self, name, upto=None):
        assert spark.table("starSchema.dim_customer").count() == count
        return write(self, name, upto)

    monkeypatch.setattr(Warehouse, "table", read_meanwhile)
    loaded.publish()
    assert spark.table("starSchema.dim_customer").count() == count
