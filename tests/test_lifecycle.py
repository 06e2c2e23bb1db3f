"""Stored loads whose batches skip steps, and erasure from a stored warehouse."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from vaultwerk.model import DIM_CUSTOMER, DIMENSIONS, FACTS
from vaultwerk.plans import pipeline
from vaultwerk.plans.build import ShopBuild
from vaultwerk.plans.warehouse import Warehouse
from vaultwerk.session import scratch_path
from vaultwerk.sources.extracts import LoadCalendar, ShopInputs


@pytest.fixture(scope="module")
def skipping(spark, small_dir):
    inputs = ShopInputs(spark, small_dir)
    left_out = {2: ("ingest", "vault"), 3: ("ingest",), 5: ("ingest", "vault")}
    steps = [replace(b, steps=left_out.get(b.batch_id, b.steps)) for b in inputs.calendar.upto(5)]
    inputs._calendar = LoadCalendar(steps)
    warehouse = Warehouse(spark, scratch_path(spark, "test-skipping"), inputs)
    warehouse.run()
    return warehouse


@pytest.mark.parametrize("name", [t.name for t in (*DIMENSIONS, *FACTS)])
def test_skipped_steps_are_made_up_for(spark, small_dir, skipping, name):
    stored = skipping.table(name)
    columns = [c for c in stored.columns if c != "sk"]
    rebuilt = ShopBuild.from_folder(spark, small_dir, upto=4).table(name)
    rows = lambda df: sorted(map(str, df.select(*columns).collect()))
    assert rows(stored) == rows(rebuilt)


def test_run_publishes_although_its_last_batch_has_no_star(spark, skipping):
    published = spark.table("starSchema.dim_customer")
    assert published.count() == skipping.table("dim_customer").count()


def test_erasure_leaves_a_warehouse_that_can_be_read_and_loaded(spark, small_dir, monkeypatch):
    made = []
    create = Warehouse.__init__

    def remember(self, *args):
        create(self, *args)
        made.append(self)

    monkeypatch.setattr(Warehouse, "__init__", remember)
    monkeypatch.setattr(pipeline, "_last", lambda *_: 2)
    report = {r.table_name: r for r in pipeline.erase_subjects(spark, small_dir).collect()}
    assert "pit_customer" not in report and "raw_customer_extract" in report
    assert all(r.subject_rows_after == 0 for r in report.values())
    assert report["hub_customer"].rows_after < report["hub_customer"].rows_before
    old, new = made[0], made[-1]
    assert spark.table("starSchema.dim_customer").count() == report["dim_customer"].rows_after
    highest = new.audit().filter("table_name = 'dim_customer'").agg(F.max("last_sk")).first()[0]
    assert highest == report["dim_customer"].rows_before
    new.load_batch(3)
    for name in (DIM_CUSTOMER.name, "hub_customer"):
        last = new.audit().filter((F.col("table_name") == name) & (F.col("batch_id") == 3)).first()
        assert last.total_rows == new.read(name).count()
    assert new.read("dim_customer", only=3).agg(F.min("sk")).first()[0] == highest + 1
    assert old.root != new.root
