"""A stored warehouse whose product deliveries gain a column."""

import os

import pytest
from pyspark.sql import functions as F

from tests.test_stored_changes import inputs_upto, rows
from vaultwerk.model import PRODUCT_SOURCE, SHOP
from vaultwerk.plans.build import ShopBuild
from vaultwerk.plans.warehouse import Warehouse
from vaultwerk.session import scratch_path
from vaultwerk.sources.csv import CsvInputs
from vaultwerk.sources.extracts import SchemaMismatch

FIRST, LAST = 3, 4
WITH_BRAND = SHOP.with_column(PRODUCT_SOURCE, "brand", "string", FIRST)
BRANDED = next(s for s in WITH_BRAND.sources if s.name == PRODUCT_SOURCE.name)


def branded(inputs, batch):
    """The real delivery with a made-up brand; some products have none."""
    brand = F.when(F.length("product_name") % 5 > 0, F.substring_index("product_name", " ", 1))
    return inputs.delivery(PRODUCT_SOURCE, batch).withColumn("brand", brand)


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root.removeprefix("file:")) for f in names if f.endswith(".parquet") and "published" not in d}


def test_an_announced_column_reaches_satellite_and_dimension(spark, small_dir):
    inputs = inputs_upto(spark, small_dir, LAST)
    wh = Warehouse(spark, scratch_path(spark, "test-column"), inputs)
    wh.run(FIRST - 1)
    old = {f: os.path.getmtime(f) for f in files(wh.root)}
    for b in range(FIRST, LAST + 1):
        inputs.redeliver(BRANDED, b, branded(inputs, b))
    wh = Warehouse(spark, wh.root, inputs, WITH_BRAND)
    wh.run()
    assert old and all(os.path.getmtime(f) == at for f, at in old.items())

    build = ShopBuild(spark, inputs, LAST)
    kinds = [(WITH_BRAND.hubs, build.hub), (WITH_BRAND.links, build.link), (WITH_BRAND.satellites, build.satellite),
             (WITH_BRAND.dimensions, build.dimension), (WITH_BRAND.facts, build.fact)]
    for tables, make in kinds:
        for table in tables:
            stored = wh.table(table.name)
            columns = [c for c in stored.columns if c not in ("sk", "batch_id")]
            assert rows(stored.select(*columns)) == rows(make(table).select(*columns)), table.name

    sat = wh.table("sat_product")
    assert sat.filter("batch_id < 3 AND brand IS NOT NULL").isEmpty()
    named = {r.product_id for r in branded(inputs_upto(spark, small_dir), FIRST).filter("brand IS NOT NULL AND product_id IS NOT NULL").collect()}
    assert named and named <= {r.product_id for r in sat.filter(f"batch_id = {FIRST}").collect()}
    assert not spark.table("starSchema.dim_product").filter("brand IS NOT NULL AND is_current").isEmpty()


def test_only_what_is_declared_for_a_batch_is_taken(spark, small_dir):
    inputs = inputs_upto(spark, small_dir, LAST)
    with pytest.raises(SchemaMismatch):  # nobody announced the column
        inputs.redeliver(PRODUCT_SOURCE, FIRST, branded(inputs, FIRST))
    with pytest.raises(SchemaMismatch):  # announced, but missing
        inputs.delivery(BRANDED, FIRST)
    with pytest.raises(SchemaMismatch):  # announced with another type
        inputs.redeliver(BRANDED, FIRST, branded(inputs, FIRST).withColumn("brand", F.lit(1)))
    assert inputs.delivery(BRANDED, FIRST - 1).filter("brand IS NOT NULL").isEmpty()


def test_csv_headers_may_grow(spark, small_dir, tmp_path):
    for batch, text in ((2, "product_id,product_name,category,price\nP1,Pen,Office,1.5\n"),
                        (3, "product_id,product_name,category,price,brand\nP1,Pen,Office,1.5,Inky\n")):
        folder = tmp_path / PRODUCT_SOURCE.name / f"batch_id={batch}"
        folder.mkdir(parents=True)
        (folder / "products.csv").write_text(text)
    inputs = CsvInputs(spark, small_dir, str(tmp_path))
    found = [inputs.delivery(BRANDED, b).first() for b in (2, 3)]
    assert [(r.batch_id, r.product_id, r.price, r.brand) for r in found] == [(2, "P1", 1.5, None), (3, "P1", 1.5, "Inky")]
    with pytest.raises(Exception, match="(?i)header"):
        inputs.delivery(PRODUCT_SOURCE, 3).collect()
