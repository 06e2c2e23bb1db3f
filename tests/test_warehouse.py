"""The stored, batch-by-batch load equals the rebuild, also after a stop
part-way through a batch."""

import glob

import pyarrow.parquet as pq
import pytest

from vaultwerk.model import DIM_CUSTOMER, DIMENSIONS, FACT_ORDERS, FACTS, HUBS, LINKS, SATELLITES
from vaultwerk.plans import pipeline
from vaultwerk.plans.build import ShopBuild
from vaultwerk.plans.warehouse import Warehouse
from vaultwerk.session import scratch_path
from vaultwerk.sources.extracts import ShopInputs


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    inputs = ShopInputs(spark, small_dir)
    wh = Warehouse(spark, scratch_path(spark, "test-warehouse"), inputs)
    wh.run(3)
    # Stop batch 4 after its ingest and vault steps: no audit rows yet.
    wh.ingest(4)
    wh.vault(4)
    restarted = Warehouse(spark, wh.root, inputs)
    assert restarted.last_loaded() == 3
    restarted.run()
    return restarted, ShopBuild.from_folder(spark, small_dir)


def _rows(df, cols):
    rows = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))


@pytest.mark.parametrize("name", [t.name for t in (*HUBS, *LINKS, *SATELLITES)])
def test_vault_tables_equal_rebuild(loaded, name):
    wh, build = loaded
    stored = wh.table(name)
    cols = [c for c in stored.columns if c != "batch_id"]
    assert _rows(stored, cols) == _rows(build.table(name), cols)


@pytest.mark.parametrize("name", [t.name for t in (*DIMENSIONS, *FACTS)])
def test_star_tables_equal_rebuild(loaded, name):
    wh, build = loaded
    stored = wh.table(name)
    assert _rows(stored, stored.columns) == _rows(build.table(name), stored.columns)


def test_audit_totals_add_up(loaded):
    wh, _ = loaded
    rows = wh.audit().collect()
    by_table = {}
    for r in sorted(rows, key=lambda r: r.batch_id):
        if r.step == "ingest":
            continue
        prev = by_table.get(r.table_name, 0)
        assert r.total_rows == prev + r.inserted_rows
        by_table[r.table_name] = r.total_rows
    for name, total in by_table.items():
        assert wh.read(name).count() == total


def test_loaded_batch_is_refused(loaded):
    wh, _ = loaded
    with pytest.raises(ValueError):
        wh.load_batch(2)


def test_stored_hashes_are_compressed(spark, small_dir):
    wh = Warehouse.in_scratch(spark, small_dir)
    wh.ingest(1)
    files = glob.glob(f"{wh.root.removeprefix('file:')}/raw_customer_extract/batch_id=1/*.parquet")
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_current_customers_need_no_other_source(spark, small_dir):
    folder = scratch_path(spark, "test-customers")
    for name in ("customer_extract", "pii_rules", "load_batches"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    found = pipeline.current_customer_view(spark, folder)
    expected = ShopBuild.from_folder(spark, small_dir).dimension(DIM_CUSTOMER).filter("is_current").select(found.columns)
    assert found.count() == expected.count() and not found.exceptAll(expected).count()


def test_link_tuples_are_moved_without_their_hash(loaded):
    wh, _ = loaded
    links, tuples, _ = wh._affected_links(FACT_ORDERS, 2)
    assert tuples and sorted(links.columns) == sorted(FACT_ORDERS.link.members)
