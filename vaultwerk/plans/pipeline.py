"""Queries that run the stored warehouse load and read what it wrote."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwerk.functions.hashing import hash_columns
from vaultwerk.functions.masking import mask_columns
from vaultwerk.model import (
    CUSTOMER_SOURCE,
    DIM_CUSTOMER,
    DIMENSIONS,
    FACT_CHECKOUTS,
    FACT_ORDERS,
    FACTS,
    HUBS,
    LINKS,
    ORDER_SOURCE,
    RETURN_SOURCE,
    SATELLITES,
    SHOP_CUSTOMERS,
    SHOP_WITH_DETAILS,
    SOURCES,
)
from vaultwerk.operators.lifecycle import drop_superseded, erase_rows, nullify_subjects as nullify_rows, retain_after
from vaultwerk.operators.tables import cluster_by, lookup_shares, remove_path, write_clustered
from vaultwerk.plans.build import ShopBuild
from vaultwerk.plans.warehouse import Warehouse
from vaultwerk.session import scratch_path
from vaultwerk.sources.extracts import ShopInputs

VAULT_TABLES = [h.name for h in HUBS] + [link.name for link in LINKS] + [s.name for s in SATELLITES]
STAR_TABLES = [d.name for d in DIMENSIONS] + [f.name for f in FACTS]


def _last(spark: SparkSession, sf_dir: str) -> int:
    return max(ShopInputs(spark, sf_dir).calendar.ids)


def ingest_batch(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    """Ingest one batch into a new warehouse; valid and quarantined rows per source."""
    n = n if n is not None else _last(spark, sf_dir)
    wh = Warehouse.in_scratch(spark, sf_dir)
    rows = wh.ingest(n)
    out = {}
    for r in rows:
        source = r["table_name"].split("_", 1)[1]
        entry = out.setdefault(source, [0, 0])
        if r["table_name"].startswith("raw_"):
            entry[0] = r["inserted_rows"]
        else:
            entry[1] = r["inserted_rows"]
    return spark.createDataFrame(
        [(k, n, v[0], v[1]) for k, v in out.items()],
        "source string, batch_id bigint, valid_rows bigint, error_rows bigint",
    )


def _loaded(spark: SparkSession, sf_dir: str, n: int | None) -> tuple[Warehouse, int]:
    n = n if n is not None else _last(spark, sf_dir)
    wh = Warehouse.in_scratch(spark, sf_dir)
    wh.run(n)
    return wh, n


def vault_batch(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    wh, n = _loaded(spark, sf_dir, n)
    return wh.audit(n).filter((F.col("batch_id") == n) & (F.col("step") == "vault")).select(
        "table_name", "batch_id", "source_rows", "inserted_rows", "total_rows"
    )


def star_batch(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    wh, n = _loaded(spark, sf_dir, n)
    return wh.audit(n).filter((F.col("batch_id") == n) & (F.col("step") == "star")).select(
        "table_name",
        "batch_id",
        F.col("inserted_rows").alias("new_versions"),
        "closed_versions",
        "current_rows",
    )


def warehouse_run(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    """Load batches 1..n; one row per batch and written table."""
    wh, n = _loaded(spark, sf_dir, n)
    return wh.audit(n).select("batch_id", "table_name", "inserted_rows")


def resume_after_stop(spark: SparkSession, sf_dir: str, n: int | None = None, k: int | None = None) -> DataFrame:
    """Load up to batch ``k - 1``, stop batch ``k`` after its ingest and part
    of its vault step, then restart and load through ``n``."""
    n = n if n is not None else _last(spark, sf_dir)
    k = k if k is not None else max(1, n // 2)
    wh = Warehouse.in_scratch(spark, sf_dir)
    if k > 1:
        wh.run(k - 1)
    # Batch k stops after its ingest and vault steps, before its audit rows.
    wh.ingest(k)
    wh.vault(k)
    restarted = Warehouse(spark, wh.root, wh.inputs)
    restarted.run(n)
    return restarted.audit(n).select("batch_id", "table_name", "inserted_rows")


def load_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh, n = _loaded(spark, sf_dir, None)
    return wh.audit(n).filter(F.col("table_name").isin(VAULT_TABLES + STAR_TABLES)).select(
        "table_name", "batch_id", "load_ts", "inserted_rows", "total_rows"
    )


def publish_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh, n = _loaded(spark, sf_dir, None)
    return wh.published()


def current_customer_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The view over a stored customer dimension; sources that don't feed it aren't loaded."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), ShopInputs(spark, sf_dir), SHOP_CUSTOMERS)
    wh.run()
    return spark.table(wh.create_current_customer_view())


def cluster_orders(spark: SparkSession, sf_dir: str, n: int | None = None, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite batch ``n``'s raw orders clustered by order key to a new
    location and read the copy back."""
    n = n if n is not None else _last(spark, sf_dir)
    wh = Warehouse.in_scratch(spark, sf_dir)
    wh.ingest(n)
    raw = wh.read(f"raw_{ORDER_SOURCE.name}", only=n)
    files = max(1, math.ceil(raw.count() / rows_per_file))
    target = scratch_path(spark, "clustered-orders")
    cluster_by(raw, "order_id", files).write.parquet(target)
    return spark.read.parquet(target).select(*raw.columns)


def cluster_by_two_keys(spark: SparkSession, sf_dir: str, files: int = 16) -> DataFrame:
    """Write all raw orders clustered by customer and product together, and
    how much of the copy a lookup by either one touches."""
    orders = ShopBuild.from_folder(spark, sf_dir).valid(ORDER_SOURCE)
    target = scratch_path(spark, "orders-by-customer-and-product")
    write_clustered(orders, ["customer_id", "product_id"], files, target)
    return lookup_shares(spark.read.schema(orders.schema).parquet(target), ["customer_id", "product_id"])


def ingested_rows(wh: Warehouse) -> DataFrame:
    """Every row of all raw and error tables: batch_id, source, business_key,
    is_valid, and row_hash over the stored, masked values."""
    found = None
    for source in wh.model.sources:
        for kind in ("raw", "error"):
            rows = wh.read(f"{kind}_{source.name}")
            rows = rows.select(
                "batch_id", F.lit(source.name).alias("source"), F.col(source.key).alias("business_key"),
                F.lit(kind == "raw").alias("is_valid"), hash_columns(rows, source.column_names).alias("row_hash"),
            )
            found = rows if found is None else found.unionByName(rows)
    return found


def subject_access_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All that the shop's sources delivered about each person who filed a request, masked as stored.

    One row per source and distinct content, with the first and last batch that carried it.
    """
    inputs = ShopInputs(spark, sf_dir)
    subjects = inputs.erasure_requests().select("customer_id").distinct()
    found = None
    for source in (CUSTOMER_SOURCE, ORDER_SOURCE, RETURN_SOURCE):
        about = inputs.extract(source).join(subjects, "customer_id", "left_semi")
        content = mask_columns(about, inputs.policy.get(source.name, {})).groupBy(*source.column_names).agg(
            F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id")
        ).withColumn("source", F.lit(source.name))
        found = content if found is None else found.unionByName(content, allowMissingColumns=True)
    return found.select(
        "customer_id", "source", "customer_name", "email", "join_date", "order_id", "product_id", "order_date", "quantity",
        "return_id", "return_date", "refund_amount", "reason", "first_batch_id", "last_batch_id",
    )


def onboard_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the shop, then take in how its orders were placed, with its whole history; the new fact's versions."""
    wh, _ = _loaded(spark, sf_dir, None)
    grown = Warehouse(spark, wh.root, wh.inputs, SHOP_WITH_DETAILS)
    grown.run()
    return grown.table(FACT_CHECKOUTS.name).drop("sk")


def erase_subjects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every row naming an erased subject from all tables.

    All tables are rewritten to a new warehouse root; the subjects are recorded
    there, so later ingests drop them too. The old root, written by this run,
    is removed, so no earlier copy stays readable.
    """
    wh, n = _loaded(spark, sf_dir, None)
    subjects = wh.inputs.erasure_requests().filter(F.col("action") == "erase").select("customer_id").distinct()
    named = [name for name, schema in wh.schemas.items() if "customer_id" in schema.fieldNames()]
    new, sizes = wh.rewritten(
        scratch_path(spark, "warehouse-erased"),
        lambda name, df: erase_rows(df, subjects, "customer_id") if name in named else df,
    )
    subjects.write.mode("append").parquet(f"{new.path('_erased')}/batch_id={n}")
    remove_path(spark, wh.root)
    left = {t: new.read(t).join(subjects, "customer_id", "left_semi").count() for t in named}
    stats = [(name, *size, left.get(name, 0)) for name, size in sizes.items() if name != "pit_customer"]
    return spark.createDataFrame(stats, "table_name string, rows_before bigint, rows_after bigint, subject_rows_after bigint")


def purge(wh: Warehouse, root: str, cutoff: dt.datetime) -> tuple[Warehouse, dict[str, tuple[int, int]]]:
    """A copy of a warehouse under ``root`` without what had been superseded by ``cutoff``.

    Dimension, fact and satellite versions go if a later one of their key was in
    force by then; raw, error and point-in-time rows go if a later batch had been
    loaded. Hubs and links stay whole. What was in force from the cutoff on can
    still be read, and later batches load as before.
    """
    keys = {s.name: (s.key, "load_ts") for s in wh.model.satellites}
    keys |= {d.name: (d.satellite.key, "valid_from") for d in wh.model.dimensions}
    keys |= {f.name: (f.link.hk, "valid_from") for f in wh.model.facts}
    snapshots = [*wh.steps["ingest"], "pit_customer"]
    first_kept = wh.calendar.last_at_or_before(cutoff)

    def keep(name: str, df: DataFrame) -> DataFrame:
        if name in keys:
            return drop_superseded(df, *keys[name], cutoff)
        if name in snapshots and first_kept is not None:
            return df.filter(F.col("batch_id") >= first_kept)
        return df

    return wh.rewritten(root, keep)


def purge_warehouse(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = dt.datetime(2024, 5, 1, 2, 0, 0)) -> DataFrame:
    """Apply a retention period to all stored tables; each table's rows before and after.

    The old root, written by this run, is removed with all its files.
    """
    wh, _ = _loaded(spark, sf_dir, None)
    new, sizes = purge(wh, scratch_path(spark, "warehouse-purged"), cutoff)
    remove_path(spark, wh.root)
    stats = [(name, *size) for name, size in sizes.items() if name != "pit_customer"]
    return spark.createDataFrame(stats, "table_name string, rows_before bigint, rows_after bigint")


def pii_leak_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of every written string column equal to a plaintext customer name
    or email from the extracts.

    Cells are counted per (table, column, value) before they are matched
    against the plaintext values, so constants cost one row.
    """
    wh, n = _loaded(spark, sf_dir, None)
    extract = wh.inputs.extract(CUSTOMER_SOURCE)
    plain = (
        extract.select(F.col("customer_name").alias("v"))
        .unionByName(extract.select(F.col("email").alias("v")))
        .filter(F.col("v").isNotNull() & (F.col("v") != "REDACTED"))
        .distinct()
    )
    cells = None
    grid = []
    for name, schema in wh.schemas.items():
        if name.startswith("_") or name == "pit_customer":
            continue
        df = wh.read(name, upto=n)
        for f in schema.fields:
            if f.dataType.simpleString() != "string":
                continue
            grid.append((name, f.name))
            part = df.select(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.col(f.name).alias("v"))
            cells = part if cells is None else cells.unionByName(part)
    cells = cells.groupBy("table_name", "column_name", "v").agg(F.count("*").alias("n"))
    leaks = cells.join(plain, "v", "left_semi").groupBy("table_name", "column_name").agg(F.sum("n").alias("leaks"))
    grid_df = spark.createDataFrame(grid, "table_name string, column_name string")
    return grid_df.join(leaks, ["table_name", "column_name"], "left").na.fill(0, ["leaks"])


def erasure_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per erased subject: requests, whether the hub knows it, and the raw
    order rows and order-fact versions still naming it."""
    build = ShopBuild.from_folder(spark, sf_dir)
    req = build.inputs.erasure_requests().filter(F.col("action") == "erase")
    per = req.groupBy("customer_id").agg(
        F.count("*").alias("requests"), F.min("requested_at").alias("first_requested_at")
    )
    hub = build.hub(HUBS[0]).select("customer_id").withColumn("known", F.lit(True))
    orders = (
        build.valid(SOURCES[2]).join(per.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id").agg(F.count("*").alias("order_rows"))
    )
    facts = (
        build.fact(FACT_ORDERS, numbered=False).join(per.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id").agg(F.count("*").alias("fact_rows"))
    )
    out = per.join(hub, "customer_id", "left").join(orders, "customer_id", "left").join(facts, "customer_id", "left")
    return out.select(
        "customer_id",
        "requests",
        "first_requested_at",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def nullify_subjects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every customer extract row, with name and email blanked for subjects
    who asked for nullification."""
    inputs = ShopInputs(spark, sf_dir)
    subjects = inputs.erasure_requests().filter(F.col("action") == "nullify").select("customer_id")
    rows = inputs.extract(CUSTOMER_SOURCE)
    return nullify_rows(rows, subjects, "customer_id", ["customer_name", "email"]).select(
        "batch_id", *CUSTOMER_SOURCE.column_names
    )


def retention_purge(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = dt.datetime(2024, 5, 1, 2, 0, 0)) -> DataFrame:
    """The customer dimension without history that ended by ``cutoff``,
    written to a new location and read back."""
    dim = ShopBuild.from_folder(spark, sf_dir).dimension(DIM_CUSTOMER)
    target = scratch_path(spark, "dim-customer-retained")
    retain_after(dim, cutoff).write.partitionBy("batch_id").parquet(target)
    return spark.read.parquet(target).select(
        "sk", "customer_hk", "customer_id", "customer_name", "email", "join_date",
        "record_hk", "valid_from", "valid_to", "is_current",
    )
