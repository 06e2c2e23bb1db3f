"""Queries returning warehouse tables rebuilt from the extracts.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; optional parameters pick the batch or instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwerk.functions.masking import mask_columns
from vaultwerk.model import (
    CUSTOMER_SOURCE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDERS,
    FACT_RETURNS,
    HUB_CUSTOMER,
    HUB_ORDER,
    HUB_PRODUCT,
    LINK_ORDER,
    LINK_RETURN,
    ORDER_SOURCE,
    RETURN_SOURCE,
    SAT_CUSTOMER,
    SAT_ORDER,
    SAT_PRODUCT,
    SAT_RETURN,
    SATELLITES,
    Hub,
    Link,
    Satellite,
    Source,
)
from vaultwerk.operators.pit import pit_table
from vaultwerk.operators.vault import change_counts
from vaultwerk.plans.build import ShopBuild
from vaultwerk.sources.extracts import ShopInputs

# Extra reference instants of the point-in-time tables, besides the loads.
PIT_EXTRA_INSTANTS = (dt.datetime(2023, 12, 31, 0, 0, 0), dt.datetime(2024, 2, 15, 0, 0, 0))


def _last_batch(spark: SparkSession, sf_dir: str) -> int:
    return max(ShopInputs(spark, sf_dir).calendar.ids)


# Ingest views ----------------------------------------------------------------
def _raw(spark: SparkSession, sf_dir: str, source: Source, n: int | None, errors: bool) -> DataFrame:
    n = n if n is not None else _last_batch(spark, sf_dir)
    build = ShopBuild.from_folder(spark, sf_dir, upto=n)
    staged = build.staged(source).filter(F.col("batch_id") == n)
    key = F.col(source.key)
    return staged.filter(key.isNull() if errors else key.isNotNull())


def raw_customers(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    """Valid customer rows of batch ``n``, masked and stamped."""
    return _raw(spark, sf_dir, CUSTOMER_SOURCE, n, errors=False)


def error_customers(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    """Quarantined (null-key) customer rows of batch ``n``, masked."""
    return _raw(spark, sf_dir, CUSTOMER_SOURCE, n, errors=True)


def raw_orders(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return _raw(spark, sf_dir, ORDER_SOURCE, n, errors=False)


def raw_returns(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return _raw(spark, sf_dir, RETURN_SOURCE, n, errors=False)


def mask_customer_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every customer extract row with the masking policy applied."""
    inputs = ShopInputs(spark, sf_dir)
    masked = mask_columns(inputs.extract(CUSTOMER_SOURCE), inputs.policy.get(CUSTOMER_SOURCE.name, {}))
    return masked.select("batch_id", *CUSTOMER_SOURCE.column_names)


# Vault -----------------------------------------------------------------------
def _hub(spark: SparkSession, sf_dir: str, hub: Hub, n: int | None) -> DataFrame:
    return ShopBuild.from_folder(spark, sf_dir, upto=n).hub(hub).select(hub.key, hub.hk, "load_ts")


def hub_customer(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return _hub(spark, sf_dir, HUB_CUSTOMER, n)


def hub_product(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return _hub(spark, sf_dir, HUB_PRODUCT, n)


def hub_order(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return _hub(spark, sf_dir, HUB_ORDER, n)


def _link(spark: SparkSession, sf_dir: str, link: Link, n: int | None) -> DataFrame:
    return ShopBuild.from_folder(spark, sf_dir, upto=n).link(link).drop("batch_id")


def link_order(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return _link(spark, sf_dir, LINK_ORDER, n)


def link_return(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return _link(spark, sf_dir, LINK_RETURN, n)


def _sat(spark: SparkSession, sf_dir: str, sat: Satellite, n: int | None) -> DataFrame:
    return ShopBuild.from_folder(spark, sf_dir, upto=n).satellite(sat).drop("batch_id")


def sat_customer(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return _sat(spark, sf_dir, SAT_CUSTOMER, n)


def sat_product(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return _sat(spark, sf_dir, SAT_PRODUCT, n)


def sat_order(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return _sat(spark, sf_dir, SAT_ORDER, n)


def sat_return(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return _sat(spark, sf_dir, SAT_RETURN, n)


def change_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per satellite and batch: new, changed and unchanged keys, and whether
    the load writes anything."""
    build = ShopBuild.from_folder(spark, sf_dir)
    grid = spark.createDataFrame(
        [(s.name, b) for s in SATELLITES for b in build.calendar.ids], "table_name string, batch_id bigint"
    )
    parts = None
    for sat in SATELLITES:
        counts = change_counts(build.candidates(sat), sat).withColumn("table_name", F.lit(sat.name))
        parts = counts if parts is None else parts.unionByName(counts)
    out = grid.join(parts, ["table_name", "batch_id"], "left").na.fill(
        0, ["new_keys", "changed_keys", "unchanged_keys"]
    )
    return out.select(
        "table_name",
        "batch_id",
        "new_keys",
        "changed_keys",
        "unchanged_keys",
        ((F.col("new_keys") + F.col("changed_keys")) > 0).alias("write_needed"),
    )


# Star ------------------------------------------------------------------------
DIM_COLUMNS = ("sk", "record_hk", "valid_from", "valid_to", "is_current")


def _dim(spark: SparkSession, sf_dir: str, dim, n: int | None) -> DataFrame:
    return ShopBuild.from_folder(spark, sf_dir, upto=n).dimension(dim).drop("batch_id")


def dim_customer(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return _dim(spark, sf_dir, DIM_CUSTOMER, n)


def dim_product(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return _dim(spark, sf_dir, DIM_PRODUCT, n)


def fact_orders(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return ShopBuild.from_folder(spark, sf_dir, upto=n).fact(FACT_ORDERS).drop("batch_id", "link_hk")


def fact_returns(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    return ShopBuild.from_folder(spark, sf_dir, upto=n).fact(FACT_RETURNS).drop("batch_id", "link_hk")


def duplicate_grain_check(spark: SparkSession, sf_dir: str, n: int | None = None) -> DataFrame:
    """Order-fact key tuples joining more than one satellite row at batch ``n``
    before latest-load ties are reduced."""
    return ShopBuild.from_folder(spark, sf_dir, upto=n).grain_check(FACT_ORDERS)


def _pit(spark: SparkSession, sf_dir: str, hub: Hub, sat: Satellite) -> DataFrame:
    build = ShopBuild.from_folder(spark, sf_dir)
    instants = [b.load_ts for b in build.calendar.batches] + list(PIT_EXTRA_INSTANTS)
    return pit_table(build.hub(hub), build.satellite(sat), hub, sat, instants)


def pit_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _pit(spark, sf_dir, HUB_CUSTOMER, SAT_CUSTOMER)


def pit_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _pit(spark, sf_dir, HUB_PRODUCT, SAT_PRODUCT)


def surrogate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every customer-dimension version with its surrogate key and the batch
    that created it."""
    dim = ShopBuild.from_folder(spark, sf_dir).dimension(DIM_CUSTOMER)
    return dim.select("customer_id", "valid_from", "sk", F.col("batch_id").alias("first_batch"))


# Reading history -------------------------------------------------------------
def read_as_of_batch(spark: SparkSession, sf_dir: str, k: int | None = 3, ts: dt.datetime | None = None) -> DataFrame:
    """The product satellite as it stood after batch ``k``; a timestamp is
    used only when no batch is given, and neither means the latest state."""
    inputs = ShopInputs(spark, sf_dir)
    if k is None and ts is not None:
        k = inputs.calendar.last_at_or_before(ts)
        if k is None:
            return _sat(spark, sf_dir, SAT_PRODUCT, None).limit(0)
    return ShopBuild(spark, inputs).satellite(SAT_PRODUCT).filter(
        F.col("batch_id") <= (k if k is not None else max(inputs.calendar.ids))
    ).drop("batch_id")


def read_as_of_timestamp(spark: SparkSession, sf_dir: str, ts: dt.datetime = dt.datetime(2024, 4, 15, 12, 0, 0)) -> DataFrame:
    """The customer dimension as it stood at ``ts``: built from the loads up
    to the last one at or before ``ts``, so later closings are not seen."""
    inputs = ShopInputs(spark, sf_dir)
    k = inputs.calendar.last_at_or_before(ts)
    if k is None:
        return ShopBuild(spark, inputs).dimension(DIM_CUSTOMER).drop("batch_id").limit(0)
    return ShopBuild(spark, inputs, upto=k).dimension(DIM_CUSTOMER).drop("batch_id")

