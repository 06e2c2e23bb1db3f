"""Data-quality reports over the raw source extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultwerk.model import CUSTOMER_SOURCE, HUBS, LINKS, ORDER_SOURCE, PRODUCT_SOURCE, RETURN_SOURCE, SOURCES, Source
from vaultwerk.plans.build import ShopBuild
from vaultwerk.sources.extracts import ShopInputs


def quarantine_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid and quarantined rows per source extract and batch."""
    inputs = ShopInputs(spark, sf_dir)
    parts = None
    for source in SOURCES:
        is_error = F.col(source.key).isNull()
        counts = inputs.extract(source).groupBy("batch_id").agg(
            F.count("*").alias("total_rows"),
            F.count(F.when(~is_error, 1)).alias("valid_rows"),
            F.count(F.when(is_error, 1)).alias("error_rows"),
        ).withColumn("source", F.lit(source.name))
        parts = counts if parts is None else parts.unionByName(counts)
    return parts.select("source", "batch_id", "total_rows", "valid_rows", "error_rows")


def duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact repeated rows and keys carried by conflicting rows, per source and batch."""
    inputs = ShopInputs(spark, sf_dir)
    parts = None
    for source in SOURCES:
        cols = ["batch_id", *source.column_names]
        # One row per distinct full row, with its multiplicity: distinct rows
        # compare nulls as equal, as grouping does.
        distinct = inputs.extract(source).groupBy(*cols).agg(F.count("*").alias("_n"))
        per_key = (
            distinct.filter(F.col(source.key).isNotNull())
            .groupBy("batch_id", source.key)
            .agg(F.count("*").alias("_variants"))
        )
        conflicts = per_key.filter(F.col("_variants") > 1).groupBy("batch_id").agg(
            F.count("*").alias("conflicting_keys")
        )
        rows = distinct.groupBy("batch_id").agg(
            F.sum("_n").alias("rows"), F.count("*").alias("distinct_rows")
        )
        out = rows.join(conflicts, "batch_id", "left").na.fill(0, ["conflicting_keys"]).withColumn(
            "source", F.lit(source.name)
        )
        parts = out if parts is None else parts.unionByName(out)
    return parts.select(
        "source",
        "batch_id",
        F.col("rows").cast("bigint").alias("rows"),
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        "conflicting_keys",
    )


def orphan_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch, valid order rows naming customers or products no extract carries.

    Rows are counted per batch and key before keys are looked up, so an account
    with a large share of all orders costs one row per batch in the join.
    """
    inputs = ShopInputs(spark, sf_dir)
    orders = inputs.extract(ORDER_SOURCE).filter(F.col("order_id").isNotNull())

    def named(source: Source) -> DataFrame:
        known = inputs.extract(source).select(source.key).dropna().distinct().withColumn("_known", F.lit(True))
        return orders.groupBy("batch_id", source.key).agg(F.count("*").alias("_n")).join(known, source.key, "left")

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    unknown = F.col("_known").isNull()
    customers = named(CUSTOMER_SOURCE).groupBy("batch_id").agg(
        F.sum("_n").alias("rows"),
        rows_where(F.col("customer_id").isNull()).alias("null_customer"),
        rows_where(F.col("customer_id").isNotNull() & unknown).alias("unknown_customer"),
    )
    products = named(PRODUCT_SOURCE).groupBy("batch_id").agg(rows_where(unknown).alias("unknown_product"))
    return customers.join(products, "batch_id")  # one row per batch


def late_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch, order rows dated before the month the batch covers (the
    calendar month before its load)."""
    inputs = ShopInputs(spark, sf_dir)
    cal = inputs.calendar
    covered = F.add_months(F.trunc(F.to_date(cal.load_ts_of(F.col("batch_id"))), "month"), -1)
    orders = inputs.extract(ORDER_SOURCE).filter(F.col("order_id").isNotNull()).withColumn("_start", covered)
    is_late = F.col("order_date") < F.col("_start")
    return orders.groupBy("batch_id").agg(
        F.count("*").alias("rows"),
        F.count(F.when(is_late, 1)).alias("late_rows"),
        F.max(F.when(is_late, F.datediff("_start", "order_date"))).cast("int").alias("max_days_late"),
        F.count(F.when(F.col("order_date").isNull(), 1)).alias("undated_rows"),
    )


def early_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Returns delivered before any extract carried their order."""
    inputs = ShopInputs(spark, sf_dir)
    returns = inputs.extract(RETURN_SOURCE).filter(F.col("return_id").isNotNull())
    w = Window.partitionBy("return_id")
    first = (
        returns.select("return_id", "order_id", "batch_id")
        .withColumn("_first", F.min("batch_id").over(w))
        .filter(F.col("batch_id") == F.col("_first"))
        .select("return_id", "order_id", F.col("batch_id").alias("return_batch"))
        .distinct()
    )
    order_first = (
        inputs.extract(ORDER_SOURCE)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("batch_id").alias("order_batch"))
    )
    j = first.join(order_first, "order_id", "left")
    return j.filter(F.col("order_batch").isNull() | (F.col("order_batch") > F.col("return_batch"))).select(
        "return_id",
        "order_id",
        "return_batch",
        "order_batch",
        (F.col("order_batch") - F.col("return_batch")).alias("wait_batches"),
    )


def price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs of unchanged price per product over the batches carrying it
    (gaps-and-islands over at most one row per product and batch)."""
    inputs = ShopInputs(spark, sf_dir)
    per_batch = (
        inputs.extract(PRODUCT_SOURCE)
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "batch_id")
        .agg(F.max("price").alias("price"))
    )
    w = Window.partitionBy("product_id").orderBy("batch_id")
    prev = F.lag("price").over(w)
    first_row = F.lag("batch_id").over(w).isNull()
    starts = per_batch.withColumn("_start", (first_row | ~prev.eqNullSafe(F.col("price"))).cast("int"))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("product_id", "_run").agg(
        F.first("price").alias("price"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count("*").alias("batches"),
    ).drop("_run")


def latest_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The newest masked row of each customer (greatest batch, then greatest
    masked email, nulls lowest)."""
    from vaultwerk.functions.masking import mask_columns

    inputs = ShopInputs(spark, sf_dir)
    rows = mask_columns(
        inputs.extract(CUSTOMER_SOURCE).filter(F.col("customer_id").isNotNull()),
        inputs.policy.get(CUSTOMER_SOURCE.name, {}),
    )
    w = Window.partitionBy("customer_id").orderBy(
        F.col("batch_id").desc(), F.col("email").desc_nulls_last(), F.col("customer_name").desc(), F.col("join_date").desc()
    )
    return (
        rows.withColumn("_rk", F.row_number().over(w))
        .filter("_rk = 1")
        .select("customer_id", "customer_name", "email", "join_date", F.col("batch_id").alias("last_batch_id"))
    )


def link_hub_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per link and member with a hub: rows, null members, and members that the hub lacks.

    Members are counted per value first, so a hot key costs one row in the join.
    """
    build = ShopBuild.from_folder(spark, sf_dir)
    hubs = {hub.key: hub for hub in HUBS}
    keys = reduce(DataFrame.unionByName, [
        build.hub(hub).select(F.lit(key).alias("member"), F.col(key).alias("value"), F.lit(True).alias("_known"))
        for key, hub in hubs.items()
    ])
    members = reduce(DataFrame.unionByName, [
        build.link(link).select(
            F.lit(link.name).alias("link_name"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("member"), F.col(m).alias("value")) for m in link.members if m in hubs])).alias("m"),
        ).select("link_name", "m.*")
        for link in LINKS
    ])
    counted = members.groupBy("link_name", "member", "value").agg(F.count("*").alias("n"))
    return counted.join(keys, ["member", "value"], "left").groupBy("link_name", "member").agg(
        F.sum("n").alias("link_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_members"),
        F.sum(F.when(F.col("value").isNotNull() & F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("missing_in_hub"),
    )
