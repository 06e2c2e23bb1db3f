"""Reporting queries over the star schema: revenue, returns, customers.

All read the current (or as-of) rows of the facts and dimensions, so they
are plain aggregations with partial aggregation before every shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultwerk.model import (
    CUSTOMER_SOURCE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDERS,
    FACT_RETURNS,
    HUB_ORDER,
    SAT_ORDER,
    SAT_RETURN,
    Satellite,
)
from vaultwerk.plans.build import ShopBuild


def _line_revenue() -> F.Column:
    return F.col("quantity") * F.col("price")


def _month(col: str) -> F.Column:
    return F.trunc(F.col(col), "month")


def _current(df: DataFrame) -> DataFrame:
    return df.filter(F.col("is_current"))


def current_orders(build: ShopBuild, *columns: str) -> DataFrame:
    """Current order facts: order, customer and product, and the named columns."""
    return build.current(FACT_ORDERS, *columns)


def current_returns(build: ShopBuild, *columns: str) -> DataFrame:
    """Current return facts: return, order, customer and product, and the named columns."""
    return build.current(FACT_RETURNS, *columns)


def revenue_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order lines, units and revenue per product category (current facts).

    A line without quantity or price adds to neither units nor revenue.
    """
    orders = current_orders(ShopBuild.from_folder(spark, sf_dir), "quantity", "category", "price")
    return orders.groupBy("category").agg(
        F.count("*").alias("order_lines"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("quantity"))).cast("bigint").alias("units"),
        F.sum(_line_revenue()).alias("revenue"),
    )


def monthly_revenue_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    orders = current_orders(ShopBuild.from_folder(spark, sf_dir), "order_date", "quantity", "category", "price")
    return orders.groupBy(_month("order_date").alias("month"), "category").agg(
        F.count("*").alias("order_lines"), F.sum(_line_revenue()).alias("revenue")
    )


def return_rate_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct orders per category and the share of them with a current return."""
    build = ShopBuild.from_folder(spark, sf_dir)
    orders = current_orders(build, "category").select("category", "order_id").distinct()
    returned = current_returns(build).select("order_id").distinct().withColumn("_ret", F.lit(1))
    joined = orders.join(returned, "order_id", "left")
    out = joined.groupBy("category").agg(
        F.count("*").alias("orders"), F.count("_ret").alias("returned_orders")
    )
    return out.withColumn("return_rate", F.col("returned_orders") / F.col("orders"))


def refunds_by_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    returns = current_returns(ShopBuild.from_folder(spark, sf_dir), "refund_amount", "reason")
    return returns.groupBy("reason").agg(
        F.count("*").alias("returns"),
        F.sum("refund_amount").alias("refund_total"),
        F.avg("refund_amount").alias("refund_avg"),
    )


def top_products_by_revenue(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per category.

    Revenue is aggregated per (category, product) first, so the ranking
    window only sees one row per product.
    """
    orders = current_orders(ShopBuild.from_folder(spark, sf_dir), "quantity", "category", "price")
    rev = (
        orders.filter(F.col("quantity").isNotNull() & F.col("price").isNotNull())
        .groupBy("category", "product_id")
        .agg(F.sum(_line_revenue()).alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (
        rev.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("category", "rank", "product_id", "revenue")
    )


def customer_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    orders = current_orders(ShopBuild.from_folder(spark, sf_dir), "order_date", "quantity", "price")
    return orders.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(_line_revenue()).alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def net_revenue_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    build = ShopBuild.from_folder(spark, sf_dir)
    gross = (
        current_orders(build, "order_date", "quantity", "price")
        .filter(F.col("order_date").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull())
        .groupBy(_month("order_date").alias("month"))
        .agg(F.sum(_line_revenue()).alias("gross"))
    )
    refunds = (
        current_returns(build, "return_date", "refund_amount")
        .filter(F.col("return_date").isNotNull() & F.col("refund_amount").isNotNull())
        .groupBy(_month("return_date").alias("month"))
        .agg(F.sum("refund_amount").alias("refunds"))
    )
    out = gross.join(refunds, "month", "full").na.fill(0.0, ["gross", "refunds"])
    return out.select("month", "gross", "refunds", (F.col("gross") - F.col("refunds")).alias("net"))


def active_customers_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    orders = current_orders(ShopBuild.from_folder(spark, sf_dir), "order_date").filter(F.col("order_date").isNotNull())
    return orders.groupBy(_month("order_date").alias("month")).agg(
        F.countDistinct("customer_id").alias("customers"), F.countDistinct("order_id").alias("orders")
    )


def historical_revenue_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly revenue of each tuple's first version against its current one."""
    facts = ShopBuild.from_folder(spark, sf_dir).fact_timelines(FACT_ORDERS)
    ends = facts.select(F.get("versions", F.lit(0)).alias("first"), F.element_at("versions", -1).alias("current"))
    return ends.filter("current.order_date is not null").groupBy(_month("current.order_date").alias("month")).agg(
        F.sum(F.col("first.quantity") * F.col("first.price")).alias("revenue_as_loaded"),
        F.sum(F.col("current.quantity") * F.col("current.price")).alias("revenue_current"),
    )


def orders_with_customer_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each order link row with the customer version in force at its load."""
    build = ShopBuild.from_folder(spark, sf_dir)
    links = build.link(FACT_ORDERS.link).filter(F.col("customer_id").isNotNull())
    dim = build.dimension(DIM_CUSTOMER, numbered=False).select(
        F.col("customer_id").alias("_cid"),
        F.col("valid_from").alias("customer_valid_from"),
        F.col("valid_to").alias("_to"),
        F.col("email").alias("customer_email"),
        F.col("is_current").alias("is_current_version"),
    )
    cond = (
        (links["customer_id"] == dim["_cid"])
        & (dim["customer_valid_from"] <= links["load_ts"])
        & (links["load_ts"] < dim["_to"])
    )
    return links.join(dim, cond, "left").select(
        "order_id", "customer_id", "product_id", "load_ts", "customer_valid_from", "customer_email", "is_current_version"
    )


def fact_orders_as_of(spark: SparkSession, sf_dir: str, ts: dt.datetime = dt.datetime(2024, 5, 15)) -> DataFrame:
    facts = ShopBuild.from_folder(spark, sf_dir).fact(FACT_ORDERS)
    t = F.lit(ts).cast("timestamp_ntz")
    return facts.filter((F.col("valid_from") <= t) & (t < F.col("valid_to"))).drop(
        "valid_to", "is_current", "batch_id", "link_hk"
    )


def refund_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders whose refunds can't be right: unknown, refunded above what was paid, or to someone else.

    Paid is the order's quantity at the price its product had when the order
    first arrived. Returns are added up per order before anything is joined.
    """
    build = ShopBuild.from_folder(spark, sf_dir)

    def latest(sat: Satellite) -> DataFrame:
        last = F.element_at(F.filter("versions", lambda v: v["in_force"]), -1).alias("_state")
        return build.timelines(sat).select(sat.key, last).select(sat.key, *[f"_state.{c}" for c in sat.attributes])

    refunds = latest(SAT_RETURN).filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count("*").alias("returns"),
        F.coalesce(F.sum("refund_amount"), F.lit(0.0)).alias("refunded"),
        F.min("customer_id").alias("_first_customer"),
        F.max("customer_id").alias("_last_customer"),
    )
    orders = latest(SAT_ORDER).select("order_id", "customer_id", "product_id", "quantity", F.lit(True).alias("_known"))
    arrived = build.hub(HUB_ORDER).select("order_id", F.col("load_ts").alias("_arrived"))
    prices = build.dimension(DIM_PRODUCT).select(F.col("product_id").alias("_product"), "price", "valid_from", "valid_to")
    then = (
        (F.col("product_id") == F.col("_product")) & (F.col("valid_from") <= F.col("_arrived")) & (F.col("_arrived") < F.col("valid_to"))
    )
    found = refunds.join(orders, "order_id", "left").join(arrived, "order_id", "left").join(prices, then, "left")
    other = (F.col("_first_customer") != F.col("customer_id")) | (F.col("_last_customer") != F.col("customer_id"))
    return found.withColumn("paid", _line_revenue()).select(
        "order_id", "returns", "refunded", "paid",
        F.col("_known").isNull().alias("unknown_order"),
        F.coalesce(F.col("refunded") - F.col("paid") > 0.005, F.lit(False)).alias("over_refunded"),
        F.coalesce(other, F.lit(False)).alias("other_customer"),
    ).filter("unknown_order OR over_refunded OR other_customer")


def stale_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current customers the latest extract no longer carries."""
    build = ShopBuild.from_folder(spark, sf_dir)
    last = build.upto
    seen = build.valid(CUSTOMER_SOURCE).groupBy("customer_id").agg(F.max("batch_id").alias("last_seen_batch"))
    current = _current(build.dimension(DIM_CUSTOMER)).select("customer_id", "valid_from")
    return (
        current.join(seen, "customer_id", "left")
        .filter(F.col("last_seen_batch").isNull() | (F.col("last_seen_batch") < last))
        .select("customer_id", "valid_from", "last_seen_batch")
    )


def customer_history_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch: customers with a first version, with a changed version, and
    changes that revert to a state older than the previous version."""
    build = ShopBuild.from_folder(spark, sf_dir)
    dim = build.dimension(DIM_CUSTOMER)
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    ranked = dim.withColumn("_pos", F.row_number().over(w))
    # A reversion matches an earlier version other than the one just before:
    # self-join on (customer, record_hk) with position gap > 1.
    earlier = ranked.select(
        F.col("customer_id").alias("_c"), F.col("record_hk").alias("_r"), F.col("_pos").alias("_p")
    )
    rev = (
        ranked.join(
            earlier,
            (ranked["customer_id"] == earlier["_c"]) & (ranked["record_hk"] == earlier["_r"]) & (earlier["_p"] < ranked["_pos"] - 1),
            "left_semi",
        )
        .select("customer_id", "valid_from")
        .withColumn("_rev", F.lit(True))
    )
    tagged = ranked.join(rev, ["customer_id", "valid_from"], "left")
    counts = tagged.groupBy("batch_id").agg(
        F.count(F.when(F.col("_pos") == 1, 1)).alias("new_customers"),
        F.count(F.when(F.col("_pos") > 1, 1)).alias("changed_customers"),
        F.count(F.when((F.col("_pos") > 1) & F.col("_rev").isNotNull(), 1)).alias("reverted"),
    )
    grid = spark.createDataFrame([(b,) for b in build.calendar.ids], "batch_id bigint")
    return grid.join(counts, "batch_id", "left").na.fill(0, ["new_customers", "changed_customers", "reverted"])


def order_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders with two or more satellite versions, with their first and last
    loaded quantity."""
    build = ShopBuild.from_folder(spark, sf_dir)
    in_force = F.filter("versions", lambda v: v["in_force"])
    ends = build.timelines(SAT_ORDER).select(
        "order_id", F.size("versions").cast("bigint").alias("versions"),
        F.get(in_force, F.lit(0)).alias("first"), F.element_at(in_force, -1).alias("last"),
    )
    return ends.filter("versions >= 2").select(
        "order_id", "versions",
        build.load_ts_of(F.col("first.batch_id")).alias("first_load"), build.load_ts_of(F.col("last.batch_id")).alias("last_load"),
        F.col("first.quantity").alias("first_quantity"), F.col("last.quantity").alias("last_quantity"),
    )


def fact_orders_changes(spark: SparkSession, sf_dir: str, since: int = 5, upto: int = 8) -> DataFrame:
    """Order facts that changed between two loads, with their content after the later one.

    A tuple back at its content of load ``since`` is left out.
    """
    facts = ShopBuild.from_folder(spark, sf_dir, upto=upto).fact_timelines(FACT_ORDERS)
    old = F.try_element_at(F.filter("versions", lambda v: v["batch_id"] <= since), F.lit(-1))
    ends = facts.select(*FACT_ORDERS.keys, old.alias("old"), F.element_at("versions", -1).alias("new"))
    changed = ends.select(*FACT_ORDERS.keys, "old", "new.*").filter("old is null or old._text != _text")
    return changed.select(
        F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"), *FACT_ORDERS.record,
        F.sha2("_text", 256).alias("record_hk"),
    )
