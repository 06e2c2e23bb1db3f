"""Type-2 history: one version per key and load, collapsed runs, validity
intervals and surrogate keys.

Versions are appended, never updated: ``valid_to`` and ``is_current`` are
derived with a window over each key's versions, so closing the old version
and adding the new one happen in the same load by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultwerk.functions.hashing import hash_columns
from vaultwerk.model import OPEN_END

# Hex digits of the ordering hash that pick a numbering bucket (16^3 at most),
# and of the groups in which the buckets' counts are summed.
SK_BUCKET_DIGITS = 3
SK_GROUP_DIGITS = 1


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def one_per_load(versions: DataFrame, key: str | Sequence[str], order: str = "hash_diff") -> DataFrame:
    """Keep, per key and batch, the version with the greatest ``order`` value.

    The result does not depend on partitioning: ties on a key and instant
    are broken by the hash, never by arrival order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys, "batch_id").orderBy(F.col(order).desc())
    return versions.withColumn("_rk", F.row_number().over(w)).filter("_rk = 1").drop("_rk")


def collapse_runs(versions: DataFrame, key: str, record: str = "record_hk") -> DataFrame:
    """Drop a version whose record hash equals the key's previous version."""
    w = Window.partitionBy(key).orderBy("batch_id")
    prev = F.lag(record).over(w)
    return versions.withColumn("_prev", prev).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col(record))
    ).drop("_prev")


def with_intervals(versions: DataFrame, key: str, valid_from: str = "valid_from") -> DataFrame:
    """Half-open ``[valid_from, valid_to)`` per version and ``is_current`` for
    the last one; the open end is 9999-12-31 00:00:00."""
    w = Window.partitionBy(key).orderBy(valid_from)
    nxt = F.lead(valid_from).over(w)
    return versions.withColumn("_next", nxt).withColumns(
        {
            "valid_to": F.coalesce(F.col("_next"), open_end()),
            "is_current": F.col("_next").isNull(),
        }
    ).drop("_next")


def surrogate_keys(
    versions: DataFrame, order_hk: str, batch_col: str = "batch_id", base: Column | None = None, hashed: Sequence[str] | None = None
) -> DataFrame:
    """Dense ``sk`` numbering, batch by batch, stable across later loads.

    Within a batch, versions are numbered in ``(order_hk, valid_from)``
    order, after every version of earlier batches. No global sort runs in one
    task: versions are counted per (batch, hash bucket), the counts are summed
    up by batch, by group of buckets and by bucket, and rows are numbered
    inside their bucket. The result equals ``row_number() over (order by
    batch, order_hk, valid_from)`` plus ``base``, whatever the partitioning,
    and a later load never renumbers an earlier version.

    Versions without an ``order_hk`` get it as the hash of the columns
    ``hashed``, once they lie in their bucket, so no hash is moved.
    """
    hk = hash_columns(versions, hashed) if hashed else F.col(order_hk)
    tagged = versions.withColumn("_bucket", F.substring(hk, 1, SK_BUCKET_DIGITS))
    counts = tagged.groupBy(batch_col, "_bucket").agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_group", F.substring("_bucket", 1, SK_GROUP_DIGITS))
    groups = counts.groupBy(batch_col, "_group").agg(F.sum("_n").alias("_n"))
    batches = groups.groupBy(batch_col).agg(F.sum("_n").alias("_n"))

    def before(rows: DataFrame, out: str, order: str, *part: str) -> DataFrame:
        w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(out, F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")

    offsets = (
        before(counts, "_c", "_bucket", batch_col, "_group")
        .join(before(groups, "_b", "_group", batch_col), [batch_col, "_group"])
        .join(before(batches, "_a", batch_col), batch_col)  # one row per load
        .select(batch_col, "_bucket", (F.col("_a") + F.col("_b") + F.col("_c")).alias("_offset"))
    )
    within = Window.partitionBy(batch_col, "_bucket").orderBy(order_hk, "valid_from")
    placed = tagged.repartition(batch_col, "_bucket").withColumn(order_hk, hk)
    numbered = placed.join(F.broadcast(offsets), [batch_col, "_bucket"]).withColumn(  # a few thousand rows per load at most
        "sk", F.col("_offset") + F.row_number().over(within) + (base if base is not None else F.lit(0))
    )
    return numbered.drop("_bucket", "_offset").withColumn("sk", F.col("sk").cast("bigint"))
