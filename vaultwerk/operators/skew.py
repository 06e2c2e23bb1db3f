"""Joins on keys of which a few carry a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_frequent(left: DataFrame, right: DataFrame, key: str, frequent: Column) -> DataFrame:
    """Left join of ``right``, which holds each ``key`` once.

    ``frequent`` marks the rows of ``right`` whose keys are on a fixed share of
    all left rows or more, so there are at most as many as that share goes into
    one. Those rows are broadcast. The left rows that they match, and those
    without a key, are spread evenly over the join that the other keys take.
    Left rows without a match stay, with nulls.
    """
    added = [c for c in right.columns if c != key]
    values = F.struct(*added)
    common = right.filter(frequent).select(key, values.alias("_common"))
    other = right.filter(~F.coalesce(frequent, F.lit(False))).select(
        F.col(key).alias("_key"), F.lit(0).cast("long").alias("_place"), values.alias("_other")
    )
    marked = left.join(F.broadcast(common), key, "left")
    settled = F.col("_common").isNotNull() | F.col(key).isNull()
    spread = marked.withColumns({
        "_left_key": F.when(~settled, F.col(key)),
        "_left_place": F.when(settled, F.xxhash64(*left.columns)).otherwise(F.lit(0)),
    })
    joined = spread.join(other, (F.col("_left_key") == F.col("_key")) & (F.col("_left_place") == F.col("_place")), "left")
    return joined.select(*left.columns, *[F.coalesce(F.col("_common")[c], F.col("_other")[c]).alias(c) for c in added])
