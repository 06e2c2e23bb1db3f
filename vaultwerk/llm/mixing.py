"""Mix sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Source tables up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_SOURCES = 50_000


def text_size(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Share out ``share`` times all words among the sources (source, source_size).

    Sources take the weights in turn, in code point order, null last. No
    target exceeds ``most`` times its source; the excess goes to the others by
    weight. With targets min(most * size, level * weight), the sources at
    their limit are those with the least size per weight, so one pass over
    the sources in that order finds the level.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("k", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.get(turn, (F.col("k") % len(weights)).cast("int")))
    ranked = ranked.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "k")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (
        ranked.withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("own", (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("free", F.col("limit") > F.col("own") * F.col("weight"))
        .withColumn("level", F.min_by("own", F.when(F.col("free"), F.col("limit") / F.col("weight"))).over(everything))
    )
    target = F.when(F.col("level").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("level") * F.col("weight")))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, id_col: str, text_col: str, source_col: str,
    weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17,
) -> DataFrame:
    """Add size, source_size, target and copies: how often the mix takes each document.

    A source's rate is target / source_size. A document is taken floor(rate)
    times, and once more with probability equal to the fraction, drawn from a
    hash of its id and size, so reruns agree. Null and empty texts have size
    0. Null sources are one source. A source without words is not taken.
    Repeated rows are taken alike. Columns of ``docs`` keep their names;
    the added ones must not be among them.
    """
    sized = docs.withColumn("size", text_size(F.col(text_col)))
    totals = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most).toDF("_source", "source_size", "target")
    targets = targets.checkpoint()
    few = targets.count() <= BROADCAST_SOURCES
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col("size")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (
        sized.join(F.broadcast(targets) if few else targets, F.col(source_col).eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))
        .drop("_source")
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes."""
    return mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
