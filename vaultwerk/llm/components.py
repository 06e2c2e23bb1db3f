"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwerk.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every id that occurs in ``links`` (a, b) its component.

    Returns id and class_id, the smallest id of the component. Each pass
    hangs an id's larger neighbours, then its smaller ones, on the smallest
    neighbour, until every component is a star; the number of passes grows
    with the logarithm of the longest path. Links of an id to itself and
    repeated links have no effect; an empty table gives an empty result.
    """
    edges = stored(_down(links), "links")
    while not edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty() or not (
        edges.groupBy("a").count().filter("count > 1").isEmpty()
    ):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        up = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = _down(up)
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("e")).select("e.*")
        edges = stored(_down(down), "links")
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("class_id", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id")).unionByName(roots)


def _down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
