"""Intermediate tables kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultwerk.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh scratch folder and read it back.

    Cuts the lineage: a lost executor costs no recomputation, and readers
    prune columns as from any Parquet table.
    """
    path = scratch_path(df.sparkSession, name)
    # Small row groups keep writers of wide binary columns within their memory.
    df.write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
