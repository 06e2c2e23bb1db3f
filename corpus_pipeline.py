"""From raw documents to packed training sequences, stage by stage.

``run(spark, folder)`` reads ``documents`` from the folder. Every stage's
result is written as Parquet to the shared checkpoint folder and read again by
the next one, so a failed run loses at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultwerk.llm import stages
from vaultwerk.session import scratch_path

STAGES = [
    ("quality", stages.keep_good_quality),
    ("language", stages.keep_known_language),
    ("near_duplicates", stages.drop_near_duplicates),
    ("mix", stages.mix_to_weights),
    ("pack", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns where each document lies in which sequence."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
