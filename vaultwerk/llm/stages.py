"""The steps that turn a document table into packed training sequences.

Each step takes a session, the documents that the step before it kept, and
the folder with the other tables. All but the last return documents with
unchanged columns; further columns of any name pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwerk.llm import language, minhash, mixing, packing, quality
from vaultwerk.llm.queries import ACCEPTED_QUALITY, id_remainder, quality_model


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are unlikely to be labelled as good; a null text counts as empty."""
    _, model = quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality.text_quality(F.col("text"), model) >= ACCEPTED_QUALITY)


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those of which no language makes up half."""
    model = language.learn(docs.filter(id_remainder("doc_id", 5) != 0), "text", "lang")
    if not model.languages:  # nothing is labelled, so nothing can be told apart
        return docs
    return docs.filter(language.language_mixture(F.col("text"), model)["score"] >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies.

    Rows without an id stay, as nothing tells them apart. Rows that share an
    id are one document and stay or go together.
    """
    found = minhash.near_duplicates(docs, "doc_id", "text")
    repeats = found.filter("id <> class_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin documents so that sources reach their target weights."""
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("_row"))
    mixed = mixing.mix_sources(rows, "doc_id", "text", "source")
    return mixing.take_copies(mixed).select("_row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 2,048 words; copies and texts of one source stay apart."""
    text = F.col("text")
    placed = packing.pack(docs.select("doc_id", "text", "source"), "doc_id", mixing.text_size(text), F.col("source"), text)
    return placed.withColumnRenamed("id", "doc_id")
