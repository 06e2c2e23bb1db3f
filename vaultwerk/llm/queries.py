"""Training-data jobs over a folder of Parquet tables.

Each function takes a session and the folder and applies one operator, with
the parameters meant for production, to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwerk.llm import language, minhash, mixing, packing, quality, reputation, spotsigs, suffixtree, tokencounts, tokenfile, topk
from vaultwerk.llm.stored import stored
from vaultwerk.session import scratch_path

URL_RULES = (
    reputation.Rule("net", "/", "block"),
    reputation.Rule("example.net", "/en/", "allow"),
    reputation.Rule("example.com", "/de/", "block"),
    reputation.Rule("org", "/fr/", "allow"),
)
ACCEPTED_QUALITY = 0.3
LONGEST_TOKENS = 512


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(id_col: str, parts: int) -> Column:
    """Deals documents into parts by the CRC-32 of the id's text; part 0 is never learned from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % parts


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its class of near copies."""
    found = minhash.near_duplicates(_table(spark, folder, "documents"), "doc_id", "text")
    return found.withColumnRenamed("id", "doc_id")


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, read them back, and list where each lies."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = scratch_path(spark, "tokens")
    tokenfile.write_tokens(_table(spark, folder, "documents"), "doc_id", "text", definition, 0, path)
    return tokenfile.read_digests(spark, path).withColumnRenamed("id", "doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's address by fixed rules, then by how its host's labelled documents turned out."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labels = _table(spark, folder, "labels").select(
        "doc_id", F.greatest(1 - F.col("quality"), F.col("toxic")).alias("bad")
    )
    url = F.col("url")
    # A page's address ends in the number of the document that was taken from it.
    addressed = pages.select(
        reputation.url_host(url).alias("host"),
        F.regexp_extract(reputation.url_path(url), r"/(\d{1,18})(?:\.\w+|/)?$", 1).try_cast("long").alias("doc_id"),
    )
    outcomes = addressed.join(labels, "doc_id").select("host", "bad")
    return reputation.judge_urls(pages, outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_low"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from nine tenths of them."""
    docs = _table(spark, folder, "documents")
    found = suffixtree.score_texts(docs, "doc_id", "text", id_remainder("doc_id", 10) == 0)
    return found.withColumnRenamed("id", "doc_id")


def quality_model(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, quality.Model]:
    """Statistics of all documents, and a model fitted to the labelled ones outside part 0."""
    described = stored(quality.describe(docs, "doc_id", "text"), "statistics")
    part = id_remainder("id", 5)
    labels = labels.filter("doc_id is not null and quality is not null").select(F.col("doc_id").alias("id"), "quality")
    return described, quality.fit(described.join(labels, "id").filter(part != 0), F.col("quality"), part)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, judged by its whole text."""
    described, model = quality_model(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return quality.score(described, model).select(
        F.col("id").alias("doc_id"), (id_remainder("id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED_QUALITY).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector, among all others."""
    vectors = _table(spark, folder, "embeddings")
    return topk.top_products(vectors, "vec_id", "embedding", F.col("vec_id") % 50 == 0)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document."""
    docs = _table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    model = language.learn(docs.filter(~held_out), "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_mixture(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times all words takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, "doc_id", "text", "source")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents before and after an edit."""
    found = spotsigs.edited_fingerprints(_table(spark, folder, "documents"), "doc_id", "text")
    return found.withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in sequences of 2,048 words; equal texts and texts of one source stay apart."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    text = F.col("text")
    placed = packing.pack(docs, "doc_id", mixing.text_size(text), F.col("source"), text)
    return placed.withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they are more than a sequence takes.

    ``cache`` names the folder that keeps counts between runs; without it, a new one is begun.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _table(spark, folder, "documents")
    found = tokencounts.count_tokens(docs, "doc_id", "text", tokenizer, cache or scratch_path(spark, "token-counts"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > LONGEST_TOKENS).alias("over_limit"))
