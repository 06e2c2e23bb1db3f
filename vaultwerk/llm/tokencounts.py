"""Token counts of texts, remembered by digest.

Equal texts have equal counts, so a count is stored once, under the digest of
the text and of the tokenizer that made it. A run encodes each text that the
cache lacks once, however many copies it has, and appends what it counted.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from importlib.metadata import version

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwerk.llm.arrowtext import bounded
from vaultwerk.llm.stored import stored
from vaultwerk.model import struct_of
from vaultwerk.operators.skew import join_frequent
from vaultwerk.sources.extracts import stored_or_empty

CACHE_SCHEMA = struct_of((("content", "string"), ("n_tokens", "bigint"), ("tokenizer", "string")))
# Text that is encoded at a time: an encoding takes some fifty times the bytes of its text.
ENCODE_BYTES = 1 << 20
# A text on more than this share of all rows is joined by broadcast.
FREQUENT_SHARE = 0.001


@lru_cache(maxsize=4)
def token_counter(library: str, definition: bytes) -> Callable[[list[str]], list[int]]:
    """Counts tokens as the tokenizer's own library does, without begin, end, truncation or padding."""
    if library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=definition)
        return lambda texts: [len(ids) for ids in pieces.encode(texts)]
    from tokenizers import Tokenizer

    # A task has one core; more threads would each hold on to memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    tokenizer_path: str,
    cache: str,
    normal: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Every row's id, n_bytes (UTF-8) and n_tokens.

    ``tokenizer_path`` names a ``.json`` file of tokenizers or a ``.model`` file
    of sentencepiece; ``cache`` is the folder that keeps the counts. ``normal``
    may map texts to a form that the tokenizer counts alike, such as lower case
    for one that ignores case; that form is digested and encoded. A null text
    counts as empty. Repeated rows are counted each; ids may repeat or be null.
    """
    with open(tokenizer_path, "rb") as file:
        definition = file.read()
    library = "sentencepiece" if os.path.splitext(tokenizer_path)[1] == ".model" else "tokenizers"
    tokenizer = hashlib.sha256(f"{library} {version(library)}\n".encode() + definition).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), normal(text).alias("text")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in batch["text"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], content], ["id", "n_bytes", "content"])

    # Taken in Python, so its workers start while the executors' heaps are small.
    id_type = texts.schema["id"].dataType.simpleString()
    keyed = stored(texts.mapInArrow(digest, f"id {id_type}, n_bytes long, content string"), "text-digests")
    texts = texts.withColumn("content", F.sha2("text", 256))
    contents = keyed.groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    def known() -> DataFrame:
        return stored_or_empty(docs.sparkSession, cache, CACHE_SCHEMA).filter(F.col("tokenizer") == tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(library, definition)
        for batch in bounded(batches, "text", limit=ENCODE_BYTES):
            n = pa.array(count(batch["text"].to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["content"], n], ["content", "n_tokens"])
        pa.default_memory_pool().release_unused()  # workers live on between tasks

    # One copy of each missing text is picked by its id, so copies don't travel.
    missing = contents.join(known(), "content", "left_anti").select(F.col("content").alias("_content"), F.col("id").alias("_id"))
    picked = texts.join(missing, (F.col("content") == F.col("_content")) & F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    counted = picked.select("content", "text").mapInArrow(encode, "content string, n_tokens long")
    counted.withColumn("tokenizer", F.lit(tokenizer)).write.partitionBy("tokenizer").mode("append").parquet(cache)

    counts = known().groupBy("content").agg(F.max("n_tokens").alias("n_tokens")).join(contents.drop("id"), "content")
    frequent = F.col("copies") > keyed.count() * FREQUENT_SHARE
    return join_frequent(keyed, counts, "content", frequent).select("id", "n_bytes", "n_tokens")
