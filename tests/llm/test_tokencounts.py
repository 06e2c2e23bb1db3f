"""Cached token counts against the tokenizers' own libraries."""

import os

import pytest
from tokenizers import Tokenizer

from vaultwerk.llm import tokencounts
from vaultwerk.session import scratch_path

TEXTS = ["one two", None, "", "one two", "end<|endoftext|>here", "ünï  \n code " * 5000, " ", "\x00", "one two "]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def counted(spark, texts, cache, name="byte_bpe_50k.json"):
    docs = spark.createDataFrame([(i // 2 or None, t, "x", 1) for i, t in enumerate(texts)], "doc string, body string, content string, id int")
    return sorted((r.id or "", r.n_bytes, r.n_tokens) for r in tokencounts.count_tokens(docs, "doc", "body", path(name), cache).collect())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_the_librarys(spark, name):
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path(name))
        count = lambda t: len(pieces.encode(t))
    else:
        tokenizer = Tokenizer.from_file(path(name))
        count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    expected = sorted((str(i // 2) if i // 2 else "", len((t or "").encode()), count(t or "")) for i, t in enumerate(TEXTS))
    assert counted(spark, TEXTS, scratch_path(spark, "counts"), name) == expected


def test_only_missing_texts_are_encoded(spark):
    cache = scratch_path(spark, "counts")
    stored = lambda: spark.read.parquet(cache).count()
    first = counted(spark, TEXTS, cache)
    distinct = len({t or "" for t in TEXTS})
    assert stored() == distinct
    assert counted(spark, TEXTS, cache) == first and stored() == distinct
    counted(spark, [*TEXTS, "new", "new"], cache)
    assert stored() == distinct + 1
    counted(spark, TEXTS, cache, "word_bpe_49k.json")  # another tokenizer's counts stand apart
    assert stored() == 2 * distinct + 1
    assert counted(spark, [], cache) == []


def test_stored_counts_are_used(spark):
    cache = scratch_path(spark, "counts")
    counted(spark, ["a b c"], cache)
    changed = scratch_path(spark, "counts")
    spark.read.parquet(cache).selectExpr("content", "n_tokens + 100 as n_tokens", "tokenizer").write.partitionBy("tokenizer").parquet(changed)
    assert counted(spark, ["a b c"], changed)[0][2] == counted(spark, ["a b c"], cache)[0][2] + 100
