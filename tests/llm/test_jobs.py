"""Whole jobs over a folder of tables: the corpus pipeline, and what held-out rows may tell the models."""

import zlib
from collections import defaultdict

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from vaultwerk.llm import queries
from vaultwerk.session import scratch_path

CAPACITY = 2048


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_pipeline_packs_what_it_keeps(spark, request, folder):
    path = request.getfixturevalue(folder)
    docs = {r.doc_id: r for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    placed = corpus_pipeline.run(spark, path).collect()
    assert placed and {r.doc_id for r in placed} <= set(docs)
    bins = defaultdict(list)
    for r in placed:
        assert r.start % CAPACITY == 0 and 0 <= r.words <= CAPACITY
        if r.bin is not None:
            bins[r.bin].append(r)
    for parts in bins.values():
        parts.sort(key=lambda r: r.bin_offset)
        assert all(a.bin_offset + a.words <= b.bin_offset for a, b in zip(parts, parts[1:]))
        assert parts[-1].bin_offset + parts[-1].words <= CAPACITY
        for column in ("source", "text"):  # texts of one source, and copies, lie in different sequences
            values = [v for r in parts if (v := docs[r.doc_id][column]) is not None]
            assert len(values) == len(set(values))
    kept = [docs[i].text for i in {r.doc_id for r in placed} if docs[i].text]
    assert len(kept) == len(set(kept))


def test_held_out_rows_teach_nothing(spark, small_dir):
    """Other labels and languages on held-out rows change no score."""
    changed = scratch_path(spark, "other-labels")
    held_out = queries.id_remainder("doc_id", 5) == 0
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    docs.withColumn("lang", F.when(held_out, F.lit("xx")).otherwise(F.col("lang"))).write.parquet(f"{changed}/documents.parquet")
    flipped = F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality")).cast(labels.schema["quality"].dataType)
    labels.withColumn("quality", flipped).write.parquet(f"{changed}/labels.parquet")
    for job, guess in ((queries.document_quality, "predicted"), (queries.document_language, "lang_pred")):
        before, after = ({r.doc_id: r for r in job(spark, path).collect()} for path in (small_dir, changed))
        assert before.keys() == after.keys()
        for i, r in before.items():
            assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
            assert r[guess] == after[i][guess] and r.score == pytest.approx(after[i].score, abs=1e-6)


def test_pages_are_judged_by_their_documents_labels(spark, small_dir):
    """With every label bad, hosts with many labelled pages get a worse reputation than with every label good."""
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    worst = []
    for good in (1, 0):
        folder = scratch_path(spark, "judged")
        pages.write.parquet(f"{folder}/pages.parquet")
        labels.withColumns({"quality": F.lit(good), "toxic": F.lit(0)}).write.parquet(f"{folder}/labels.parquet")
        worst.append(queries.url_verdicts(spark, folder).agg(F.max("bad_low")).first()[0])
    assert worst[0] < worst[1]
