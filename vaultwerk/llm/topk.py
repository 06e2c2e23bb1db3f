"""Exact search for the vectors with the largest inner products.

Vectors are cut into segments. From the segments' means and deviations
follows a lower bound of the distance between two vectors, and with their
lengths an upper bound of their inner product. Blocks of vectors are held
against blocks of queries: first by one segment, then by more, and only what
can still enter a query's best k is computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (1, 4, 16)
# Queries sent to all tasks at once; more are searched in turns.
QUERY_BLOCK = 4096
ROW_BLOCK = 1024


def quantize(vector: Column, scale: float) -> Column:
    """floor(scale * x) of each component; null if a component is null or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(scale)).cast("double")))


def top_products(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """For each query row, the k other rows with the largest integer inner products.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    id. Vectors that are null or hold null or non-finite components take no
    part. A shorter vector counts as filled up with zeros. Scores are exact
    while they stay below 2^53. A row is never its own match, nor is one with
    the same id. Fewer than k other rows give fewer results; an empty table
    gives none.
    """
    rows = vectors.select(
        F.col(id_col).alias("id"), quantize(F.col(vector_col), scale).alias("vector"), is_query.alias("is_query")
    ).filter("vector is not null and id is not null")
    queries = rows.filter("is_query").select("id", "vector")
    turns = max(1, -(-queries.count() // QUERY_BLOCK))
    found = [_search(rows.select("id", "vector"), queries.filter(F.pmod(F.xxhash64("id"), F.lit(turns)) == turn), k) for turn in range(turns)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return result.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each task's best k for one block of queries."""
    block = queries.toPandas()
    asked = block["id"].to_numpy(np.int64)
    points = _matrix(block["vector"], 0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(asked, points, k)
        for batch in batches:
            for at in range(0, batch.num_rows, ROW_BLOCK):
                part = batch.slice(at, ROW_BLOCK)
                best.offer(part["id"].to_numpy(), _matrix(part["vector"].to_numpy(zero_copy_only=False), points.shape[1]))
        yield pa.RecordBatch.from_pandas(best.found, preserve_index=False)

    return rows.mapInArrow(search, "query_id long, vec_id long, score long")


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros to a common width that all segment numbers divide."""
    size = np.array([len(v) for v in vectors], np.int64)
    width = max(width, -(-int(size.max(initial=1)) // SEGMENTS[-1]) * SEGMENTS[-1])
    out = np.zeros((len(size), width))
    if len(size) and (size == size[0]).all():
        out[:, : size[0]] = np.stack(vectors)
    else:
        for row, v in zip(out, vectors):
            row[: len(v)] = v
    return out


def summary(points: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that products of summaries bound products of vectors."""
    parts = points.reshape(len(points), segments, -1)
    mean = parts.mean(axis=2)
    spread = np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2))
    return np.concatenate([mean * np.sqrt(parts.shape[2]), spread], axis=1)


class Best:
    """The k best matches so far of each query."""

    def __init__(self, asked: np.ndarray, points: np.ndarray, k: int):
        self.asked, self.points, self.k = asked, points, k
        self.summaries = [summary(points, n) for n in SEGMENTS]
        self.least = np.full(len(asked), -np.inf)  # score of the k-th match
        self.found = pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})

    def offer(self, ids: np.ndarray, points: np.ndarray) -> None:
        if not len(self.asked) or not len(ids):
            return
        width = max(points.shape[1], self.points.shape[1])
        if points.shape[1] < width:
            points = np.pad(points, ((0, 0), (0, width - points.shape[1])))
        ours = self.points if self.points.shape[1] == width else np.pad(self.points, ((0, 0), (0, width - self.points.shape[1])))
        summaries = self.summaries if ours is self.points else [summary(ours, n) for n in SEGMENTS]
        rows, columns = np.arange(len(self.asked)), np.arange(len(ids))
        if np.isfinite(self.least).any():
            for n, own in zip(SEGMENTS, summaries):
                bound = own[rows] @ summary(points[columns], n).T
                open_ = bound >= self.least[rows, None] - 1e-6 * np.abs(bound) - 0.5
                rows, columns = rows[open_.any(axis=1)], columns[open_.any(axis=0)]
                if not len(rows):
                    return
        score = ours[rows] @ points[columns].T
        score[self.asked[rows, None] == ids[None, columns]] = -np.inf
        floor = self.least[rows]
        if score.shape[1] > self.k:
            floor = np.maximum(floor, np.partition(score, -self.k, axis=1)[:, -self.k])
        query, column = np.nonzero((score >= floor[:, None]) & np.isfinite(score))
        fresh = pd.DataFrame({
            "query_id": self.asked[rows[query]], "vec_id": ids[columns[column]], "score": score[query, column].astype(np.int64)
        })
        both = pd.concat([self.found, fresh]).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        self.found = both[both.groupby("query_id").cumcount() < self.k]
        last = self.found.groupby("query_id")["score"].agg(["size", "min"])
        last = last[last["size"] == self.k]["min"]
        self.least = last.reindex(self.asked).fillna(-np.inf).to_numpy()
