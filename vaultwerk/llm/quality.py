"""Text quality scores from document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics.
Tasks sum the normal equations of a ridge regression; what leaves the tasks
has a fixed size. Isotonic regression on out-of-fold predictions turns the
regression's values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwerk.llm.arrowtext import bounded, split_words, text_bytes, text_function

STATISTICS = (
    "length", "word_length", "upper", "digits", "stops", "symbols", "lines", "distinct_words", "repeated_lines",
    "top_word", "long_words", "plain_words", "symbol_words", "word_spread",
)
FEATURES = 192
WIDTH = 3.0  # of the kernel, in standard deviations
RIDGE = 1.0
FOLDS = 4
BINS = 512

# Kinds of bytes: 0 letters, 1 capitals, 2 digits, 3 stops, 4 other symbols, 5 blanks, 6 line ends.
_KIND = np.zeros(256, np.uint8)
_KIND[:128] = 4
_KIND[97:123] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[ord(c) for c in ".,;:'\"-?()"]] = 3
_KIND[[9, 32]] = 5
_KIND[[10, 13]] = 6


class Model(NamedTuple):
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # probability for each bin of the regression's value


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each non-null text; all 0 for an empty one."""
    raw, at = text_bytes(texts)
    rows = len(texts)
    owner = np.repeat(np.arange(rows), np.diff(at))
    kinds = np.bincount(owner * 7 + _KIND[raw], minlength=rows * 7).reshape(rows, 7).astype(float)
    size = np.maximum(np.diff(at), 1)
    words = split_words(texts)
    count = np.diff(words.starts)
    many = np.maximum(count, 1)
    whose = words.owners()
    known = max(len(words.vocabulary), 1)
    pair, n = np.unique(whose * known + words.codes, return_counts=True)
    top = np.zeros(rows)
    np.maximum.at(top, pair // known, n)
    length = pc.utf8_length(words.vocabulary).to_numpy() if known > 1 or len(words.vocabulary) else np.zeros(1)
    plain = pc.match_substring_regex(words.vocabulary, r"^\p{L}+[.,;:!?]?$").to_numpy(zero_copy_only=False)
    odd = pc.match_substring_regex(words.vocabulary, r"[^\p{L}\p{N}.,;:'\"()?-]").to_numpy(zero_copy_only=False)
    per_word = lambda x: np.bincount(whose, x[words.codes], rows) / many if len(words.codes) else np.zeros(rows)
    mean = per_word(length.astype(float))
    lines = pc.split_pattern(texts, "\n")
    flat = lines.flatten().dictionary_encode()
    of = np.repeat(np.arange(rows), np.diff(lines.offsets.to_numpy()))
    kept = np.unique(of * max(len(flat.dictionary), 1) + flat.indices.to_numpy()) // max(len(flat.dictionary), 1)
    total = np.maximum(np.bincount(of, minlength=rows), 1)
    return np.column_stack([
        np.log1p(count), mean, kinds[:, 1] / size, kinds[:, 2] / size, kinds[:, 3] / size, kinds[:, 4] / size,
        np.log1p(kinds[:, 6]), np.bincount(pair // known, minlength=rows) / many ** 0.9,
        1 - np.bincount(kept, minlength=rows) / total, top / many, per_word((length > 15).astype(float)),
        per_word(plain.astype(float)), per_word(odd.astype(float)),
        np.sqrt(np.maximum(per_word(length.astype(float) ** 2) - mean**2, 0)),
    ]) * (count > 0)[:, None]


def describe(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The statistics of every text as an array; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = statistics(pc.fill_null(batch["text"], ""))
            offsets = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))], ["id", "stats"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        measure, f"id {kind}, stats array<double>"
    )


def fourier(stats: np.ndarray, center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    random = np.random.default_rng(5)
    turn = random.normal(0, 1 / WIDTH, (len(STATISTICS), FEATURES))
    shift = random.uniform(0, 2 * np.pi, FEATURES)
    points = np.clip((stats - center) / scale, -8, 8)
    return np.column_stack([np.cos(points @ turn + shift) * np.sqrt(2 / FEATURES), np.ones(len(stats))])


def fit(labelled: DataFrame, label: Column, fold: Column) -> Model:
    """Fit to rows with ``stats``; ``label`` is 1 or 0 and ``fold`` deals rows into folds by number.

    Rows with a null label are left out. Without any row left, every text
    gets probability 0.5.
    """
    rows = labelled.select("stats", label.cast("double").alias("label"), F.pmod(fold, F.lit(FOLDS)).cast("int").alias("fold"))
    rows = rows.filter("label is not null")
    sums = rows.select([F.count("*").alias("n")] + [
        f(F.get("stats", F.lit(i))).alias(f"{name}{i}") for i in range(len(STATISTICS)) for name, f in (("m", F.avg), ("s", F.stddev_pop))
    ]).first()
    width = len(STATISTICS)
    if not sums["n"]:
        return Model(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), np.full(BINS, 0.5))
    center = np.array([sums[f"m{i}"] for i in range(width)])
    scale = np.maximum([sums[f"s{i}"] for i in range(width)], 1e-3)
    corner = np.triu_indices(FEATURES + 2)

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, FEATURES + 2, FEATURES + 2))
        for batch in batches:
            z = np.column_stack([fourier(_rows(batch["stats"]), center, scale), batch["label"].to_numpy()])
            for f in range(FOLDS):
                part = z[batch["fold"].to_numpy() == f]
                total[f] += part.T @ part
        for f in np.flatnonzero(total[:, -2, -2]):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(corner[0]), f, np.int32)), pa.array(np.arange(len(corner[0]))), pa.array(total[f][corner])], ["fold", "cell", "value"]
            )

    cells = rows.mapInArrow(normal_equations, "fold int, cell long, value double").groupBy("fold", "cell").agg(F.sum("value").alias("value")).toPandas()
    parts = np.zeros((FOLDS, FEATURES + 2, FEATURES + 2))
    parts[cells["fold"], corner[0][cells["cell"]], corner[1][cells["cell"]]] = cells["value"]
    parts = parts + np.triu(parts, 1).transpose(0, 2, 1)
    whole = parts.sum(axis=0)
    others = np.array([_solve(whole - part if (part[-2, -2] < whole[-2, -2]) else whole) for part in parts])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = fourier(_rows(batch["stats"]), center, scale)
            value = (z * others[batch["fold"].to_numpy()]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(_bin(value)), batch["label"]], ["bin", "label"])

    seen = rows.mapInArrow(binned, "bin long, label double").groupBy("bin").agg(F.count("*").alias("n"), F.sum("label").alias("k")).toPandas()
    return Model(center, scale, _solve(whole), isotonic(seen, whole[-2, -1] / whole[-2, -2]))


def _solve(sums: np.ndarray) -> np.ndarray:
    return np.linalg.solve(sums[:-1, :-1] + RIDGE * np.eye(FEATURES + 1), sums[:-1, -1])


def _bin(value: np.ndarray) -> np.ndarray:
    return np.clip(((value + 0.5) / 2 * BINS).astype(np.int64), 0, BINS - 1)


def isotonic(seen: pd.DataFrame, mean: float) -> np.ndarray:
    """Rising probabilities for all bins from counts n and positives k of some (pool adjacent violators)."""
    blocks: list[list[float]] = []  # last bin, rows, positives
    for at, n, k in seen.sort_values("bin")[["bin", "n", "k"]].itertuples(index=False):
        blocks.append([at, n, k])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [last[0], blocks[-1][1] + last[1], blocks[-1][2] + last[2]]
    ends = [b[0] for b in blocks]
    rates = np.array([(b[2] + mean) / (b[1] + 1) for b in blocks])
    return np.maximum.accumulate(rates[np.minimum(np.searchsorted(ends, np.arange(BINS)), len(ends) - 1)])


def score(described: DataFrame, model: Model) -> DataFrame:
    """Replace ``stats`` by ``score``, the probability of label 1."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                value = fourier(_rows(batch["stats"]), model.center, model.scale) @ model.weights
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.steps[_bin(value)])], ["id", "score"])

    kind = described.schema["id"].dataType.simpleString()
    return described.select("id", "stats").mapInArrow(judge, f"id {kind}, score double")


def text_quality(text: Column, model: Model) -> Column:
    """The probability of label 1 straight from the text; a null text counts as empty."""

    def judge(texts: pa.Array) -> pa.Array:
        stats = statistics(pc.fill_null(texts, ""))
        return pa.array(model.steps[_bin(fourier(stats, model.center, model.scale) @ model.weights)])

    return text_function(judge, "double")(text)


def _rows(stats: pa.ListArray) -> np.ndarray:
    return stats.flatten().to_numpy().reshape(len(stats), len(STATISTICS))
