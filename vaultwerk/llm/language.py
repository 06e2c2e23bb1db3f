"""Language identification as inference of a mixture of languages.

Letters are counted in overlapping groups of three bytes. Each language has
a distribution over these groups, learned from labelled texts. A text is
taken as a mixture: expectation-maximisation estimates the share of each
language, and the set of languages with the best penalised likelihood is
kept, so that a few foreign words do not add a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwerk.llm.arrowtext import bounded, text_bytes, text_function

GROUPS = 4096
PASSES = 8
ROWS = 128
UNKNOWN = "und"
# More labels than this are not languages; it bounds the model.
MOST_LANGUAGES = 1000

# A-Z become small, other ASCII characters one separator; bytes of other letters stay.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 0
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


class Model(NamedTuple):
    languages: list[str]
    chances: np.ndarray  # language x group


def letter_groups(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of letter groups for blocks of texts, one row per text."""
    raw, at = text_bytes(texts)
    folded = _FOLD[raw]
    for first in range(0, len(texts), ROWS):
        edge = at[first : first + ROWS + 1]
        part = folded[edge[0] : edge[-1]].astype(np.uint32)
        rows = len(edge) - 1
        if len(part) < 3:
            yield np.zeros((rows, GROUPS), np.float32)
            continue
        owner = np.repeat(np.arange(rows), np.diff(edge))
        packed = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        group = (packed * np.uint32(2654435761)) >> np.uint32(20)
        real = (owner[:-2] == owner[2:]) & (part[1:-1] > 0)
        counts = np.bincount(owner[:-2][real] * GROUPS + group[real], minlength=rows * GROUPS)
        yield counts.reshape(rows, GROUPS).astype(np.float32)


def learn(docs: DataFrame, text_col: str, language_col: str) -> Model:
    """Learn the languages that label any row; null labels and texts teach nothing."""
    labelled = docs.select(F.col(text_col).alias("text"), F.col(language_col).alias("lang")).filter(
        "text is not null and lang is not null"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in bounded(batches, "text"):
            names = batch["lang"].to_numpy(zero_copy_only=False)
            at = 0
            for counts in letter_groups(batch["text"]):
                part = names[at : at + len(counts)]
                at += len(counts)
                for name in set(part):
                    sums[name] = sums.get(name, 0) + counts[part == name].sum(axis=0, dtype=np.float64)
        for name, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen].astype(np.int64))], ["lang", "letters", "n"]
            )

    sums = labelled.mapInArrow(count, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    found = sums.limit(MOST_LANGUAGES * GROUPS + 1).toPandas()
    if len(found) > MOST_LANGUAGES * GROUPS:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    languages = sorted(found["lang"].unique())
    table = np.full((len(languages), GROUPS), 0.5)
    table[np.searchsorted(languages, found["lang"]), found["letters"]] += found["n"]
    return Model(languages, (table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def estimate(counts: np.ndarray, chances: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text and the log-likelihood, using only allowed languages."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for _ in range(PASSES):
        share = share * ((counts / np.maximum(share @ chances, 1e-12)) @ chances.T) / total
        share = share / np.maximum(share.sum(axis=1, keepdims=True), 1e-12)
    return share, (counts * np.log(np.maximum(share @ chances, 1e-12))).sum(axis=1)


def infer(counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Shares of the languages in the best set for each text; the shares of others are 0."""
    languages = len(chances)
    size = counts.sum(axis=1)
    penalty = 0.5 * np.log(np.maximum(size, 2)) + 2
    single = counts @ np.log(chances).T
    best = np.eye(languages, dtype=np.float32)[single.argmax(axis=1)]
    cost = penalty - single.max(axis=1)
    if languages == 1:
        return best
    share, fit = estimate(counts, chances, np.ones((len(counts), languages), np.float32))
    rank = np.argsort(np.argsort(-share, axis=1), axis=1)
    for n in range(2, languages + 1):
        # No set of n languages fits better than all of them do.
        open_ = np.flatnonzero(n * penalty - fit - 0.01 * size < cost)
        if not len(open_):
            break
        part, likely = estimate(counts[open_], chances, (rank[open_] < n).astype(np.float32))
        better = n * penalty[open_] - likely < cost[open_]
        best[open_[better]] = part[better]
        cost[open_[better]] = (n * penalty[open_] - likely)[better]
    return best


def language_mixture(text: Column, model: Model) -> Column:
    """A struct of lang_pred, score and languages for each text.

    ``lang_pred`` is the language with the largest share and ``score`` that
    share; ``languages`` lists all that the text is held to contain, largest
    first. A null text or one without a letter has the language "und", score
    0 and an empty list, as has every text if nothing was learned. Ties go
    to the first language by name.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def judge(texts: pa.Array) -> pa.StructArray:
        text = pc.fill_null(texts, "")
        real = pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False)
        if model.languages:
            share = np.concatenate([infer(counts, model.chances) for counts in letter_groups(text)])
        else:
            share, real = np.zeros((len(text), 1)), np.zeros(len(text), bool)
        top = share.argmax(axis=1)
        order = np.argsort(-share, axis=1, kind="stable")
        lists = [[names[j] for j in row if s[j] > 0.02] if ok else [] for row, s, ok in zip(order, share, real)]
        return pa.StructArray.from_arrays([
            pa.array(np.where(real, names[top], UNKNOWN), pa.string()),
            pa.array(np.where(real, np.minimum(share[np.arange(len(top)), top], 1), 0).astype(float)),
            pa.array(lists, pa.list_(pa.string())),
        ], ["lang_pred", "score", "languages"])

    return text_function(judge, "lang_pred string, score double, languages array<string>")(text)
