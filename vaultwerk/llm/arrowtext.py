"""Vectorised word handling for Arrow batches inside Spark tasks.

Words are runs of characters other than ASCII white space; A-Z is
lower-cased. Everything works on slices of a few megabytes of text, so a
task's memory does not grow with its partition or with long documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    """Words of a text column: text i owns codes[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def bounded(batches: Iterator[pa.RecordBatch], *columns: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``limit`` bytes of the named text columns."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.zeros(batch.num_rows, np.int64)
        for name in columns:
            size += pc.fill_null(pc.binary_length(batch[name]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def split_words(texts: pa.Array) -> Words:
    """Lower-cased words of every text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = lists.flatten()
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(real)])[ends]
    coded = flat.filter(pa.array(real)).dictionary_encode()
    return Words(starts, coded.indices.to_numpy(), coded.dictionary)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, equal in every task and run."""
    if not len(vocabulary):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(vocabulary.to_pandas().to_numpy(dtype=object), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a non-null text column, and where each text starts in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_function(judge: Callable[[pa.Array], pa.Array], kind: str) -> Callable[[Column], Column]:
    """A column function that hands ``judge`` slices of bounded size of a text column."""

    def whole(texts: pa.Array) -> pa.Array:
        parts = [judge(part["text"]) for part in bounded([pa.RecordBatch.from_arrays([texts], ["text"])], "text")]
        return pa.concat_arrays(parts) if parts else judge(texts)

    whole.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(whole, kind)
