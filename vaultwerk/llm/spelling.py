"""Spelling variants: words one edit apart, led to their most frequent form.

Words are compared through their letter counts. In a block of words, one
matrix product gives all squared distances between those counts; one edit
changes them by one (a letter more or less) or two (another letter), and the
few pairs that close are then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwerk.llm.arrowtext import bounded, split_words
from vaultwerk.llm.stored import stored

NOT_LETTERS = r"[^A-Za-z\x{C0}-\x{FF}]+"
# Words of one block, and of the small blocks that are multiplied together.
BLOCK_WORDS = 1024
PRODUCT_WORDS = 256


def count_words(docs: DataFrame, text_col: str, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words (runs of Latin letters, A-Z lower-cased) and their numbers n in all texts.

    Words with fewer characters or occurrences are left out; a null text has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            words = split_words(pc.replace_substring_regex(pc.fill_null(batch["text"], ""), NOT_LETTERS, " "))
            n = pa.array(np.bincount(words.codes, minlength=len(words.vocabulary)))
            long = pc.greater_equal(pc.utf8_length(words.vocabulary), min_length)
            yield pa.RecordBatch.from_arrays([words.vocabulary, n], ["word", "n"]).filter(long)

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether inserting, deleting or replacing exactly one character turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[at + (len(a) == len(b)) :] == b[at + 1 :]


def near_pairs(words: list[str]) -> list[tuple[int, int]]:
    """Positions of all pairs of distinct words that are one edit apart."""
    letters, column = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), return_inverse=True)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(owner * len(letters) + column, minlength=len(words) * len(letters))
    counts = counts.reshape(len(words), len(letters)).astype(np.float64)
    product = counts @ counts.T
    size = product.diagonal()
    distance = size[:, None] + size - 2 * product
    close = np.argwhere(np.triu((distance > 0) & (distance <= 2))).tolist()
    return [(i, j) for i, j in close if one_edit_apart(words[i], words[j])]


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of words (word, near) that are one edit apart, with near's n.

    Of two such words, one half is the same: the edit lies in the other. So
    words are blocked by length, each with the next longer ones, and by either
    half. A block with many words is split, and every two of its parts meet.
    """
    length = F.length("word")
    blocks = []
    for shorter in (length, length - 1):  # the word as the shorter and as the longer of a pair
        half = F.floor(shorter / 2).cast("int")
        blocks += [
            F.struct(shorter.alias("length"), F.lit(0).alias("half"), F.xxhash64(F.substring("word", F.lit(1), half)).alias("key")),
            F.struct(shorter.alias("length"), F.lit(1).alias("half"), F.xxhash64(F.right("word", shorter - half)).alias("key")),
        ]
    blocked = words.select("word", "n", F.explode(F.array(*blocks)).alias("block"))
    sizes = blocked.groupBy("block").agg(F.count("*").alias("size")).filter("size > 1")
    parts = F.ceil(F.col("size") / BLOCK_WORDS).cast("int")
    part = F.pmod(F.xxhash64("word"), parts).cast("int")
    split = blocked.join(sizes, "block").select(
        "word", "n", "block", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    )
    met = split.groupBy("block", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    lists = met.agg(F.collect_list(F.struct("word", "n")).alias("words")).select("words")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.list_value_length(batch["words"]).to_numpy())
            flat = batch["words"].flatten()
            text, n = flat.field("word"), flat.field("n").to_numpy()
            start = 0
            while start < len(flat):  # whole blocks, as many as fit, one at least
                end = ends[max(np.searchsorted(ends, start + PRODUCT_WORDS, "right") - 1, np.searchsorted(ends, start, "right"))]
                pairs = near_pairs(text[start:end].to_pylist())
                both = np.array(pairs + [(j, i) for i, j in pairs], np.int64).reshape(-1, 2) + start
                columns = [text.take(pa.array(both[:, 0])), text.take(pa.array(both[:, 1])), pa.array(n[both[:, 1]])]
                yield pa.RecordBatch.from_arrays(columns, ["word", "near", "near_n"])
                start = end

    return lists.mapInArrow(compare, "word string, near string, near_n long").distinct()


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Lead every word to the form that it is likely a variant of.

    ``words`` holds each word once, with its number n. A word's form is the
    most frequent word one edit away (ties: the first in code-point order), if
    that is at least ``ratio`` (2 or more) times as frequent. Returns word, form, root (where
    following the forms ends; the word itself if it has none), n, n_near (words
    one edit away) and form_n. Null words are left out.
    """
    words = stored(words.filter("word is not null").select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.n") >= ratio * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best.word")).alias("form"), F.when(has_form, -F.col("best.n")).alias("form_n"),
    ), "forms")
    # Each pass doubles the steps that a word has gone; n doubles with every step, so few passes do.
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not roots.filter("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        ), "roots")
    return forms.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
