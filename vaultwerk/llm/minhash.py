"""Near-duplicate classes from consistent weighted samples of TF-IDF shingles.

Five words in a row are a shingle. Its weight in a text is its number of
occurrences times a factor that falls with the share of documents holding it.
Improved consistent weighted sampling draws VALUES samples from each text, so
that two texts share a sample with a chance equal to their weighted Jaccard
similarity. Texts that share all samples of a band are candidates; candidates
are verified on their whole texts, and verified links joined into classes.

Texts with equal shingles are one text from the first shuffle on. In a band's
bucket all texts are held against one of them first, so a large group of copies
costs a row per text, not per pair. Where that leaves texts of several classes
in a bucket, links between the classes are searched exactly, by the rarest
shingles of each text: two texts can only be similar if the rarest shingle
that they share stands near the front of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwerk.llm.arrowtext import bounded, mix, split_words, word_hashes
from vaultwerk.llm.components import connected_components
from vaultwerk.llm.stored import stored

SHINGLE = 5
BANDS, ROWS = 14, 4
VALUES = BANDS * ROWS
# Document frequencies are counted in this many hashed cells. A cell holds
# about the average text length / CELLS of all documents besides its own
# shingle's, so shares below some tenths of a per cent are not told apart,
# at any size of the corpus.
CELLS = 1 << 18
# Candidates must agree in this many samples; texts 80 % alike agree in 45 of 56 on average.
LEAST_EQUAL = 26

_ID_BITS = np.uint64(44)


def _draws() -> np.ndarray:
    """Tables of (1 / r, beta, ln c + r * beta - r, r) for each sample; a shingle's hash picks the row."""
    random = np.random.default_rng(11)
    r = random.gamma(2, 1, (VALUES, 4096))
    c = random.gamma(2, 1, (VALUES, 4096))
    beta = random.uniform(0, 1, (VALUES, 4096))
    return np.stack([1 / r, beta, np.log(c) + r * beta - r, r], axis=1).astype(np.float32)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: text number, 44-bit shingle id, occurrences; sorted.

    A text of fewer words than a shingle has one shingle of all its words; a
    text without words has none.
    """
    words = split_words(texts)
    rows = len(words.starts) - 1
    hashed = mix(word_hashes(words.vocabulary))[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    count = np.diff(words.starts)
    padded = np.concatenate([hashed, np.zeros(SHINGLE, np.uint64)])
    place = np.arange(len(hashed)) - np.repeat(words.starts[:-1], count)
    left = np.repeat(count, count) - place
    keep = (left >= SHINGLE) | (place == 0)
    at = np.flatnonzero(keep)
    whole = np.minimum(left[at], SHINGLE)
    value = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        value = value * np.uint64(0x9E3779B97F4A7C15) + np.where(k < whole, padded[at + k], np.uint64(k))
    key = np.repeat(np.arange(rows), count)[at].astype(np.uint64) << _ID_BITS | mix(value) >> (np.uint64(64) - _ID_BITS)
    key.sort()
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
    key, n = key[first], np.diff([*first, len(key)]) if len(first) else np.zeros(0, int)
    return (key >> _ID_BITS).astype(np.int64), key & ((np.uint64(1) << _ID_BITS) - np.uint64(1)), np.asarray(n, np.float32)


def shingle_weights(docs: DataFrame, text_col: str) -> np.ndarray:
    """The factor of each cell: 1 for a shingle in all documents, up to 2 for the rarest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in bounded(batches, "text"):
            total += np.bincount((shingles(batch["text"])[1] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["cell", "n"])

    texts = docs.select(F.col(text_col).alias("text"))
    cells = texts.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    share = np.full(CELLS, 1.0 / CELLS)
    share[cells["cell"]] = np.clip(cells["n"] / max(texts.count(), 1), 1.0 / CELLS, 1.0)
    return (1 - np.log(share) / np.log(CELLS)).astype(np.float32)


def sample(texts: pa.Array, weights: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: VALUES samples, and two 64-bit sums that identify its shingles.

    Texts without words have zeros only.
    """
    owner, key, n = shingles(texts)
    values = np.zeros((len(texts), VALUES), np.uint64)
    sums = np.zeros((2, len(texts)), np.uint64)
    if not len(key):
        return values, sums[0], sums[1]
    start = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    rows = owner[start]
    for s, salt in zip(sums, (1, 2)):
        s[rows] = np.add.reduceat(mix(key * np.uint64(2 * salt + 1) + n.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), start)
    log_weight = np.log(n * weights[(key % np.uint64(CELLS)).astype(np.int64)])
    low = key & np.uint64(0xFFFFFFFF)
    scrambled = mix(key)
    for i in range(VALUES):
        row = ((scrambled * np.uint64(2 * i + 0x9E3779B1)) >> np.uint64(52)).astype(np.int64)
        inverse, beta, level, r = (table[row] for table in draws[i])
        cost = level - r * np.floor(log_weight * inverse + beta)
        # Non-negative floats order like their bits; the shingle breaks ties.
        packed = np.maximum(cost + 200, 0).astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | low
        values[rows, i] = np.minimum.reduceat(packed, start)
    return values, sums[0], sums[1]


def similarity(left: pa.Array, right: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts; 1 for two texts without words."""
    parts = [shingles(side) for side in (left, right)]
    key = np.concatenate([o.astype(np.uint64) << _ID_BITS | k for o, k, _ in parts])
    weight = np.concatenate([n * weights[(k % np.uint64(CELLS)).astype(np.int64)] for _, k, n in parts])
    total = np.bincount(np.concatenate([o for o, _, _ in parts]), weight, len(left))
    order = np.argsort(key, kind="stable")
    key, weight = key[order], weight[order]
    same = np.flatnonzero(key[1:] == key[:-1])
    both = np.bincount((key[same] >> _ID_BITS).astype(np.int64), np.minimum(weight[same], weight[same + 1]), len(left))
    return np.where(total > 0, both / np.maximum(total - both, 1e-9), 1.0)


def rarest_shingles(texts: pa.Array, weights: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """The shingles by which a text can be found: text number, shingle, weight before it, weight of the text.

    Shingles are in one order for all texts, rarest first. At most a share of
    ``1 - threshold`` of a text's weight can lie before the first shingle that
    it has in common with a similar text, so the others are left out.
    """
    owner, key, n = shingles(texts)
    factor = weights[(key % np.uint64(CELLS)).astype(np.int64)]
    order = np.lexsort((key, -factor, owner))
    owner, key = owner[order], key[order]
    weight = (n * factor)[order].astype(np.float64)
    total = np.bincount(owner, weight, len(texts))
    before = np.cumsum(weight) - weight - (np.cumsum(total) - total)[owner]
    front = before <= (1 - threshold) * total[owner] + 1e-3
    return owner[front], key[front], before[front], total[owner[front]]


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8) -> DataFrame:
    """Return id, class_id and copies for every row with an id.

    ``class_id`` is the smallest id of the class and ``copies`` the number of
    rows with the same shingles. Texts without words (null, empty, white
    space) are copies of each other. Ids must be integers; rows that share an
    id stay in the table, and join their classes if their texts differ. An
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    weights, draws = shingle_weights(texts, "text"), _draws()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            values, one, two = sample(batch["text"], weights, draws)
            bands = values.reshape(-1, BANDS, ROWS)
            key = np.zeros(bands.shape[:2], np.uint64)
            for k in range(ROWS):
                key = mix(key + bands[:, :, k] + np.arange(BANDS, dtype=np.uint64))
            lists = lambda x, kind: pa.ListArray.from_arrays(
                pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(np.ascontiguousarray(x).view(kind).ravel())
            )
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                lists(key, np.int64), lists((mix(values) >> np.uint64(32)).astype(np.uint32), np.int32),
            ], ["id", "one", "two", "bands", "samples"])

    kind = docs.schema[id_col].dataType.simpleString()
    signed = stored(texts.mapInArrow(sign, f"id {kind}, one long, two long, bands array<long>, samples array<int>"), "signatures")
    same = signed.groupBy("one", "two").agg(F.min("id").alias("text_id"), F.count("*").alias("copies"))
    rows = stored(signed.select("id", "one", "two").join(same, ["one", "two"]).select("id", "text_id", "copies"), "copies")

    first = signed.join(rows.filter("id = text_id").select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    spread = first.select("id", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).filter("n > 1").drop("n")
    buckets = stored(spread.join(shared, "band"), "buckets")
    pool = stored(
        texts.join(buckets.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
        .join(first.select("id", "samples"), "id"), "candidates",
    )

    def verify(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) whose whole texts are similar enough."""
        def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bounded(batches, "left", "right"):
                good = pa.array(similarity(batch["left"], batch["right"], weights) >= threshold)
                yield batch.select(["a", "b"]).filter(good)

        equal = F.size(F.filter(F.zip_with("x", "y", lambda x, y: x == y), lambda same: same))
        near = (
            pairs.distinct().join(pool.select(F.col("id").alias("a"), F.col("samples").alias("x")), "a")
            .join(pool.select(F.col("id").alias("b"), F.col("samples").alias("y")), "b")
            .filter(equal >= LEAST_EQUAL).select("a", "b")
        )
        whole = near.join(pool.select(F.col("id").alias("a"), F.col("text").alias("left")), "a").join(
            pool.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
        return whole.select("a", "b", "left", "right").mapInArrow(check, f"a {kind}, b {kind}")

    links = stored(verify(buckets.filter("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))), "links")
    classes = connected_components(links)
    labelled = buckets.join(classes, "id", "left").select("band", "id", F.coalesce("class_id", "id").alias("own"))
    several = labelled.groupBy("band").agg(F.min("own").alias("low"), F.max("own").alias("high")).filter("low < high")
    apart = labelled.join(several, "band", "left_semi").select("id", "own").distinct()

    def front(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            owner, key, before, total = rarest_shingles(batch["text"], weights, threshold)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(owner)), batch["own"].take(pa.array(owner)),
                 pa.array(key.astype(np.int64)), pa.array(before), pa.array(total)],
                ["id", "own", "shingle", "before", "total"],
            )

    rare = stored(
        pool.select("id", "text").join(apart, "id").select("id", "own", "text")
        .mapInArrow(front, f"id {kind}, own {kind}, shingle long, before double, total double"), "shingles",
    )
    # Only texts outside a shingle's largest class are held against all that have it.
    largest = (
        rare.groupBy("shingle", "own").agg(F.count("*").alias("n")).groupBy("shingle")
        .agg(F.max_by("own", F.struct("n", "own")).alias("largest"), F.count("*").alias("classes"))
        .filter("classes > 1").drop("classes")
    )
    found = rare.join(largest, "shingle").withColumn("stray", F.col("own") != F.col("largest")).drop("largest")
    x, y = found.filter("stray").alias("x"), found.alias("y")
    shared_weight = F.least(F.expr("x.total - x.before"), F.expr("y.total - y.before"))
    needed = threshold / (1 + threshold) * F.expr("x.total + y.total") - 1e-3
    pairs = x.join(y, F.expr("x.shingle = y.shingle and x.own <> y.own and (not y.stray or y.id < x.id)") & (
        shared_weight >= needed
    )).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    more = stored(verify(pairs), "links")
    if not more.isEmpty():
        classes = connected_components(links.unionByName(more))
    return rows.join(classes.withColumnRenamed("id", "text_id"), "text_id", "left").select(
        "id", F.coalesce("class_id", "text_id").alias("class_id"), "copies"
    )
