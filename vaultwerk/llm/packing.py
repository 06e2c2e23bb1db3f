"""Pack documents into sequences of fixed length by conflict-constrained best fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents packed together; each such block has its own bins.
BLOCK_ROWS = 16_384
_PLACED = "id long, piece int, start long, words long, bin long, bin_offset long"


def pack(docs: DataFrame, id_col: str, size: Column, source: Column, cluster: Column, capacity: int = 2048) -> DataFrame:
    """Place every document in a bin of ``capacity`` words.

    A bin takes no two documents of one source and no two of one duplicate
    cluster. Within a block, documents go by falling size; each goes to the
    fullest bin that has room for it and does not conflict. A document longer
    than a bin is cut: its full pieces get bins of their own, the rest is
    placed like any other document.

    Returns one row per piece: id, piece (from 0), start (word offset in the
    document), words, bin and bin_offset. A document of size 0 or null has
    one row without a bin. Null sources are one source; a null cluster
    conflicts with nothing. Repeated rows are placed each.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.coalesce(source.cast("string"), F.lit("\0"))).alias("source"),
        F.when(cluster.isNotNull(), F.xxhash64(cluster)).alias("cluster"),
    )
    # Dealing rows out in turn gives even tasks and spreads sources and copies over all blocks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, held, rows = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= BLOCK_ROWS:
                table, bins = pack_block(pa.Table.from_batches(held), capacity, bins)
                held, rows = [], 0
                yield from table.to_batches()
        if rows:
            yield from pack_block(pa.Table.from_batches(held), capacity, bins)[0].to_batches()

    return rows.repartition(tasks).mapInArrow(place, _PLACED)


def pack_block(docs: pa.Table, capacity: int, first_bin: int = 0) -> tuple[pa.Table, int]:
    """Pack one block; returns its rows and the next free bin number."""
    size = docs["size"].to_numpy()
    full, rest = np.divmod(size, capacity)
    owner = np.repeat(np.arange(len(size)), full)
    piece = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
    bins = _Bins(capacity, first_bin + len(owner))
    source, cluster = _codes(docs["source"]), _codes(docs["cluster"])
    order = np.argsort(-rest, kind="stable")
    order = order[rest[order] > 0]
    placed = [bins.add(int(rest[i]), source[i], cluster[i]) for i in order]
    bin_of = np.array([b for b, _ in placed], np.int64)
    offset = np.array([o for _, o in placed], np.int64)
    empty = np.flatnonzero(size == 0)
    join = np.concatenate
    who = join([owner, order, empty])
    zero = np.zeros(len(empty), np.int64)
    table = pa.table({
        "id": docs["id"].combine_chunks().take(pa.array(who)),
        "piece": join([piece, full[order], zero]).astype(np.int32),
        "start": join([piece, full[order], zero]) * capacity,
        "words": join([np.full(len(owner), capacity), rest[order], zero]),
        "bin": pa.array(join([first_bin + np.arange(len(owner)), bin_of, zero]), mask=np.arange(len(who)) >= len(who) - len(empty)),
        "bin_offset": pa.array(join([np.zeros(len(owner), np.int64), offset, zero]), mask=np.arange(len(who)) >= len(who) - len(empty)),
    })
    return table, bins.next


def _codes(values: pa.ChunkedArray) -> list[int | None]:
    """A number for each distinct value, from 0; none for null."""
    return values.combine_chunks().dictionary_encode().indices.to_pylist()


def _bit(code: int | None) -> np.uint64:
    return np.uint64(0 if code is None else 1 << code % 64)


class _Bins:
    """Open bins ordered by the room left, with the sources and clusters they hold.

    A bin's bitmaps tell most conflicts. Sources or clusters whose numbers differ
    by a multiple of 64 share a bit; where bits clash, what the bin really holds decides.
    """

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next, self.count = capacity, first, 0
        self.table = np.zeros((4, 1024), np.uint64)  # room, sources, clusters, number
        self.sources: set[tuple[int, int | None]] = set()
        self.clusters: set[tuple[int, int | None]] = set()

    def add(self, size: int, source_code: int | None, cluster_code: int | None) -> tuple[int, int]:
        """Put a document in the tightest compatible bin; returns its number and the offset in it."""
        source, cluster = _bit(source_code), _bit(cluster_code)
        room, sources, clusters, numbers = self.table[:, : self.count]
        at = int(np.searchsorted(room, np.uint64(size)))
        step = 64
        while at < self.count:  # from the tightest bin upwards until one does not conflict
            part = slice(at, at + step)
            free = ((sources[part] & source) | (clusters[part] & cluster)) == 0
            found = int(free.argmax()) if free.any() else len(free)
            for i, number in enumerate(numbers[at : at + found].tolist()):
                if (number, source_code) not in self.sources and (number, cluster_code) not in self.clusters:
                    found = i
                    break
            if found < len(free):
                at += found
                break
            at, step = at + step, step * 4
        if at < self.count:
            left, number = int(room[at]), int(numbers[at])
            source, cluster = source | sources[at], cluster | clusters[at]
            self.table[:, at : self.count - 1] = self.table[:, at + 1 : self.count]
            self.count -= 1
        else:
            left, number = self.capacity, self.next
            self.next += 1
        if source_code is not None:
            self.sources.add((number, source_code))
        if cluster_code is not None:
            self.clusters.add((number, cluster_code))
        if left > size:
            self._insert(left - size, source, cluster, number)
        return number, self.capacity - left

    def _insert(self, room: int, source: np.uint64, cluster: np.uint64, number: int) -> None:
        if self.count == self.table.shape[1]:
            self.table = np.concatenate([self.table, np.zeros_like(self.table)], axis=1)
        at = int(np.searchsorted(self.table[0, : self.count], np.uint64(room)))
        self.table[:, at + 1 : self.count + 1] = self.table[:, at : self.count]
        self.table[:, at] = np.array([room, source, cluster, number], np.uint64)
        self.count += 1
