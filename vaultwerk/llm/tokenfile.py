"""Token-id tables in a compact, byte-aligned code.

Ids are replaced by their frequency rank, so common tokens take one byte.
Each rank is written with as few bytes as it needs (1 to 4, low byte first);
the lengths stand apart in control bytes, two bits for each id, so a decoder
finds all lengths of four ids with one table lookup.

A written folder holds ``tokens`` (one row per document, ordered by shard and
place: shard, shard_start, id, n_tokens, control, data) and ``ranks`` (rank, token). Both are
Parquet tables, so writing is atomic and any store that Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultwerk.llm.arrowtext import bounded, text_bytes, word_hashes
from vaultwerk.llm.stored import stored

ENCODE_BYTES = 8 << 20
# Stored ids that are counted, recoded or decoded at a time.
ID_BYTES = 2 << 20
# Pieces of text whose ids a Python worker remembers between batches.
REMEMBERED = 1_500_000
# Lengths of the four ids of each control byte.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1

_encoders: dict[bytes, Encoder] = {}


class Encoder:
    """A tokenizer that remembers the ids of the pieces it has encoded.

    Pieces are known by a 64-bit hash, in arrays, so a million of them take
    some 40 MB.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids[-1]
        self.keys, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of each text's ids."""
        ids, sizes = [np.zeros(0, np.uint32)], []
        for at in range(0, len(texts), 10_000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[at : at + 10_000].to_pylist(), add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), np.array(sizes, np.int64)

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, but faster for many short pieces without white space inside.

        They are encoded as lines, a hundred at a time, and told apart by the line
        end's id. Should a tokenizer join line ends to other characters, the
        numbers don't match and each piece is encoded alone.
        """
        plain = pc.match_substring_regex(pieces, r"^ ?[^\s\p{Z}\x{0B}\x{85}]+$").to_numpy(zero_copy_only=False)
        lines = np.flatnonzero(plain)
        texts = ["\n".join(pieces.take(pa.array(part)).to_pylist()) + "\n" for part in np.split(lines, range(100, len(lines), 100))]
        ids, _ = self.encode(pa.array(texts, pa.string()))
        ends = np.flatnonzero(ids == self.line_end)
        if len(ends) != len(lines) or not len(lines):
            return self.encode(pieces)
        rest = np.flatnonzero(~plain)
        more, size = self.encode(pieces.take(pa.array(rest)))
        sizes, starts = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        sizes[lines], starts[lines] = np.diff(ends, prepend=-1) - 1, np.concatenate([[0], ends[:-1] + 1])
        sizes[rest], starts[rest] = size, len(ids) + np.cumsum(size) - size
        return np.concatenate([ids, more])[_spans(starts, sizes)], sizes

    def pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A table of ids, and each distinct piece's start and size in it."""
        keys = word_hashes(pieces)
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        new = np.flatnonzero(~known)
        ids, size = self.encode_pieces(pieces.take(pa.array(new)))
        table = np.concatenate([self.ids, ids])
        starts, sizes = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        starts[known], sizes[known] = self.starts[at[known]], self.sizes[at[known]]
        starts[new], sizes[new] = len(self.ids) + np.cumsum(size) - size, size
        if len(self.keys) < REMEMBERED and len(new):  # common pieces come early
            order = np.argsort(merged := np.concatenate([self.keys, keys[new]]))
            self.keys, self.ids = merged[order], table
            self.starts = np.concatenate([self.starts, starts[new]])[order]
            self.sizes = np.concatenate([self.sizes, sizes[new]])[order]
        return table, starts, sizes


def encode_texts(texts: pa.Array, definition: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text starts.

    A byte-level tokenizer never joins a blank that precedes a visible
    character to what stands before it. Texts are cut there, and each distinct
    piece is encoded once. Texts with a blank before other white space or at
    the end are encoded whole.
    """
    if definition not in _encoders:
        _encoders[definition] = Encoder(definition)
    encoder = _encoders[definition]
    whole = pc.match_substring_regex(texts, r" ([\s\p{Z}\x{0B}\x{85}]|$)")
    lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    starts = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.flatten().dictionary_encode()
    first = np.zeros(len(flat), bool)
    first[starts[:-1]] = True
    code = flat.indices.to_numpy() * 2 + first
    used, code = np.unique(code, return_inverse=True)
    pieces = flat.dictionary.take(pa.array(used >> 1))
    pieces = pc.binary_join_element_wise(pc.if_else(pa.array(used & 1 == 1), "", " "), pieces, "")
    table, start, size = encoder.pieces(pieces)
    out = table[_spans(start[code], size[code])]
    at = np.concatenate([[0], np.cumsum(size[code])])[starts]
    rest = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    if not len(rest):
        return out, at
    parts = [out[a:b] for a, b in zip(at[:-1], at[1:])]
    ids, size = encoder.encode(texts.take(pa.array(rest)))
    for i, part in zip(rest, np.split(ids, np.cumsum(size)[:-1])):
        parts[i] = part
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def _spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices start[i] .. start[i] + size[i] - 1 of all i in a row."""
    end = np.cumsum(size)
    return np.arange(end[-1] if len(end) else 0) + np.repeat(start - (end - size), size)


def pack_ids(ranks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control and data bytes of all documents in a row, and where each document starts in them."""
    count = np.diff(starts)
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    blocks = -(-count // 4)
    control_at = np.concatenate([[0], np.cumsum(blocks)])
    slot = np.arange(len(ranks)) + np.repeat(control_at[:-1] * 4 - starts[:-1], count)
    codes = np.zeros(control_at[-1] * 4, np.uint8)
    codes[slot] = extra
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    at = np.concatenate([[0], np.cumsum(extra + 1, dtype=np.int64)])
    data = np.zeros(at[-1], np.uint8)
    for byte in range(int(extra.max(initial=0)) + 1):
        use = extra >= byte
        data[at[:-1][use] + byte] = (ranks[use] >> (8 * byte)) & 0xFF
    return control.astype(np.uint8), control_at, data, at[starts]


def unpack_ids(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Ranks of all documents in a row, from their control and data bytes and numbers of ids."""
    blocks = -(-counts // 4)
    length = LENGTHS[control].ravel()[_spans((np.cumsum(blocks) - blocks) * 4, counts)]
    at = np.cumsum(length) - length
    ranks = np.zeros(len(length), np.uint32)
    for byte in range(int(length.max(initial=0))):
        use = length > byte
        ranks[use] |= data[at[use] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def write_tokens(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_token: int, path: str) -> None:
    """Encode every text, add ``end_token``, and write the table to ``path``.

    ``tokenizer`` is a tokenizer's JSON definition (byte-level BPE). A null
    text counts as empty and holds the end token alone. Repeated rows are
    written each; rows without an id come first.
    """
    definition = tokenizer.encode()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", limit=ENCODE_BYTES):
            ids, starts = encode_texts(pc.fill_null(batch["text"], ""), definition)
            ids = np.insert(ids, starts[1:], end_token)
            starts = starts + np.arange(len(starts))
            kind = np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32
            raw = _binary(ids.astype(kind).view(np.uint8), starts * kind().itemsize)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(starts)), raw], ["id", "n_tokens", "ids"])
        pa.default_memory_pool().release_unused()  # workers live on between tasks

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in bounded(batches, "ids", limit=ID_BYTES):
            found = np.bincount(_ids(batch)[0])
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    coded = stored(source.mapInArrow(encode, "id long, n_tokens long, ids binary"), "token-ids")
    counts = coded.select("n_tokens", "ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.sort_values(["n", "token"], ascending=[False, True], ignore_index=True)  # one row per vocabulary entry
    ranks = pd.DataFrame({"rank": np.arange(len(counts)), "token": counts["token"].astype("int64")})
    spark = docs.sparkSession
    spark.createDataFrame(ranks, "rank long, token long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1, np.uint32)
    rank_of[ranks["token"]] = ranks["rank"]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in bounded(batches, "ids", limit=ID_BYTES):
            ids, starts = _ids(batch)
            control, control_at, data, data_at = pack_ids(rank_of[ids], starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(done + starts[:-1]), batch["id"], batch["n_tokens"], _binary(control, control_at), _binary(data, data_at)],
                ["shard_start", "id", "n_tokens", "control", "data"],
            )
            done += starts[-1]

    rewritten = coded.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first())
    rewritten = rewritten.mapInArrow(rewrite, "shard_start long, id long, n_tokens long, control binary, data binary")
    rewritten.select(F.spark_partition_id().alias("shard"), "*").write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(f"{path}/tokens")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document's id, start (tokens of all documents before it), n_tokens and ids (uint32 bytes)."""
    return _read(spark, path, "ids binary", lambda ids, starts: _binary(ids.view(np.uint8), starts * 4))


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_tokens``, with the CRC-32 of each document's uint32 ids in place of the ids."""
    return _read(spark, path, "ids_crc32 long", lambda ids, starts: pa.array(
        [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])], pa.int64()
    ))


def _read(spark: SparkSession, path: str, column: str, finish: Callable[[np.ndarray, np.ndarray], pa.Array]) -> DataFrame:
    """Decode a written table; ``finish`` makes the last column from the ids of many documents in a row."""
    ranks = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank")  # one row per vocabulary entry
    token_of = ranks["token"].to_numpy(np.uint32)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "data", limit=ID_BYTES):
            counts = batch["n_tokens"].to_numpy()
            ids = token_of[unpack_ids(text_bytes(batch["control"])[0], text_bytes(batch["data"])[0], counts)]
            last = finish(ids, np.concatenate([[0], np.cumsum(counts)]))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["start"], batch["n_tokens"], last], ["id", "start", "n_tokens", column.split()[0]])

    tokens = spark.read.parquet(f"{path}/tokens")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row per file
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = tokens.join(F.broadcast(shards), "shard").withColumn("start", F.col("before") + F.col("shard_start"))
    return placed.select("id", "start", "n_tokens", "control", "data").mapInArrow(decode, f"id long, start long, n_tokens long, {column}")


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Stored ids of a batch in a row, and where each document starts."""
    count = batch["n_tokens"].to_numpy()
    raw, at = text_bytes(batch["ids"])
    wide = np.repeat(np.diff(at) > count * 2, count)
    starts = np.concatenate([[0], np.cumsum(count)]).astype(np.int64)
    if not wide.any():
        return raw.view(np.uint16), starts
    parts = [raw[a:b].view(np.uint32 if b - a > 2 * n else np.uint16).astype(np.uint32) for a, b, n in zip(at[:-1], at[1:], count)]
    return np.concatenate(parts), starts


def _binary(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Binary values that lie in a row in ``data``."""
    return pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )
