"""The tree of common beginnings of conversations.

A node is a distinct sequence of first turns. The tree is found from its
deepest nodes upwards: the conversations that end at a depth join the nodes
that are left from one turn deeper, all lose their last turn, and what has
become equal is one node of the depth above. Sums over subtrees come along.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwerk.llm.stored import stored
from vaultwerk.operators.skew import join_frequent

TURNS = "array<struct<turn:binary,bytes:int>>"
PATH = "array<struct<node:binary,bytes:int>>"
NODES = (
    "path " + PATH + ", node binary, parent binary, depth int, n_convs long, conv_id long, "
    "n_children long, n_leaves long, saved_tokens long"
)
# Levels up to this depth are always peeled by Spark. Below them, it peels all levels
# under which conversations hold more turns than one task should take.
SHALLOW = 8
TASK_TURNS = 200_000
# Conversation ids whose text is joined at a time, and the share of nodes that makes a parent frequent.
JOINED_IDS = 1024
FREQUENT_SHARE = 0.001


def _digest(content: Column) -> Column:
    return F.substring(F.unhex(F.sha2(content, 256)), 1, 16)


def describe_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation: conv_id and its turns in order, each as a digest and its text's UTF-8 bytes.

    A turn without a number comes first; turns of one number are ordered by role
    and digest. Null roles and texts count as empty; rows without a conversation
    are left out. Texts stay where they are; a conversation takes some 40 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct(
        F.col(turn_col).alias("at"), role.alias("role"), _digest(content).alias("turn"), F.octet_length(text).alias("bytes")
    )
    ordered = turns.filter(F.col(conv_col).isNotNull()).groupBy(F.col(conv_col).cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["turn"], t["bytes"])).alias("turns"))


def _ids_digests(ended: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, in rising order, of the conversations that end at each node.

    Ids are joined in pieces of bounded size, which then pass the hash in order, so
    a node at which very many conversations end takes little memory.
    """
    piece = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = ended.groupBy("node", F.floor(F.col("conv_id") / JOINED_IDS).alias("at")).agg(piece.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if key == node:
                    state.update(b",")
                else:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield _rows(done)
        yield _rows([(node, state.hexdigest())] if state else [])

    def _rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        nodes, digests = [r[0] for r in rows], [r[1] for r in rows]
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])

    ordered = pieces.repartition("node").sortWithinPartitions("node", "at")
    return ordered.select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def _peel(ended: DataFrame, deeper: DataFrame | None, depth: int) -> DataFrame:
    """The nodes of one depth, from the conversations that end there and the nodes one turn deeper."""
    zero = F.lit(0).cast("long")
    rows = ended.filter(F.col("depth") == depth).select(
        "path", "n_convs", "conv_id", zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens")
    )
    if deeper is not None:
        rows = rows.unionByName(deeper.filter(F.col("depth") == depth + 1).select(
            F.slice("path", 1, depth).alias("path") if depth else F.array().cast(PATH).alias("path"),
            "n_convs", "conv_id", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        ))
    last = F.get("path", F.lit(depth - 1))
    return rows.groupBy("path").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("n_children").alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("below"),
    ).select(
        "path", (last["node"] if depth else F.lit(b"")).alias("node"),
        (F.get("path", F.lit(depth - 2))["node"] if depth > 1 else F.lit(b"" if depth else None).cast("binary")).alias("parent"),
        F.lit(depth).alias("depth"), "n_convs", "conv_id", "n_children", "n_leaves",
        (F.col("below") + (F.col("n_convs") - 1) * F.coalesce(last["bytes"], F.lit(0))).alias("saved_tokens"),
    )


def _peel_subtrees(ended: DataFrame, top: int) -> DataFrame:
    """As ``_peel``, for all nodes deeper than ``top``, one task for each subtree that starts there."""

    def peel(subtree: pa.Table) -> pa.Table:
        endings: dict[int, list] = {}
        for row in subtree.to_pylist():
            endings.setdefault(len(row["path"]), []).append((row["path"], row["n_convs"], row["conv_id"], 0, 0, 0))
        level, out = {}, []
        for depth in range(max(endings), top, -1):
            cut = [(path, n, conv, 1, leaves, saved) for path, n, conv, _, leaves, saved in level.values()]
            level = {}
            for path, *sums in endings.get(depth, []) + cut:
                _, n, conv, children, leaves, saved = level.get(path[depth - 1]["node"], (path, 0, sums[1], 0, 0, 0))
                level[path[depth - 1]["node"]] = (
                    path, n + sums[0], min(conv, sums[1]), children + sums[2], leaves + sums[3], saved + sums[4]
                )
            for node, (path, n, conv, children, leaves, saved) in level.items():
                level[node] = (path, n, conv, children, leaves or 1, saved + (n - 1) * path[depth - 1]["bytes"])
            for node, (path, *sums) in level.items():
                parent = path[depth - 2]["node"] if depth > 1 else b""
                out.append((path[:depth] if depth == top + 1 else None, node, parent, depth, *sums))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    names = [part.split()[0] for part in NODES.split(", ")]
    path = pa.list_(pa.struct([("node", pa.binary()), ("bytes", pa.int32())]))
    kinds = [path, pa.binary(), pa.binary(), pa.int32(), *[pa.int64()] * 5]
    deep = ended.filter(F.col("depth") > top).select("path", "n_convs", "conv_id", F.col("path")[top]["node"].alias("subtree"))
    return deep.groupBy("subtree").applyInArrow(peel, NODES)


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """All nodes of the tree of common beginnings of ``conversations`` (conv_id, turns: see ``describe_turns``).

    A conversation without turns ends at the root, the empty beginning. Per node:
    conv_id, the smallest id of the conversations that start with it; depth, its
    turns; parent_conv_id; n_convs, those conversations; n_children; n_leaves,
    the subtree's nodes without children; saved_tokens, the bytes of text that
    the subtree's nodes spare by being kept once; ends_sha256, a digest of the
    ids of conversations that end at it. An empty table gives no nodes.
    """
    steps = F.aggregate(
        "turns", F.array().cast(PATH),
        lambda path, t: F.concat(path, F.array(F.struct(
            _digest(F.concat(F.coalesce(F.try_element_at(path, F.lit(-1))["node"], F.lit(b"")), t["turn"])).alias("node"),
            t["bytes"].alias("bytes"),
        ))),
    )
    paths = stored(conversations.select("conv_id", steps.alias("path")), "paths")
    ended = stored(paths.groupBy("path").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).withColumn(
        "depth", F.size("path")
    ), "ended")
    lengths = {r.depth: r.n for r in ended.groupBy("depth").agg(F.count("*").alias("n")).collect()}  # one row per depth
    top = min(SHALLOW, max(lengths, default=0))
    while sum(depth * n for depth, n in lengths.items() if depth > top) > TASK_TURNS:
        top += 1
    level = stored(_peel_subtrees(ended, top), "nodes") if max(lengths, default=0) > top else None
    nodes = [level] if level else []
    for depth in range(top, -1, -1):
        level = stored(_peel(ended, level, depth), "nodes")
        nodes.append(level)
    found = nodes[0]
    for level in nodes[1:]:
        found = found.unionByName(level)
    found = found.drop("path")
    parents = found.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_n"))
    placed = join_frequent(found, parents, "parent", F.col("_n") > found.count() * FREQUENT_SHARE)
    ends = _ids_digests(paths.select(F.coalesce(F.try_element_at("path", F.lit(-1))["node"], F.lit(b"")).alias("node"), "conv_id"))
    return placed.join(ends, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
