"""Vault loads: hubs, links and satellites.

Each loader has the shape ``(staged rows, stored rows) -> rows to insert``.
Given one batch and the stored table it is an incremental load; given many
batches and nothing stored it rebuilds the table, and both give the same
rows. Stored rows never change: inserts are anti joins against what is
stored, which is exactly an insert-only merge.

Hashes are worked out after rows have moved, not before: they are longer than
most rows and don't compress.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultwerk.functions.hashing import hash_columns, record_text
from vaultwerk.model import Hub, Link, Satellite


def hub_load(staged: DataFrame, hub: Hub, load_ts_of, stored: DataFrame | None = None) -> DataFrame:
    """Keys not yet stored, each with its hash key and first load instant.

    ``staged`` holds valid rows with ``batch_id``; ``load_ts_of`` maps a
    batch column to its load instant. Partial aggregation per key runs
    before the shuffle, so a key on a third of all rows costs one row per
    task.
    """
    first = staged.groupBy(hub.key).agg(F.min("batch_id").alias("batch_id"))
    if stored is not None:
        first = first.join(stored.select(hub.key), hub.key, "left_anti")
    return first.select(
        hub.key,
        F.sha2(F.col(hub.key), 256).alias(hub.hk),
        load_ts_of(F.col("batch_id")).alias("load_ts"),
        "batch_id",
    )


def link_load(staged: DataFrame, link: Link, load_ts_of, stored: DataFrame | None = None) -> DataFrame:
    """Link hash keys not yet stored, with the member values and first load
    instant. Null members are kept as null and skipped by the hash."""
    texts = staged.select(*link.members, "batch_id", record_text(staged, link.members).alias("_text"))
    first = texts.groupBy("_text").agg(F.min(F.struct("batch_id", *link.members)).alias("f"))
    first = first.withColumn(link.hk, F.sha2("_text", 256))
    if stored is not None:
        first = first.join(stored.select(link.hk), link.hk, "left_anti")
    return first.select(
        *[F.col(f"f.{m}").alias(m) for m in link.members],
        link.hk,
        load_ts_of(F.col("f.batch_id")).alias("load_ts"),
        F.lit(link.source.name).alias("record_source"),
        F.col("f.batch_id").alias("batch_id"),
    )


def satellite_candidates(staged: DataFrame, sat: Satellite, link: Link | None = None) -> DataFrame:
    """Distinct ``(key, batch, hash_diff)`` states with their attributes.

    Exact repeats collapse here, before any join. Should two attribute sets
    share a hash, the least one is kept so the result is deterministic. All
    rows of a key lie together afterwards. With a ``link`` of the same source,
    ``tuples`` holds the member values that came with a state.
    """
    hashed = staged.select(sat.key, "batch_id", *sat.attributes).repartition(sat.key).withColumn(
        "hash_diff", hash_columns(staged, sat.attributes)
    )
    tuples = [F.collect_set(F.struct(*link.members)).alias("tuples")] if link else []
    grouped = hashed.groupBy(sat.key, "batch_id", "hash_diff").agg(F.min(F.struct(*sat.attributes)).alias("a"), *tuples)
    return grouped.select(
        sat.key, "batch_id", "hash_diff", *[F.col(f"a.{c}").alias(c) for c in sat.attributes], *["tuples"] * len(tuples)
    )


def latest_states(stored: DataFrame, key: str) -> DataFrame:
    """``(key, hash_diff)`` of the versions stored at each key's latest load."""
    w = Window.partitionBy(key)
    return (
        stored.select(key, "hash_diff", "batch_id")
        .withColumn("_latest", F.max("batch_id").over(w))
        .filter(F.col("batch_id") == F.col("_latest"))
        .select(key, "hash_diff")
    )


def satellite_load_batch(candidates: DataFrame, sat: Satellite, stored: DataFrame | None) -> DataFrame:
    """States of one batch to insert: those not among the versions stored at
    the key's latest load. A return to an earlier state is a new row; two
    different states of a key in one batch both enter."""
    if stored is None:
        return candidates
    latest = latest_states(stored.join(candidates.select(sat.key).distinct(), sat.key, "left_semi"), sat.key)
    return candidates.join(latest, [sat.key, "hash_diff"], "left_anti")


def _folded_loads(candidates: DataFrame, sat: Satellite, attributes: Sequence[str]) -> DataFrame:
    """Per key, its ``batches`` and, in order, ``out``, those of them that a batch-by-batch load stores.

    A key's batches are folded in order. The fold holds the states stored at
    the key's latest load; a batch inserts its states outside that set, and if
    it inserts any they become the new set. States hold ``attributes`` and their
    hash; batches also hold the ``tuples`` of candidates that have them.
    """
    state = F.struct("hash_diff", *attributes)
    linked = ["tuples"] if "tuples" in candidates.columns else []
    tuples = [F.flatten(F.collect_list(c)).alias(c) for c in linked]
    per_batch = candidates.groupBy(sat.key, "batch_id").agg(F.collect_list(state).alias("states"), *tuples)
    per_key = per_batch.groupBy(sat.key).agg(F.collect_list(F.struct("batch_id", "states", *linked)).alias("batches"))

    def stored(batch: Column, states: Column) -> Column:
        return F.struct(batch["batch_id"].alias("batch_id"), states.alias("states"))

    loads = F.transform("batches", lambda b: stored(b, b["states"]))
    ordered = F.array_sort(loads, lambda a, b: F.when(a["batch_id"] < b["batch_id"], -1).otherwise(1))
    kind = per_key.select(loads.alias("l")).schema["l"].dataType.simpleString()
    start = F.struct(F.array().cast("array<string>").alias("latest"), F.array().cast(kind).alias("out"))

    def step(done: Column, batch: Column) -> Column:
        new = F.filter(batch["states"], lambda s: ~F.array_contains(done["latest"], s["hash_diff"]))
        return F.when(F.size(new) == 0, done).otherwise(F.struct(
            F.transform(new, lambda s: s["hash_diff"]).alias("latest"), F.concat(done["out"], F.array(stored(batch, new))).alias("out")
        ))

    # Most keys of a transaction come once: their only load is stored as it is.
    out = F.when(F.size("batches") == 1, loads).otherwise(F.aggregate(ordered, start, step)["out"])
    return per_key.select(sat.key, "batches", out.alias("out"))


def _versions(sat: Satellite) -> Column:
    """All versions among the loads ``out`` of a key; of those of one load, that with the greatest hash_diff is ``in_force``."""
    def versions(batch: Column) -> Column:
        last = F.array_max(F.transform(batch["states"], lambda s: s["hash_diff"]))
        return F.transform(batch["states"], lambda s: F.struct(
            batch["batch_id"].alias("batch_id"), *[s[c].alias(c) for c in sat.attributes], (s["hash_diff"] == last).alias("in_force")
        ))

    return F.flatten(F.transform("out", versions)).alias("versions")


def satellite_timelines(candidates: DataFrame, sat: Satellite) -> DataFrame:
    """Per key, ``versions``: all that a batch-by-batch load of ``candidates`` stores.

    Of the states inserted by one batch, that with the greatest hash_diff is ``in_force``.
    """
    return _folded_loads(candidates, sat, sat.attributes).select(sat.key, _versions(sat))


def link_timelines(candidates: DataFrame, sat: Satellite, link: Link) -> DataFrame:
    """Each tuple of a link with ``batch_id``, its first load, and its key's ``versions`` as ``satellite_timelines`` gives them.

    Link and satellite come from one source, and ``candidates`` hold the link's
    tuples. Whatever a key brings lies together, so rows are moved once for both.
    """
    folded = _folded_loads(candidates, sat, sat.attributes)
    seen = F.flatten(F.transform("batches", lambda b: F.transform(
        b["tuples"], lambda t: F.struct(t.alias("members"), b["batch_id"].alias("batch_id"))
    )))

    def first(members: Column) -> Column:
        loads = F.filter("_seen", lambda s: s["members"].eqNullSafe(members))
        return F.struct(members.alias("members"), F.array_min(F.transform(loads, lambda s: s["batch_id"])).alias("batch_id"))

    rows = folded.select(sat.key, seen.alias("_seen"), _versions(sat)).select(
        sat.key, F.explode(F.transform(F.array_distinct("_seen.members"), first)).alias("_tuple"), "versions"
    )
    # The key itself, not its copy in the tuple: Spark then knows that a key's tuples lie together.
    members = [F.col(m if m == sat.key else f"_tuple.members.{m}").alias(m) for m in link.members]
    return rows.select(*members, "_tuple.batch_id", "versions")


def timeline_rows(timelines: DataFrame, sat: Satellite) -> DataFrame:
    """One row per version of a satellite's timelines, with its ``hash_diff``."""
    rows = timelines.select(sat.key, F.inline("versions"))
    return rows.withColumn("hash_diff", hash_columns(rows, sat.attributes))


def satellite_history(candidates: DataFrame, sat: Satellite) -> DataFrame:
    """All versions a batch-by-batch load of ``candidates`` stores."""
    return timeline_rows(satellite_timelines(candidates, sat), sat).select(candidates.columns)


def finish_satellite(versions: DataFrame, sat: Satellite, load_ts_of) -> DataFrame:
    """Satellite output columns: key, attributes, hash key, hash_diff, load_ts."""
    return versions.select(
        sat.key,
        *sat.attributes,
        F.sha2(F.col(sat.key), 256).alias(sat.hk),
        "hash_diff",
        load_ts_of(F.col("batch_id")).alias("load_ts"),
        "batch_id",
    )


def change_counts(candidates: DataFrame, sat: Satellite) -> DataFrame:
    """Per batch: keys new to the satellite, keys with a changed state and
    keys unchanged. A key counts once per batch.

    All of it follows from each key's own row, so candidates are derived and moved once.
    """
    stored = F.transform("out", lambda b: b["batch_id"]).alias("stored")
    loads = _folded_loads(candidates, sat, []).select(stored, F.explode("batches.batch_id").alias("batch_id"))
    is_new = F.get("stored", F.lit(0)) == F.col("batch_id")
    is_stored = F.array_contains("stored", F.col("batch_id"))
    return loads.groupBy("batch_id").agg(
        F.count(F.when(is_new, 1)).alias("new_keys"),
        F.count(F.when(is_stored & ~is_new, 1)).alias("changed_keys"),
        F.count(F.when(~is_stored, 1)).alias("unchanged_keys"),
    )
