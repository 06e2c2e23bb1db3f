"""Star schema: type-2 dimensions and versioned, denormalized facts.

Both are derived from satellite versions. A fact version exists for a key
tuple at a batch when its joined record changes, and that can only happen
at the batch the tuple appears or at a batch where one of its satellites
took a new version. The fact is therefore built from those change points
alone, never from a (tuple x batch) grid, and a tuple's history stays in one row
until it is complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwerk.functions.hashing import HASH_SEPARATOR, hash_columns, value_text
from vaultwerk.model import Dimension, Fact
from vaultwerk.operators.history import collapse_runs, one_per_load, open_end, surrogate_keys, with_intervals


def dimension_versions(sat_versions: DataFrame, dim: Dimension, numbered: bool = True) -> DataFrame:
    """Versions of a dimension: one per key and load (greatest hash_diff),
    collapsed where the record is unchanged, with intervals and ``sk``.

    ``sat_versions`` holds satellite rows with ``batch_id`` and ``load_ts``.
    Readers that don't use surrogate keys pass ``numbered=False``.
    """
    sat = dim.satellite
    kept = one_per_load(sat_versions, sat.key)
    kept = kept.withColumn("record_hk", hash_columns(kept, dim.record))
    kept = collapse_runs(kept, sat.key)
    kept = kept.withColumn("valid_from", F.col("load_ts"))
    kept = with_intervals(kept, sat.key)
    if numbered:
        kept = surrogate_keys(kept, sat.hk)
    return kept.select(
        *["sk"] * numbered, sat.hk, sat.key, *sat.attributes, "record_hk", "valid_from", "valid_to", "is_current", "batch_id"
    )


def latest_state(columns: Sequence[str]) -> list[Column]:
    """``columns`` of the state that is in force last among a key's ``versions``."""
    last = F.element_at(F.filter("versions", lambda v: v["in_force"]), -1)
    return [last[c].alias(c) for c in columns]


def current_facts(tuples: DataFrame, latest: dict[str, DataFrame], fact: Fact, columns: Sequence[str]) -> DataFrame:
    """The current row of every key tuple of a fact: the link's members and ``columns``.

    A tuple's last version holds the state that each of its satellites has last,
    so no earlier one is looked at. ``tuples`` holds the link's tuples with the
    ``versions`` of the satellite that shares their source; ``latest`` maps the
    names of the others to their keys, each once, with those of ``columns`` that
    they add. A satellite that adds none may be left out if ``tuples`` name only keys that it has.
    """
    own = [c for part in fact.parts if part.satellite.name not in latest for c in part.columns if c in columns]
    rows = tuples.select(*fact.link.members, *latest_state(own))
    for part in fact.parts:
        if part.satellite.name in latest:
            rows = rows.join(latest[part.satellite.name], part.satellite.key)
    return rows.select(*fact.keys, *columns)


def fact_timelines(tuples: DataFrame, timelines: dict[str, DataFrame], fact: Fact) -> DataFrame:
    """Every key tuple of a fact with ``versions``, all its versions in order.

    ``tuples`` holds the link's tuples with ``batch_id`` (first load) and the
    ``versions`` of the satellite that shares their source; ``timelines`` maps the
    names of the others to their keys' versions. Each tuple is joined by business
    key, inner, to the timeline of every satellite; whatever follows needs that
    row alone. Its record is looked at at each change point:
    the tuple's first load and every later version start of a satellite. Points
    before the last of its satellites arrives drop, and so do those at which the
    record stays the same. A version holds ``batch_id`` and the satellites' columns.
    """
    def in_force(columns: Sequence[str]) -> Column:
        kept = F.filter("versions", lambda v: v["in_force"])
        return F.transform(kept, lambda v: F.struct(*[v[c].alias(c) for c in ("batch_id", *columns)]))

    states = [f"_states{i}" for i in range(len(fact.parts))]
    own = [in_force(part.columns).alias(s) for s, part in zip(states, fact.parts) if part.satellite.name not in timelines]
    joined = tuples.select(*fact.link.members, F.col("batch_id").alias("_first"), *own)
    for s, part in zip(states, fact.parts):
        if part.satellite.name in timelines:
            timeline = timelines[part.satellite.name].select(part.satellite.key, in_force(part.columns).alias(s))
            joined = joined.join(timeline, part.satellite.key)

    starts = [F.transform(s, lambda v: F.greatest(v["batch_id"], F.col("_first"))) for s in states]
    points = F.array_sort(F.array_distinct(F.concat(F.array("_first"), *starts)))

    def at(batch: Column) -> Column:
        found = [F.try_element_at(F.filter(s, lambda v: v["batch_id"] <= batch), F.lit(-1)) for s in states]
        return F.struct(batch.alias("batch_id"), *[f.alias(s) for f, s in zip(found, states)])

    def complete(point: Column) -> Column:
        return reduce(lambda a, b: a & b, [point[s].isNotNull() for s in states])

    def record(point: Column) -> Column:
        columns = [point[s][c].alias(c) for s, part in zip(states, fact.parts) for c in part.columns]
        texts = [value_text(point[s][c], types[s][c]) for s, part in zip(states, fact.parts) for c in part.columns]
        text = F.concat_ws(HASH_SEPARATOR, *[F.col(k) for k in fact.keys], *texts)
        return F.struct(point["batch_id"].alias("batch_id"), *columns, text.alias("_text"))

    types = {s: {f.name: f.dataType for f in joined.schema[s].dataType.elementType.fields} for s in states}
    records = F.transform(F.filter(F.transform(points, at), complete), record)
    kind = joined.select(records.alias("r")).schema["r"].dataType.simpleString()

    def unlike_last(kept: Column, r: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))["_text"]
        return F.when(last == r["_text"], kept).otherwise(F.concat(kept, F.array(r)))

    return joined.select(*fact.link.members, F.aggregate(records, F.array().cast(kind), unlike_last).alias("versions"))


def fact_versions(timelines: DataFrame, fact: Fact, load_ts_of, numbered: bool = True) -> DataFrame:
    """One row per version of a fact's ``timelines``, with its validity interval.

    Surrogate keys need a count of all versions first; readers that don't use
    them pass ``numbered=False``.
    """
    link = fact.link
    following = F.transform("versions", lambda v, i: F.struct(v.alias("v"), F.get("versions", i + 1)["batch_id"].alias("_next")))
    rows = timelines.select(*link.members, F.inline(following))
    columns = [c for part in fact.parts for c in part.columns]
    rows = rows.select(*link.members, "v.batch_id", *[f"v.{c}" for c in columns], "_next")
    if numbered:
        rows = surrogate_keys(rows.withColumn("valid_from", F.col("batch_id")), link.hk, hashed=link.members)
    else:
        rows = rows.withColumn(link.hk, hash_columns(rows, link.members))
    return rows.select(
        *["sk"] * numbered,
        *fact.record,
        hash_columns(rows, fact.record).alias("record_hk"),
        load_ts_of(F.col("batch_id")).alias("valid_from"),
        F.coalesce(load_ts_of(F.col("_next")), open_end()).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        "batch_id",
        link.hk,
    )


def latest_ties() -> Column:
    """How many of a key's ``versions`` its latest load stored."""
    latest = F.array_max(F.transform("versions", lambda v: v["batch_id"]))
    return F.size(F.filter("versions", lambda v: v["batch_id"] == latest)).alias("_ties")


def grain_duplicates(tuples: DataFrame, ties: dict[str, DataFrame], fact: Fact) -> DataFrame:
    """Key tuples that join to more than one row when the satellites'
    latest-load ties are not reduced. A link row stored twice counts twice.

    ``tuples`` is as for ``fact_timelines``; ``ties`` maps the names of the other
    satellites to the keys, each once, whose ``latest_ties`` isn't one. It is null
    for keys that the satellite doesn't have."""
    joined = tuples.select(*fact.link.members, latest_ties().cast("bigint").alias("rows"))
    for part in fact.parts:
        if part.satellite.name in ties:
            found = ties[part.satellite.name].select(part.satellite.key, F.coalesce("_ties", F.lit(0)).alias("_ties"))
            joined = joined.filter(F.col(part.satellite.key).isNotNull()).join(found, part.satellite.key, "left")
            joined = joined.withColumn("rows", F.col("rows") * F.coalesce("_ties", F.lit(1))).drop("_ties")
    return joined.groupBy(*fact.keys).agg(F.sum("rows").alias("rows")).filter(F.col("rows") > 1)
