"""Point-in-time tables: for each hub key and reference instant, the
satellite version then in force.

Each key is paired with the instants by exploding a literal array (the
instants are a short, fixed list), then joined once to the satellite's
validity intervals on key plus ``valid_from <= instant < valid_to``, so no
(key x instant x version) product is ever built.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vaultwerk.model import Hub, Satellite
from vaultwerk.operators.history import one_per_load


def pit_table(
    hub_rows: DataFrame, sat_versions: DataFrame, hub: Hub, sat: Satellite, instants: Sequence[dt.datetime]
) -> DataFrame:
    """One row per (hub key, instant): the key's satellite version with the
    greatest load instant at or before the reference instant (ties: greatest
    ``hash_diff``); attributes are null when there is none yet."""
    refs = F.array(*[F.lit(t).cast("timestamp_ntz") for t in sorted(set(instants))])
    keys = hub_rows.select(hub.hk, hub.key).withColumn("ref_ts", F.explode(refs))
    kept = one_per_load(sat_versions, sat.key)
    w = Window.partitionBy(sat.key).orderBy("load_ts")
    iv = kept.withColumn("_to", F.lead("load_ts").over(w)).select(
        F.col(sat.key).alias("_k"), F.col("load_ts").alias("_from"), "_to", *sat.attributes
    )
    cond = (
        (keys[hub.key] == iv["_k"])
        & (iv["_from"] <= keys["ref_ts"])
        & (iv["_to"].isNull() | (keys["ref_ts"] < iv["_to"]))
    )
    joined = keys.join(iv, cond, "left")
    return joined.select(hub.hk, hub.key, "ref_ts", *sat.attributes, F.col("_from").alias("load_ts"))
