"""The stored warehouse: batch-by-batch loads over batch-partitioned Parquet.

Layout under one root folder, one ``batch_id=N`` directory per load:

* snapshot tables ``raw_<source>`` and ``error_<source>`` hold each batch's
  masked rows;
* append tables (hubs, links, satellites, dimension and fact versions) hold
  only the rows a batch added; dimension and fact validity intervals are
  derived when read, so no stored row is ever updated;
* ``_audit`` holds one row per table and batch, written after the table: a
  table counts as loaded for a batch only once its audit row exists.

Readers see of each table only the batches with an audit row, so output of an
interrupted load is invisible, and loading again overwrites its directories.
Each batch's steps run in the fixed order ingest, vault, star. A table that
lacks a batch, because a step was left out, a delivery was corrected or the
table is new to the model, is made up for by the next run, one batch at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from vaultwerk.functions.hashing import hash_columns
from vaultwerk.model import HUB_CUSTOMER, SAT_CUSTOMER, SHOP, Dimension, Fact, Hub, Link, Model, Satellite, Source, struct_of
from vaultwerk.operators.history import one_per_load, surrogate_keys, with_intervals
from vaultwerk.operators.ingest import stage_extract
from vaultwerk.operators.pit import pit_table
from vaultwerk.operators.skew import join_frequent
from vaultwerk.operators.tables import cluster_by, remove_path
from vaultwerk.operators.vault import finish_satellite, hub_load, link_load, satellite_candidates, satellite_load_batch
from vaultwerk.session import scratch_path
from vaultwerk.sources.extracts import STEP_ORDER, ShopInputs, stored_or_empty

AUDIT_SCHEMA = struct_of(
    (
        ("table_name", "string"),
        ("step", "string"),
        ("load_ts", "timestamp_ntz"),
        ("source_rows", "bigint"),
        ("inserted_rows", "bigint"),
        ("total_rows", "bigint"),
        ("closed_versions", "bigint"),
        ("current_rows", "bigint"),
        ("last_sk", "bigint"),
        ("batch_id", "bigint"),
    )
)

SETTINGS_SCHEMAS = {"_audit": AUDIT_SCHEMA, "_erased": struct_of((("customer_id", "string"), ("batch_id", "bigint")))}

STAR_DATABASE = "starSchema"
CURRENT_CUSTOMER = "current_customer"
# Before a table's name: audit rows that record up to which load it is published.
PUBLISHED = "published "
# A key named by more than this share of a fact's tuples is joined by broadcast.
FREQUENT_SHARE = 0.001
# Most of a stored row is hashes in hexadecimal, which zstd halves and the default leaves as they are.
STORED = {"compression": "zstd"}


class DuplicateGrain(RuntimeError):
    """A fact load would write more than one row for a key tuple."""


def _stamped(columns, *more) -> T.StructType:
    return struct_of([*columns, *more, ("batch_id", "bigint")])


def table_schemas(model: Model) -> dict[str, T.StructType]:
    """Stored columns of every table of a model."""
    moment = ("load_ts", "timestamp_ntz")
    schemas = {}
    for s in model.sources:
        for kind in ("raw", "error"):
            schemas[f"{kind}_{s.name}"] = _stamped(s.columns, ("ingestion_time", "timestamp_ntz"), ("record_source", "string"))
    for h in model.hubs:
        schemas[h.name] = _stamped([(h.key, "string"), (h.hk, "string")], moment)
    for link in model.links:
        members = [(m, "string") for m in link.members]
        schemas[link.name] = _stamped(members, (link.hk, "string"), moment, ("record_source", "string"))
    types = {c: kind for s in model.sources for c, kind in s.columns}
    for s in model.satellites:
        attributes = [(c, types[c]) for c in (s.key, *s.attributes)]
        schemas[s.name] = _stamped(attributes, (s.hk, "string"), ("hash_diff", "string"), moment)
    versioned = (("record_hk", "string"), ("valid_from", "timestamp_ntz"))
    for d in model.dimensions:
        record = [(c, types[c]) for c in d.record]
        schemas[d.name] = _stamped([("sk", "bigint"), (d.satellite.hk, "string"), *record], *versioned)
    for f in model.facts:
        record = [(c, types[c]) for c in f.record]
        schemas[f.name] = _stamped([("sk", "bigint"), *record], *versioned, (f.link.hk, "string"))
    if any(s.name == SAT_CUSTOMER.name for s in model.satellites):
        schemas["pit_customer"] = _stamped(
            [("customer_hk", "string"), ("customer_id", "string"), ("ref_ts", "timestamp_ntz")],
            *[(c, types[c]) for c in SAT_CUSTOMER.attributes], moment,
        )
    return schemas


def _concurrently(tasks):
    """Run independent table loads as concurrent Spark jobs.

    The loads of one step read only earlier output, so submitting them
    together lets the scheduler fill the cluster instead of waiting on each
    small job in turn. Results keep the order of ``tasks``.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


class Warehouse:
    """A warehouse of ``model``'s tables stored under ``root``, loaded from ``inputs``."""

    def __init__(self, spark: SparkSession, root: str, inputs: ShopInputs, model: Model = SHOP):
        self.spark = spark
        self.root = root.rstrip("/")
        self.inputs = inputs
        self.model = model
        self.calendar = inputs.calendar
        self.schemas = table_schemas(model)
        self.steps = {
            "ingest": [f"{kind}_{s.name}" for s in model.sources for kind in ("raw", "error")],
            "vault": [t.name for t in model.vault],
            "star": [t.name for t in model.star],
        }
        # Audit rows by table and batch: one row per table and load.
        self._loads: dict[str, dict[int, dict]] | None = None
        self._copies: dict[str, list[str]] = {}

    @classmethod
    def in_scratch(cls, spark: SparkSession, sf_dir: str) -> Warehouse:
        """A new, empty warehouse in a fresh folder under the checkpoint root."""
        return cls(spark, scratch_path(spark, "warehouse"), ShopInputs(spark, sf_dir))

    # Storage ---------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _stored(self, table: str) -> DataFrame:
        schema = SETTINGS_SCHEMAS.get(table) or self.schemas[table]
        return stored_or_empty(self.spark, self.path(table), schema)

    def _all_loads(self) -> dict[str, dict[int, dict]]:
        if self._loads is None:
            loads: dict[str, dict[int, dict]] = {}
            for row in self._stored("_audit").collect():  # one row per table and load
                loads.setdefault(row.table_name, {})[row.batch_id] = row.asDict()
            self._loads = loads
        return self._loads

    def loads(self, table: str) -> dict[int, dict]:
        """A table's audit rows by batch, those of the load that runs included."""
        return self._all_loads().setdefault(table, {})

    def _before(self, table: str, batch: int) -> dict:
        """The audit row of a table's last load before ``batch``; zeros if there is none."""
        earlier = [b for b in self.loads(table) if b < batch]
        row = self.loads(table)[max(earlier)] if earlier else {}
        return {c: row.get(c) or 0 for c in ("total_rows", "current_rows", "last_sk")}

    def read(self, table: str, upto: int | None = None, only: int | None = None) -> DataFrame:
        """A table's rows of the batches whose load of it is complete, up to ``upto`` (or of one batch)."""
        if only is not None:
            return self._stored(table).filter(F.col("batch_id") == only)
        loaded = self.loads("dim_customer" if table == "pit_customer" else table)
        return self._stored(table).filter(F.col("batch_id").isin([b for b in loaded if upto is None or b <= upto]))

    def _write_batch(self, table: str, df: DataFrame, batch: int, keep_empty: bool = False) -> int:
        """Write ``df`` as the table's ``batch_id=batch`` directory and return its number of rows.

        The directory replaces one that an interrupted or superseded load left;
        with nothing new, none stays.
        """
        path = f"{self.path(table)}/batch_id={batch}"
        seen = Observation()
        columns = [c for c in self.schemas[table].fieldNames() if c != "batch_id"]
        df.select(*columns).observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").options(**STORED).parquet(path)
        if not seen.get["n"] and not keep_empty:
            remove_path(self.spark, path)
        return seen.get["n"]

    # Steps -----------------------------------------------------------------
    def ingest(self, batch: int, tables: Collection[str] | None = None) -> list[dict]:
        """Stamp, quarantine and mask what the sources delivered for ``batch``.

        Files of a raw table hold ranges of its business key that don't overlap.
        Subjects that were ever erased are left out.
        """
        tables = self.steps["ingest"] if tables is None else tables
        load_ts = F.lit(self.calendar.load_ts(batch))
        erased = self._stored("_erased").select("customer_id").distinct()
        policy = self.inputs.policy

        def write(source: Source, name: str) -> int:
            extract = self.inputs.delivery(source, batch)
            if "customer_id" in source.column_names:
                extract = extract.join(erased, "customer_id", "left_anti")
            staged = stage_extract(extract, source, policy.get(source.name, {}), load_ts)
            key = F.col(source.key)
            if name.startswith("error"):
                return self._write_batch(name, staged.filter(key.isNull()), batch, keep_empty=True)
            return self._write_batch(name, cluster_by(staged.filter(key.isNotNull()), source.key), batch, keep_empty=True)

        todo = [(s, f"{kind}_{s.name}") for s in self.model.sources for kind in ("raw", "error") if f"{kind}_{s.name}" in tables]
        written = _concurrently([lambda s=s, name=name: write(s, name) for s, name in todo])
        rows = {}
        for (source, _), n in zip(todo, written):
            rows[source.name] = rows.get(source.name, 0) + n
        return [self._audit_row(name, "ingest", batch, rows[s.name], n, n) for (s, name), n in zip(todo, written)]

    def vault(self, batch: int, tables: Collection[str] | None = None) -> list[dict]:
        """Insert the batch's new hub keys, link tuples and satellite states."""
        tables = self.steps["vault"] if tables is None else tables
        load_ts_of = self.calendar.load_ts_of

        def load(table: Hub | Link | Satellite) -> dict:
            name = f"raw_{table.source.name}"
            raw = self.read(name, only=batch).withColumn("batch_id", F.lit(batch).cast("bigint"))
            stored = self.read(table.name, upto=batch - 1)
            if isinstance(table, Hub):
                new = hub_load(raw, table, load_ts_of, stored)
            elif isinstance(table, Link):
                new = link_load(raw, table, load_ts_of, stored)
            else:
                new = finish_satellite(satellite_load_batch(satellite_candidates(raw, table), table, stored), table, load_ts_of)
            n = self._write_batch(table.name, new, batch)
            source_rows = self.loads(name)[batch]["inserted_rows"] if batch in self.loads(name) else raw.count()
            return self._audit_row(table.name, "vault", batch, source_rows, n, self._before(table.name, batch)["total_rows"] + n)

        return _concurrently([lambda t=t: load(t) for t in self.model.vault if t.name in tables])

    def _version(self, table: Dimension | Fact, key: str, hk: str, keys: DataFrame, rows: DataFrame, batch: int) -> dict:
        """Write those of ``rows``, one per ``key``, whose record differs from the key's current version.

        Only stored versions of ``keys`` are compared. What is new is written
        to a scratch folder first, so numbering it doesn't derive it again.
        """
        stored = self.read(table.name, upto=batch - 1).join(keys.select(key), key, "left_semi")
        current = stored.groupBy(key).agg(F.max(F.struct("valid_from", "record_hk"))["record_hk"].alias("_current"))
        record = rows.withColumn("record_hk", hash_columns(rows, table.record))
        changed = record.join(current, key, "left").filter(
            F.col("_current").isNull() | (F.col("_current") != F.col("record_hk"))
        )
        seen = Observation()
        closed = F.count("_current").alias("closed")
        path = scratch_path(self.spark, table.name)
        changed.observe(seen, closed).drop("_current").write.options(**STORED).parquet(path)
        new = self.spark.read.parquet(path).withColumns({
            "valid_from": F.lit(self.calendar.load_ts(batch)).cast("timestamp_ntz"), "batch_id": F.lit(batch).cast("bigint")
        })
        before = self._before(table.name, batch)
        n = self._write_batch(table.name, surrogate_keys(new, hk, base=F.lit(before["last_sk"])), batch)
        remove_path(self.spark, path)
        closed = seen.get["closed"]
        return self._audit_row(
            table.name, "star", batch, None, n, before["total_rows"] + n, closed_versions=closed,
            current_rows=before["current_rows"] + n - closed, last_sk=before["last_sk"] + n,
        )

    def _dimension_batch(self, dim: Dimension, batch: int) -> dict:
        sat = dim.satellite
        states = self.read(sat.name, only=batch)
        return self._version(dim, sat.key, sat.hk, states, one_per_load(states, sat.key).select(sat.hk, *dim.record), batch)

    def _affected_links(self, fact: Fact, batch: int) -> tuple[DataFrame, int, str]:
        """The fact's link tuples that are new or name a key with a new satellite state, and their number.

        They come without their hash key, which follows from the members and would be most of what is moved.
        """
        link = fact.link
        affected = self.read(link.name, upto=batch).select(*link.members, (F.col("batch_id") == batch).alias("_hit"))
        for part in fact.parts:
            sat = part.satellite
            changed = self.read(sat.name, only=batch).select(sat.key).distinct().withColumn("_changed", F.lit(True))
            affected = affected.join(changed, sat.key, "left").withColumn("_hit", F.col("_hit") | F.col("_changed").isNotNull()).drop("_changed")
        seen = Observation()
        path = scratch_path(self.spark, f"{fact.name}-links")
        affected.filter("_hit").drop("_hit").observe(seen, F.count(F.lit(1)).alias("n")).write.options(**STORED).parquet(path)
        return self.spark.read.parquet(path), seen.get["n"], path

    def _fact_batch(self, fact: Fact, batch: int) -> dict:
        hk = fact.link.hk
        joined, total, path = self._affected_links(fact, batch)
        links = joined
        for part in fact.parts:
            sat = part.satellite
            # The state in force per named key (ties: greatest hash_diff), and how many tuples name it.
            named = links.groupBy(sat.key).agg(F.count("*").alias("_tuples"))
            latest = F.max(F.struct("batch_id", "hash_diff", *part.columns)).alias("_latest")
            states = self.read(sat.name, upto=batch).join(named.select(sat.key), sat.key, "left_semi").groupBy(sat.key).agg(latest)
            joined = join_frequent(joined, states.join(named, sat.key), sat.key, F.col("_tuples") > total * FREQUENT_SHARE)
            joined = joined.filter(F.col("_latest").isNotNull()).select(
                *[c for c in joined.columns if c not in ("_latest", "_tuples")], *[F.col("_latest")[c].alias(c) for c in part.columns]
            )
        joined = joined.withColumn(hk, hash_columns(joined, fact.link.members))
        # A tuple that stands here twice would be two rows of one grain: the write fails before a file counts.
        twice = F.count("*").over(Window.partitionBy(hk)) > 1
        repeated = F.raise_error(F.concat(F.lit(f"{fact.name}: several rows for the key tuple "), F.col(hk)))
        joined = joined.withColumn("_twice", twice).withColumn(hk, F.when(F.col("_twice"), repeated.cast("string")).otherwise(F.col(hk)))
        try:
            keys = links.select(hash_columns(links, fact.link.members).alias(hk))
            return self._version(fact, hk, hk, keys, joined.select(hk, *fact.record), batch)
        except Exception as error:
            if "several rows for the key tuple" in str(error):
                raise DuplicateGrain(f"{fact.name}: batch {batch} has several rows for a key tuple") from error
            raise
        finally:
            remove_path(self.spark, path)

    def star(self, batch: int, tables: Collection[str] | None = None) -> list[dict]:
        """Version the dimensions and facts, and compute the customer PIT at the batch's load instant."""
        tables = self.steps["star"] if tables is None else tables

        def pit_task():
            pit = pit_table(
                self.read(HUB_CUSTOMER.name, upto=batch), self.read(SAT_CUSTOMER.name, upto=batch),
                HUB_CUSTOMER, SAT_CUSTOMER, [self.calendar.load_ts(batch)],
            )
            self._write_batch("pit_customer", pit, batch, keep_empty=True)

        tasks = [lambda d=d: self._dimension_batch(d, batch) for d in self.model.dimensions if d.name in tables]
        tasks += [lambda f=f: self._fact_batch(f, batch) for f in self.model.facts if f.name in tables]
        pit = [pit_task] if "dim_customer" in tables else []
        return _concurrently(tasks + pit)[: len(tasks)]

    def _audit_row(self, table: str, step: str, batch: int, source_rows, inserted: int, total: int, **star) -> dict:
        return dict.fromkeys(AUDIT_SCHEMA.fieldNames()) | {
            "table_name": table, "step": step, "load_ts": self.calendar.load_ts(batch), "source_rows": source_rows,
            "inserted_rows": inserted, "total_rows": total, "batch_id": batch, **star,
        }

    def _write_audit(self, batch: int, rows: list[dict], mode: str = "append") -> None:
        df = self.spark.createDataFrame([tuple(r[c] for c in AUDIT_SCHEMA.fieldNames()) for r in rows], AUDIT_SCHEMA)
        df.drop("batch_id").coalesce(1).write.mode(mode).parquet(f"{self.path('_audit')}/batch_id={batch}")

    # Runs ------------------------------------------------------------------
    def last_loaded(self) -> int | None:
        """The last batch of which a table's load is complete."""
        return max((b for loads in self._all_loads().values() for b in loads), default=None)

    def load_batch(self, batch: int) -> list[dict]:
        """Load one batch after those that are loaded; its audit rows."""
        rows = self._load_missing(batch)
        if not rows:
            raise ValueError(f"batch {batch} is already loaded (last loaded: {self.last_loaded()})")
        return rows

    def _load_missing(self, batch: int, steps: Collection[str] | None = None) -> list[dict]:
        """Run ``steps``, or those that the calendar lists for ``batch``, in fixed order, then record its audit rows.

        Before a step runs, it is made up for at every earlier batch at which it,
        or one of its tables, is missing. Those audit rows are written at once.
        """
        steps = set(self.calendar.batch(batch).steps if steps is None else steps)
        unknown = steps - set(STEP_ORDER)
        if unknown:
            raise ValueError(f"batch {batch} lists unknown steps {sorted(unknown)}")
        seen = {b for t in self.steps["ingest"] for b in self.loads(t)}
        if batch not in seen and any(b > batch for b in seen):
            raise ValueError(f"batch {batch} does not load after batch {max(seen)}")
        audit: list[dict] = []
        needed: list[str] = []
        for step in STEP_ORDER:
            for b in [b.batch_id for b in self.calendar.upto(batch)] if step in steps else []:
                missing = [t for t in self.steps[step] if b not in self.loads(t)]
                if not missing or any(b not in self.loads(t) for t in needed):
                    continue
                rows = getattr(self, step)(b, missing)
                if b == batch:
                    audit += rows
                else:
                    self._write_audit(b, rows)
                for row in rows:
                    self.loads(row["table_name"])[b] = row
            needed = self.steps[step]
        if audit:
            self._write_audit(batch, audit)
        return audit

    def run(self, upto: int | None = None) -> DataFrame:
        """Load whatever the batches up to ``upto`` lack, in batch order, then publish a changed star.

        An interrupted run restarts here: what an unfinished load left behind is
        invisible to readers and replaced. Tables that are new to the model get
        their whole history.
        """
        self._loads = None
        batches = [b.batch_id for b in self.calendar.upto(upto)]
        try:
            for b in batches:
                self._load_missing(b)
        except BaseException:
            self._loads = None  # what the stopped batch loaded doesn't count
            raise
        if any(b not in self.loads(PUBLISHED + t) for t in self.steps["star"] for b in sorted(self.loads(t))[-1:]):
            self.publish()
        return self.audit(upto)

    def run_steps(self, steps: Collection[str], upto: int | None = None) -> DataFrame:
        """As ``run``, for some steps only, whichever the calendar lists; nothing is published."""
        for b in [b.batch_id for b in self.calendar.upto(upto)]:
            self._load_missing(b, steps)
        return self.audit(upto)

    def take_back(self, source: Source, batches: Collection[int]) -> int | None:
        """Forget what was loaded of a source's ``batches``, and all that followed from it.

        The tables fed by the source are taken back to before the first of them;
        others stay. The next run loads what is missing then. Returns the last
        load that a table of the source had.
        """
        self._loads = None
        loads = self._all_loads()
        own = {f"raw_{source.name}", f"error_{source.name}"}
        fed = self.model.fed_by(source)
        fed |= {PUBLISHED + t for t in fed}
        loaded = sorted({b for t in fed | own for b in self.loads(t)})
        for b in reversed([b for b in loaded if b >= min(batches)]):  # from the last: no gap if stopped
            gone = fed | own if b in batches else fed
            self._write_audit(b, [r[b] for t, r in loads.items() if b in r and t not in gone], "overwrite")
        self._loads = None
        return max(loaded, default=None)

    def replay(self, source: Source, batch: int) -> DataFrame:
        """Load a batch again after ``source`` delivered it anew, and all that followed from it.

        Until that is done, readers see the tables fed by the source as they were
        before the batch, and a run that was stopped is finished by ``run``.
        Surrogate keys given out from that batch on are given out anew.
        """
        return self.run(self.take_back(source, [batch]))

    def audit(self, upto: int | None = None) -> DataFrame:
        """One row per table and load."""
        rows = self._stored("_audit").filter(F.col("step") != "publish")
        return rows if upto is None else rows.filter(F.col("batch_id") <= upto)

    def table(self, name: str, upto: int | None = None) -> DataFrame:
        """A stored table; dimension and fact versions get their intervals."""
        df = self.read(name, upto=upto)
        for t in self.model.star:
            if t.name == name:
                key, hk = (t.satellite.key, [t.satellite.hk]) if isinstance(t, Dimension) else (t.link.hk, [])
                return with_intervals(df, key).select("sk", *hk, *t.record, "record_hk", "valid_from", "valid_to", "is_current")
        return df

    def rewritten(self, root: str, change: Callable[[str, DataFrame], DataFrame]) -> tuple[Warehouse, dict[str, tuple[int, int]]]:
        """A copy under ``root`` with every table changed, published in place of this one.

        Returns it with each table's numbers of rows before and after. Load history
        comes along, with the new sizes at the last load; highest surrogate keys
        are kept, so none is given out again. A view of current customers moves too.
        """
        new = Warehouse(self.spark, root, self.inputs, self.model)

        def write(name: str) -> tuple[int, int]:
            rows = self.read(name)
            change(name, rows).write.options(**STORED).partitionBy("batch_id").parquet(new.path(name))
            return rows.count(), new._stored(name).count()

        sizes = dict(zip(self.schemas, _concurrently([lambda n=n: write(n) for n in self.schemas])))
        self._stored("_erased").write.partitionBy("batch_id").parquet(new.path("_erased"))
        history: dict[int, list[dict]] = {}
        keys = {d.name: d.satellite.key for d in self.model.dimensions} | {f.name: f.link.hk for f in self.model.facts}
        for table in [t for step in STEP_ORDER for t in self.steps[step]]:
            for b, row in self.loads(table).items():
                if b == max(self.loads(table)) and table not in self.steps["ingest"]:
                    current = new._stored(table).select(keys[table]).distinct().count() if table in keys else None
                    row = row | {"total_rows": sizes[table][1], "current_rows": current}
                history.setdefault(b, []).append(row)
        for b, rows in history.items():
            new._write_audit(b, rows)
        if any(self.loads(t) for t in self.steps["star"]):
            new.publish()
        if self.spark.catalog.tableExists(f"{STAR_DATABASE}.{CURRENT_CUSTOMER}"):
            new.create_current_customer_view()
        return new, sizes

    # Publishing ------------------------------------------------------------
    def publish(self, upto: int | None = None, database: str = STAR_DATABASE) -> DataFrame:
        """Point the catalog tables of ``database`` to new full copies of the star tables.

        Every version is included. A copy is complete before the catalog leads to
        it, so readers see the old rows or the new ones. The copy before stays for
        readers that still use it, until this object publishes once more.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

        def copy(name: str) -> str:
            path = f"{self.root}/published/{database}/{name}-{uuid.uuid4().hex[:12]}"
            self.table(name, upto=upto).write.options(**STORED).parquet(path)
            return path

        paths = _concurrently([lambda n=n: copy(n) for n in self.steps["star"]])
        for name, path in zip(self.steps["star"], paths):
            table = f"{database}.{name}"
            schema = self.spark.read.parquet(path).schema
            if self.spark.catalog.tableExists(table) and self.spark.table(table).schema == schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(table)
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                self.spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
            self._copies.setdefault(table, []).append(path)
            if len(self._copies[table]) > 2:
                remove_path(self.spark, self._copies[table].pop(0))
        new: dict[int, list[dict]] = {}
        for table in self.steps["star"]:
            last = max((b for b in self.loads(table) if upto is None or b <= upto), default=None)
            if last is not None and last not in self.loads(PUBLISHED + table):
                row = self._audit_row(PUBLISHED + table, "publish", last, None, 0, 0)
                new.setdefault(last, []).append(row)
                self.loads(PUBLISHED + table)[last] = row
        for batch, rows in new.items():
            self._write_audit(batch, rows)
        return self.published(database)

    def published(self, database: str = STAR_DATABASE) -> DataFrame:
        """The published tables and their numbers of rows."""
        rows = [(name, self.spark.table(f"{database}.{name}").count()) for name in self.steps["star"]]
        return self.spark.createDataFrame(rows, "table_name string, rows bigint")

    def create_current_customer_view(self, database: str = STAR_DATABASE) -> str:
        """A catalog view of the current customer versions over the stored
        dimension files: nothing is copied, and a later load shows up without
        recreating the view."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        name = f"{database}.{CURRENT_CUSTOMER}"
        self.spark.sql(
            f"""
            CREATE OR REPLACE VIEW {name} AS
            SELECT sk, customer_hk, customer_id, customer_name, email, join_date, record_hk, valid_from
            FROM (
              SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) AS version_rank
              FROM parquet.`{self.path("dim_customer")}`
              WHERE batch_id IN (SELECT batch_id FROM parquet.`{self.path("_audit")}` WHERE table_name = 'dim_customer')
            ) WHERE version_rank = 1
            """
        )
        return name
