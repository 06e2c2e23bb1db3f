"""Typed readers for the warehouse inputs.

Extracts are read with a declared schema and rejected when the stored
columns or types differ: a re-inferred type would silently change hash text
(``120`` versus ``120.0``). The load calendar (one row per load) and
the masking rules of the modelled sources are settings; they are brought to
the driver, where they steer the load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultwerk.model import SHOP_WITH_DETAILS, Source, struct_of
from vaultwerk.session import file_system

CALENDAR_SCHEMA = struct_of((("batch_id", "bigint"), ("load_ts", "timestamp_ntz"), ("steps", "array<string>")))
PII_RULES_SCHEMA = struct_of(
    (("rule_id", "bigint"), ("source", "string"), ("column_name", "string"), ("method", "string"))
)
ERASURE_SCHEMA = struct_of(
    (("request_id", "bigint"), ("customer_id", "string"), ("requested_at", "timestamp_ntz"), ("action", "string"))
)

STEP_ORDER = ("ingest", "vault", "star")


class SchemaMismatch(ValueError):
    """Stored columns or types differ from the declared schema."""


def _same_shape(actual: T.StructType, expected: T.StructType) -> bool:
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    return sorted(got) == sorted(want)


def stored_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table kept as partition folders under ``path``; empty only if nothing was written there yet."""
    store, hadoop_path = file_system(spark, path)
    if not store.exists(hadoop_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` and check it against ``schema``."""
    df = spark.read.parquet(path)
    if not _same_shape(df.schema, schema):
        raise SchemaMismatch(f"{path}: expected {schema.simpleString()}, found {df.schema.simpleString()}")
    return df.select(*schema.fieldNames())


def check_frame(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    if not _same_shape(df.schema, schema):
        raise SchemaMismatch(f"{what}: expected {schema.simpleString()}, found {df.schema.simpleString()}")
    return df.select(*schema.fieldNames())


def check_delivery(rows: DataFrame, source: Source, batch: int) -> DataFrame:
    """One batch's rows in the source's columns.

    Columns that the source gains later may be missing and are null then. Any
    other difference is refused, so an added column must be declared first.
    """
    needed = {"batch_id", *[c for c, _ in source.columns_at(batch)]}
    expected = T.StructType([f for f in source.schema if f.name in needed or f.name in rows.columns])
    found = check_frame(rows, expected, f"{source.name}, batch {batch}")
    return found.select(*[
        F.col(f.name) if f.name in found.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in source.schema
    ])


@dataclass(frozen=True)
class Batch:
    batch_id: int
    load_ts: dt.datetime
    steps: tuple[str, ...]


class LoadCalendar:
    """The load instants of the batches, in batch order.

    Load instants must rise with the batch number: a back-dated batch would
    reorder history and needs a rebuild instead.
    """

    def __init__(self, batches: Iterable[Batch]):
        self.batches = tuple(sorted(batches, key=lambda b: b.batch_id))
        for before, after in zip(self.batches, self.batches[1:]):
            if not after.load_ts > before.load_ts:
                raise ValueError(
                    f"batch {after.batch_id} loads at {after.load_ts}, not after batch {before.batch_id}"
                )

    @classmethod
    def from_frame(cls, df: DataFrame) -> LoadCalendar:
        df = check_frame(df, CALENDAR_SCHEMA, "load calendar")
        return cls(Batch(r.batch_id, r.load_ts, tuple(r.steps or ())) for r in df.collect())  # one row per load

    @property
    def ids(self) -> list[int]:
        return [b.batch_id for b in self.batches]

    def upto(self, n: int | None) -> list[Batch]:
        return [b for b in self.batches if n is None or b.batch_id <= n]

    def batch(self, n: int) -> Batch:
        for b in self.batches:
            if b.batch_id == n:
                return b
        raise KeyError(f"batch {n} is not in the load calendar")

    def load_ts(self, n: int) -> dt.datetime:
        return self.batch(n).load_ts

    def last_at_or_before(self, ts: dt.datetime) -> int | None:
        found = [b.batch_id for b in self.batches if b.load_ts <= ts]
        return max(found) if found else None

    def load_ts_of(self, batch_col: Column) -> Column:
        """Load instant of each row's batch, as a literal map lookup (no join)."""
        pairs = []
        for b in self.batches:
            pairs += [F.lit(b.batch_id).cast("bigint"), F.lit(b.load_ts).cast("timestamp_ntz")]
        if not pairs:
            return F.lit(None).cast("timestamp_ntz")
        return F.element_at(F.create_map(*pairs), batch_col.cast("bigint"))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(b.batch_id, b.load_ts, list(b.steps)) for b in self.batches], CALENDAR_SCHEMA
        )


def read_pii_rules(df: DataFrame) -> dict[str, dict[str, str]]:
    """Masking policy of the modelled sources as ``{source: {column: method}}``."""
    df = check_frame(df, PII_RULES_SCHEMA, "pii rules")
    rows = df.filter(F.col("source").isin([s.name for s in SHOP_WITH_DETAILS.sources])).orderBy("rule_id").collect()
    policy: dict[str, dict[str, str]] = {}
    for r in rows:
        policy.setdefault(r.source, {})[r.column_name] = r.method
    return policy


class ShopInputs:
    """The shop's extracts, calendar, masking policy and erasure requests,
    read from one folder of Parquet tables named after them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._calendar: LoadCalendar | None = None
        self._policy: dict[str, dict[str, str]] | None = None
        self._redelivered: dict[tuple[str, int], DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def extract(self, source: Source) -> DataFrame:
        """All batches of a source."""
        if source.added:
            return self.deliveries_of(source)
        rows = read_checked(self.spark, self.path(source.name), source.schema)
        for (name, batch), corrected in self._redelivered.items():
            if name == source.name:
                rows = rows.filter(F.col("batch_id") != batch).unionByName(check_delivery(corrected, source, batch))
        return rows

    def delivery(self, source: Source, batch: int) -> DataFrame:
        """What a source delivered for one batch."""
        if (source.name, batch) in self._redelivered:
            return check_delivery(self._redelivered[source.name, batch], source, batch)
        rows = self.spark.read.parquet(self.path(source.name)).filter(F.col("batch_id") == batch)
        return check_delivery(rows, source, batch)

    def deliveries_of(self, source: Source) -> DataFrame:
        """The deliveries of all batches in the calendar, one after the other."""
        return reduce(DataFrame.unionByName, [self.delivery(source, b) for b in self.calendar.ids])

    def redeliver(self, source: Source, batch: int, rows: DataFrame) -> None:
        """Let ``rows`` take the place of what a source delivered for a batch."""
        self._redelivered[source.name, batch] = check_delivery(rows, source, batch)

    @property
    def calendar(self) -> LoadCalendar:
        if self._calendar is None:
            self._calendar = LoadCalendar.from_frame(self.spark.read.parquet(self.path("load_batches")))
        return self._calendar

    @property
    def policy(self) -> dict[str, dict[str, str]]:
        if self._policy is None:
            self._policy = read_pii_rules(self.spark.read.parquet(self.path("pii_rules")))
        return self._policy

    def erasure_requests(self) -> DataFrame:
        return read_checked(self.spark, self.path("erasure_requests"), ERASURE_SCHEMA)
