"""Rebuild warehouse tables from the source extracts in one plan.

``ShopBuild`` derives every vault and star table after batch N directly from
the extracts, batch-stamped, without writing anything. It is the rebuild
counterpart of the stored, batch-by-batch load in ``plans.warehouse``; both
use the same operators and give the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwerk.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDERS,
    FACT_RETURNS,
    HUBS,
    LINKS,
    SATELLITES,
    Dimension,
    Fact,
    Hub,
    Link,
    Satellite,
    Source,
)
from vaultwerk.operators.ingest import stage_extract
from vaultwerk.operators.star import (
    current_facts,
    dimension_versions,
    fact_timelines,
    fact_versions,
    grain_duplicates,
    latest_state,
    latest_ties,
)
from vaultwerk.operators.tables import kept
from vaultwerk.operators.vault import (
    finish_satellite,
    hub_load,
    link_load,
    link_timelines,
    satellite_candidates,
    satellite_timelines,
    timeline_rows,
)
from vaultwerk.sources.extracts import ShopInputs


class ShopBuild:
    """Vault and star tables after batch ``upto`` (all batches when None)."""

    def __init__(self, spark: SparkSession, inputs: ShopInputs, upto: int | None = None):
        self.spark = spark
        self.inputs = inputs
        self.calendar = inputs.calendar
        self.upto = upto if upto is not None else max(self.calendar.ids)
        self._timelines: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, upto: int | None = None) -> ShopBuild:
        return cls(spark, ShopInputs(spark, folder), upto)

    def load_ts_of(self, col):
        return self.calendar.load_ts_of(col)

    # Staged rows -----------------------------------------------------------
    def staged(self, source: Source) -> DataFrame:
        """Masked, stamped rows of batches 1..upto, valid and quarantined."""
        extract = self.inputs.extract(source).filter(F.col("batch_id") <= self.upto)
        rules = self.inputs.policy.get(source.name, {})
        return stage_extract(extract, source, rules, self.load_ts_of(F.col("batch_id")))

    def valid(self, source: Source) -> DataFrame:
        return self.staged(source).filter(F.col(source.key).isNotNull())

    # Vault -----------------------------------------------------------------
    def hub(self, hub: Hub) -> DataFrame:
        return hub_load(self.valid(hub.source), hub, self.load_ts_of)

    def link(self, link: Link) -> DataFrame:
        return link_load(self.valid(link.source), link, self.load_ts_of)

    def candidates(self, sat: Satellite) -> DataFrame:
        return satellite_candidates(self.valid(sat.source), sat)

    def timelines(self, sat: Satellite) -> DataFrame:
        """Each key's versions in order, as ``satellite_timelines`` gives them; computed once per build.

        Facts and dimensions read a satellite several times, so it is kept in the
        checkpoint folder. Hashes are left out there: they follow from the rest.
        """
        if sat.name not in self._timelines:
            self._timelines[sat.name] = kept(satellite_timelines(self.candidates(sat), sat), sat.name)
        return self._timelines[sat.name]

    def satellite(self, sat: Satellite) -> DataFrame:
        """Satellite rows with ``batch_id``."""
        return finish_satellite(timeline_rows(self.timelines(sat), sat), sat, self.load_ts_of)

    def table(self, name: str) -> DataFrame:
        for h in HUBS:
            if h.name == name:
                return self.hub(h)
        for link in LINKS:
            if link.name == name:
                return self.link(link)
        for s in SATELLITES:
            if s.name == name:
                return self.satellite(s)
        for d in (DIM_CUSTOMER, DIM_PRODUCT):
            if d.name == name:
                return self.dimension(d)
        for f in (FACT_ORDERS, FACT_RETURNS):
            if f.name == name:
                return self.fact(f)
        raise KeyError(name)

    # Star ------------------------------------------------------------------
    def dimension(self, dim: Dimension, numbered: bool = True) -> DataFrame:
        """All versions of a dimension; without ``sk`` unless ``numbered``."""
        return dimension_versions(self.satellite(dim.satellite), dim, numbered)

    def _tuples(self, fact: Fact) -> tuple[DataFrame, list[Satellite]]:
        """The fact's key tuples with the versions of the satellite that shares their source, and the other satellites."""
        link = fact.link
        own = next(p.satellite for p in fact.parts if p.satellite.source == link.source)
        candidates = satellite_candidates(self.valid(link.source), own, link)
        return link_timelines(candidates, own, link), [p.satellite for p in fact.parts if p.satellite != own]

    def _named(self, fact: Fact, key: str) -> DataFrame:
        """The values of a link member that the fact's source names, each once."""
        return self.valid(fact.link.source).select(key).filter(F.col(key).isNotNull()).distinct()

    def _looked_up(self, fact: Fact, values: Callable[[Satellite], list[Column]]) -> tuple[DataFrame, dict[str, DataFrame]]:
        """The fact's key tuples, and of each other satellite the keys with ``values`` of their versions.

        These are kept, so that Spark knows their size when it plans the joins and
        doesn't move the tuples for small ones. Of transactions, only those
        that the fact names are looked at. A satellite without ``values`` only
        tells which keys are known. Few of those named are not, so tuples that
        name one of these are dropped here, and it isn't among the satellites returned.
        """
        tuples, others = self._tuples(fact)
        transactions = [s for s in others if any(s.source == link.source for link in LINKS)]
        if transactions:
            tuples = kept(tuples, fact.link.name)
        found = {}
        for sat in others:
            rows = self.valid(sat.source)
            if not values(sat):
                unknown = kept(self._named(fact, sat.key).join(rows.select(sat.key), sat.key, "left_anti"), f"unknown-{sat.key}", lookup=True)
                tuples = tuples.filter(F.col(sat.key).isNotNull()).join(unknown, sat.key, "left_anti")
                continue
            if sat in transactions:
                named = kept(tuples.select(sat.key).distinct(), sat.key, lookup=True)
                rows = rows.join(named, sat.key, "left_semi")
            timelines = satellite_timelines(satellite_candidates(rows, sat), sat)
            found[sat.name] = kept(timelines.select(sat.key, *values(sat)), sat.name, lookup=True)
        return tuples, found

    def fact_timelines(self, fact: Fact) -> DataFrame:
        """Each key tuple of a fact with all its versions, in order."""
        return fact_timelines(*self._looked_up(fact, lambda sat: [F.col("versions")]), fact)

    def current(self, fact: Fact, *columns: str) -> DataFrame:
        """The current rows of a fact: its keys and those of its ``columns`` that are named."""
        added = {p.satellite.name: [c for c in p.columns if c in columns] for p in fact.parts}
        return current_facts(*self._looked_up(fact, lambda sat: latest_state(added[sat.name])), fact, columns)

    def fact(self, fact: Fact, numbered: bool = True) -> DataFrame:
        """All versions of a fact; without ``sk`` unless ``numbered``."""
        timelines = self.fact_timelines(fact)
        if numbered:
            timelines = kept(timelines, fact.name)
        return fact_versions(timelines, fact, self.load_ts_of, numbered=numbered)

    def grain_check(self, fact: Fact) -> DataFrame:
        """Key tuples that join to several rows; of the satellites' keys only those unknown or with ties are looked up."""
        tuples, ties = self._looked_up(fact, lambda sat: [latest_ties()])
        keys = {p.satellite.name: p.satellite.key for p in fact.parts}
        unlike_one = {
            name: kept(
                self._named(fact, keys[name]).join(rows, keys[name], "left").filter("_ties is null or _ties > 1"), f"ties-{name}", lookup=True
            )
            for name, rows in ties.items()
        }
        return grain_duplicates(tuples, unlike_one, fact)
