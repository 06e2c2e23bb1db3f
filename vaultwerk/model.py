"""Declarative warehouse model: sources, hubs, links, satellites, dimensions
and facts as frozen specs. Loaders read everything they need from a spec,
so adding a table is a new spec, not new code."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T


# Spark types of the type names used in specs.
TYPE_NAMES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def struct_of(columns) -> T.StructType:
    """A nullable StructType from ``(name, type name)`` pairs."""
    return T.StructType([T.StructField(name, TYPE_NAMES[kind], True) for name, kind in columns])


@dataclass(frozen=True)
class Source:
    """A source extract: one business key, typed columns, delivered per batch.

    ``added`` names columns that only deliveries from some batch on carry.
    """

    name: str
    short: str
    key: str
    columns: tuple[tuple[str, str], ...]
    added: tuple[tuple[str, int], ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return struct_of((("batch_id", "bigint"), *self.columns))

    def columns_at(self, batch: int) -> tuple[tuple[str, str], ...]:
        """The columns that the delivery of a batch must have."""
        later = {c for c, first in self.added if first > batch}
        return tuple(c for c in self.columns if c[0] not in later)


@dataclass(frozen=True)
class Hub:
    name: str
    source: Source
    key: str
    hk: str


@dataclass(frozen=True)
class Link:
    name: str
    source: Source
    members: tuple[str, ...]
    hk: str = "link_hk"


@dataclass(frozen=True)
class Satellite:
    """Insert-only attribute history of one key; ``hash_diff`` covers the
    attributes in declared order."""

    name: str
    source: Source
    key: str
    hk: str
    attributes: tuple[str, ...]


@dataclass(frozen=True)
class Dimension:
    """Type-2 dimension over a satellite; ``record_hk`` covers the key and
    the attributes."""

    name: str
    satellite: Satellite

    @property
    def record(self) -> tuple[str, ...]:
        return (self.satellite.key, *self.satellite.attributes)


@dataclass(frozen=True)
class FactPart:
    """A satellite joined to the fact on one link member, and the attributes
    it contributes."""

    satellite: Satellite
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Fact:
    """Denormalized fact: a link's key tuples joined to satellites.

    ``record`` is the column order of the record hash and of the output.
    """

    name: str
    link: Link
    parts: tuple[FactPart, ...]
    keys: tuple[str, ...]

    @property
    def record(self) -> tuple[str, ...]:
        cols = list(self.keys)
        for part in self.parts:
            cols.extend(part.columns)
        return tuple(cols)


@dataclass(frozen=True)
class Model:
    """All tables of a warehouse."""

    sources: tuple[Source, ...]
    hubs: tuple[Hub, ...]
    links: tuple[Link, ...]
    satellites: tuple[Satellite, ...]
    dimensions: tuple[Dimension, ...]
    facts: tuple[Fact, ...]

    @property
    def vault(self) -> tuple[Hub | Link | Satellite, ...]:
        return (*self.hubs, *self.links, *self.satellites)

    @property
    def star(self) -> tuple[Dimension | Fact, ...]:
        return (*self.dimensions, *self.facts)

    def fed_by(self, source: Source) -> set[str]:
        """Names of the vault and star tables whose rows depend on a source."""
        vault = {t.name for t in self.vault if t.source == source}
        star = {d.name for d in self.dimensions if d.satellite.name in vault}
        star |= {f.name for f in self.facts if vault & {f.link.name, *[p.satellite.name for p in f.parts]}}
        return vault | star

    def with_column(self, source: Source, column: str, kind: str, first_batch: int) -> Model:
        """This model once deliveries of ``source`` carry a new attribute, from ``first_batch`` on.

        Its satellites and the dimensions over them gain the column; facts keep theirs.
        """
        wider = replace(source, columns=(*source.columns, (column, kind)), added=(*source.added, (column, first_batch)))

        def fed(table):
            if table.source != source:
                return table
            gained = {"attributes": (*table.attributes, column)} if isinstance(table, Satellite) else {}
            return replace(table, source=wider, **gained)

        return Model(
            tuple(wider if s == source else s for s in self.sources),
            tuple(map(fed, self.hubs)),
            tuple(map(fed, self.links)),
            tuple(map(fed, self.satellites)),
            tuple(replace(d, satellite=fed(d.satellite)) for d in self.dimensions),
            tuple(
                replace(f, link=fed(f.link), parts=tuple(replace(p, satellite=fed(p.satellite)) for p in f.parts))
                for f in self.facts
            ),
        )


CUSTOMER_SOURCE = Source(
    "customer_extract",
    "customer",
    "customer_id",
    (("customer_id", "string"), ("customer_name", "string"), ("email", "string"), ("join_date", "date")),
)
PRODUCT_SOURCE = Source(
    "product_extract",
    "product",
    "product_id",
    (("product_id", "string"), ("product_name", "string"), ("category", "string"), ("price", "double")),
)
ORDER_SOURCE = Source(
    "order_extract",
    "order",
    "order_id",
    (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("product_id", "string"),
        ("order_date", "date"),
        ("quantity", "int"),
    ),
)
RETURN_SOURCE = Source(
    "return_extract",
    "return",
    "return_id",
    (
        ("return_id", "string"),
        ("order_id", "string"),
        ("product_id", "string"),
        ("customer_id", "string"),
        ("return_date", "date"),
        ("refund_amount", "double"),
        ("reason", "string"),
    ),
)
SOURCES = (CUSTOMER_SOURCE, PRODUCT_SOURCE, ORDER_SOURCE, RETURN_SOURCE)

HUB_CUSTOMER = Hub("hub_customer", CUSTOMER_SOURCE, "customer_id", "customer_hk")
HUB_PRODUCT = Hub("hub_product", PRODUCT_SOURCE, "product_id", "product_hk")
HUB_ORDER = Hub("hub_order", ORDER_SOURCE, "order_id", "order_hk")
HUBS = (HUB_CUSTOMER, HUB_PRODUCT, HUB_ORDER)

LINK_ORDER = Link("link_order", ORDER_SOURCE, ("customer_id", "order_id", "product_id"))
LINK_RETURN = Link("link_return", RETURN_SOURCE, ("return_id", "customer_id", "order_id", "product_id"))
LINKS = (LINK_ORDER, LINK_RETURN)

SAT_CUSTOMER = Satellite(
    "sat_customer", CUSTOMER_SOURCE, "customer_id", "customer_hk", ("customer_name", "email", "join_date")
)
SAT_PRODUCT = Satellite(
    "sat_product", PRODUCT_SOURCE, "product_id", "product_hk", ("product_name", "category", "price")
)
SAT_ORDER = Satellite(
    "sat_order", ORDER_SOURCE, "order_id", "order_hk", ("customer_id", "product_id", "order_date", "quantity")
)
SAT_RETURN = Satellite(
    "sat_return",
    RETURN_SOURCE,
    "return_id",
    "return_hk",
    ("order_id", "product_id", "customer_id", "return_date", "refund_amount", "reason"),
)
SATELLITES = (SAT_CUSTOMER, SAT_PRODUCT, SAT_ORDER, SAT_RETURN)

DIM_CUSTOMER = Dimension("dim_customer", SAT_CUSTOMER)
DIM_PRODUCT = Dimension("dim_product", SAT_PRODUCT)
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT)

FACT_ORDERS = Fact(
    "fact_orders",
    LINK_ORDER,
    (
        FactPart(SAT_ORDER, ("order_date", "quantity")),
        FactPart(SAT_CUSTOMER, ("customer_name", "email")),
        FactPart(SAT_PRODUCT, ("category", "price")),
    ),
    ("order_id", "customer_id", "product_id"),
)
FACT_RETURNS = Fact(
    "fact_returns",
    LINK_RETURN,
    (
        FactPart(SAT_RETURN, ("return_date", "refund_amount", "reason")),
        FactPart(SAT_ORDER, ("order_date", "quantity")),
        FactPart(SAT_CUSTOMER, ("customer_name", "email")),
        FactPart(SAT_PRODUCT, ("category", "price")),
    ),
    ("return_id", "order_id", "customer_id", "product_id"),
)
FACTS = (FACT_ORDERS, FACT_RETURNS)
SHOP = Model(SOURCES, HUBS, LINKS, SATELLITES, DIMENSIONS, FACTS)
# What the customer dimension needs, for a warehouse of customers alone.
SHOP_CUSTOMERS = Model((CUSTOMER_SOURCE,), (HUB_CUSTOMER,), (), (SAT_CUSTOMER,), (DIM_CUSTOMER,), ())

# How each order was placed: a source that a shop may deliver besides the others.
ORDER_DETAIL_SOURCE = Source(
    "order_detail_extract",
    "order_detail",
    "order_id",
    (("order_id", "string"), ("variants", "int"), ("discount_pct", "int"), ("promised_days", "int"), ("payment", "string")),
)
SAT_ORDER_DETAIL = Satellite(
    "sat_order_detail", ORDER_DETAIL_SOURCE, "order_id", "order_hk", ("variants", "discount_pct", "promised_days", "payment")
)
FACT_CHECKOUTS = Fact(
    "fact_checkouts", LINK_ORDER, (*FACT_ORDERS.parts, FactPart(SAT_ORDER_DETAIL, SAT_ORDER_DETAIL.attributes)), FACT_ORDERS.keys
)
SHOP_WITH_DETAILS = Model(
    (*SOURCES, ORDER_DETAIL_SOURCE), HUBS, LINKS, (*SATELLITES, SAT_ORDER_DETAIL), DIMENSIONS, (*FACTS, FACT_CHECKOUTS)
)

# Open end of a validity interval.
OPEN_END = "9999-12-31 00:00:00"
