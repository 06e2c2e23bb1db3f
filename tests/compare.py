"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb

TABLES = (
    "customer_extract", "product_extract", "order_extract", "return_extract",
    "erasure_requests", "pii_rules", "load_batches",
)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def same_rows(spark_rows, duck: list[tuple], columns: list[str]) -> None:
    got = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in duck), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def plan_text(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def moves(df):
    """For each time that the plan of ``df`` sends rows from task to task, the names of their columns."""
    sent = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text(df))
    return [{re.sub(r"#\d+L?$", "", c) for c in columns.split(", ")} for columns in sent]


def moved_columns(df):
    """Names of all columns that the plan of ``df`` sends from task to task."""
    return set().union(*moves(df))
