"""CSV deliveries against the same rows as Parquet, and clustered files."""

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vaultwerk.model import CUSTOMER_SOURCE, ORDER_SOURCE, PRODUCT_SOURCE, SOURCES, struct_of
from vaultwerk.operators.tables import lookup_shares, write_clustered
from vaultwerk.plans import pipeline
from vaultwerk.plans.warehouse import Warehouse
from vaultwerk.session import scratch_path
from vaultwerk.sources.csv import CsvInputs
from vaultwerk.sources.extracts import LoadCalendar, ShopInputs

# Made-up texts that CSV has to quote, and some that only look special.
TEXTS = ["", " padded ", 'a "quoted" one', "comma, and\nline\r\nbreaks\rhere", "back\\slash\\", "null", "\\N", "''", "#", "ünï", '"', ","]


def field(value):
    if value is None:
        return ""
    return '"' + str(value).replace('"', '""') + '"' if isinstance(value, str) else str(value)


def deliver(folder, source, batch, rows, header=None):
    path = os.path.join(folder, source.name, f"batch_id={batch}")
    os.makedirs(path, exist_ok=True)
    lines = [",".join(header or source.column_names), *[",".join(map(field, r)) for r in rows]]
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + "\n")


def test_texts_come_through(spark, small_dir, tmp_path):
    rows = [(f"C{i}", t, None if i % 2 else t, dt.date(2020, 1, i + 1)) for i, t in enumerate(TEXTS)] + [(None, None, "", None)]
    deliver(tmp_path, CUSTOMER_SOURCE, 1, rows)
    read = CsvInputs(spark, small_dir, str(tmp_path)).delivery(CUSTOMER_SOURCE, 1)
    key = lambda r: str(r)
    assert sorted((tuple(r)[1:] for r in read.collect()), key=key) == sorted(rows, key=key)


@pytest.mark.parametrize("rows, header", [
    ([("O1", "C1", "P1", dt.date(2024, 1, 1), "many")], None),
    ([("O1", "C1", "P1", "2024-13-01", 1)], None),
    ([("O1", "C1", "P1", dt.date(2024, 1, 1), 1, 2)], None),
    ([("O1", "C1", "P1", dt.date(2024, 1, 1), 1)], ["order_id", "customer_id", "product_id", "order_date", "amount"]),
])
def test_what_does_not_fit_stops_the_batch(spark, small_dir, tmp_path, rows, header):
    good = [("O0", "C1", "P1", dt.date(2024, 1, 1), 1)]
    deliver(tmp_path, ORDER_SOURCE, 1, good + rows, header)
    wh = Warehouse(spark, scratch_path(spark, "test-csv"), CsvInputs(spark, small_dir, str(tmp_path)))
    with pytest.raises(Exception):
        wh.ingest(1, [f"raw_{ORDER_SOURCE.name}"])
    assert wh.read(f"raw_{ORDER_SOURCE.name}", only=1).count() == 0


def test_ingest_equals_that_of_the_extracts(spark, odd_dir, tmp_path):
    inputs = ShopInputs(spark, odd_dir)
    inputs._calendar = LoadCalendar(inputs.calendar.upto(2))
    for source in SOURCES:
        for batch in (1, 2):
            deliver(tmp_path, source, batch, [tuple(r)[1:] for r in inputs.delivery(source, batch).collect()])
    from_csv = CsvInputs(spark, odd_dir, str(tmp_path))
    from_csv._calendar = inputs._calendar
    stored = []
    for given in (inputs, from_csv):
        wh = Warehouse(spark, scratch_path(spark, "test-csv"), given)
        wh.run_steps(["ingest"])
        stored.append({t: sorted(map(str, wh.read(t).collect())) for t in wh.steps["ingest"]})
        assert pipeline.ingested_rows(wh).count() == sum(map(len, stored[-1].values()))
        files = wh.read(f"raw_{ORDER_SOURCE.name}", only=1).groupBy(F.input_file_name()).agg(F.min("order_id"), F.max("order_id"))
        ranges = sorted(tuple(r)[1:] for r in files.collect())
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert stored[0] == stored[1]


@pytest.mark.parametrize("files", [1, 5, 16])
def test_clustered_copy_serves_both_columns(spark, files):
    # A third of all rows names one customer, and some name none.
    rows = [("C0" if i % 3 == 0 else None if i % 50 == 1 else f"C{i % 400}", f"P{i * 7 % 60}", i) for i in range(9000)] + [("C1", "P1", 1)] * 2
    table = spark.createDataFrame(rows, "customer string, product string, n int")
    path = scratch_path(spark, "test-clustered")
    write_clustered(table, ["customer", "product"], files, path)
    copy = spark.read.parquet(path)
    key = lambda r: str(tuple(r))
    assert sorted(copy.collect(), key=key) == sorted(table.collect(), key=key)
    shares = {r.column_name: r for r in lookup_shares(copy, ["customer", "product"]).collect()}
    ranges = copy.groupBy(F.input_file_name()).agg(F.min("customer"), F.max("customer")).collect()
    customers = {r[0] for r in rows} - {None}
    share = sum(r[1] <= c <= r[2] for c in customers for r in ranges) / len(customers) / len(ranges)
    assert shares["customer"].files == len(ranges) == files and shares["customer"].rows == len(rows)
    assert abs(shares["customer"].mean_share - share) < 1e-9
    if files == 16:
        assert max(r.mean_share for r in shares.values()) <= 0.5


def test_clustering_equal_and_missing_rows(spark):
    for rows in ([("a", "b")] * 40, [(None, None)] * 3, []):
        path = scratch_path(spark, "test-clustered")
        write_clustered(spark.createDataFrame(rows, "x string, y string"), ["x", "y"], 4, path)
        assert spark.read.schema("x string, y string").parquet(path).count() == len(rows)


def test_subject_access_export(spark, odd_dir):
    inputs = ShopInputs(spark, odd_dir)
    subjects = {r.customer_id for r in inputs.erasure_requests().collect()}
    expected = {}
    for source in SOURCES:
        if source == PRODUCT_SOURCE:
            continue
        masked = pipeline.mask_columns(inputs.extract(source), inputs.policy.get(source.name, {}))
        for r in masked.collect():
            if r.customer_id in subjects:
                content = (source.name, *[r[c] for c in source.column_names])
                first, last = expected.get(content, (r.batch_id, r.batch_id))
                expected[content] = min(first, r.batch_id), max(last, r.batch_id)
    columns = {s.name: s.column_names for s in SOURCES}
    got = pipeline.subject_access_export(spark, odd_dir).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        assert expected[r.source, *[r[c] for c in columns[r.source]]] == (r.first_batch_id, r.last_batch_id)
        assert all(r[c] is None for c in r.asDict() if c not in (*columns[r.source], "source", "first_batch_id", "last_batch_id"))
