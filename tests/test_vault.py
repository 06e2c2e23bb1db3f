import hashlib

from pyspark.sql import functions as F

from tests.brute import satellite
from tests.compare import moved_columns
from vaultwerk.model import SAT_CUSTOMER, SAT_ORDER, SAT_PRODUCT
from vaultwerk.operators.vault import satellite_candidates, satellite_history
from vaultwerk.plans import tables


def sat_frame(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, batch_id bigint, customer_name string, email string, join_date date")


def run_sat(spark, rows):
    cand = satellite_candidates(sat_frame(spark, rows), SAT_CUSTOMER)
    got = satellite_history(cand, SAT_CUSTOMER)
    return {(r.customer_id, r.hash_diff, r.batch_id) for r in got.collect()}


def test_return_to_earlier_state_is_a_new_version(spark):
    rows = [("c1", 1, "n", "A", None), ("c1", 2, "n", "B", None), ("c1", 3, "n", "A", None), ("c1", 4, "n", "A", None)]
    got = run_sat(spark, rows)
    assert len(got) == 3
    assert sorted(b for _, _, b in got) == [1, 2, 3]


def test_conflicting_states_in_one_batch(spark):
    # {A} then {A, B} stores B alone at batch 2, so A in batch 3 is new again.
    rows = [
        ("c1", 1, "n", "A", None),
        ("c1", 2, "n", "A", None), ("c1", 2, "n", "B", None),
        ("c1", 3, "n", "A", None),
        ("c2", 1, "n", "X", None), ("c2", 1, "n", "Y", None), ("c2", 2, "n", "Y", None),
    ]
    dicts = [dict(zip(["customer_id", "batch_id", "customer_name", "email", "join_date"], r)) for r in rows]
    want = satellite(dicts, "customer_id", ["customer_name", "email", "join_date"])
    assert run_sat(spark, rows) == want
    assert {(k, b) for k, _, b in want} == {("c1", 1), ("c1", 2), ("c1", 3), ("c2", 1)}


def _brute_sat(spark, folder, source, sat, masked=False):
    df = spark.read.parquet(f"{folder}/{source}.parquet")
    if masked:
        df = df.withColumn("customer_name", F.lit("REDACTED")).withColumn("email", F.sha2("email", 256))
    return satellite([r.asDict() for r in df.collect()], sat.key, sat.attributes)


def test_satellites_match_batch_by_batch_load(spark, odd_dir):
    cases = [
        (tables.sat_customer, "customer_extract", SAT_CUSTOMER, True),
        (tables.sat_product, "product_extract", SAT_PRODUCT, False),
        (tables.sat_order, "order_extract", SAT_ORDER, False),
    ]
    for query, source, sat, masked in cases:
        got = query(spark, odd_dir).collect()
        batch_of = {r.load_ts: i for i, r in enumerate(
            spark.read.parquet(f"{odd_dir}/load_batches.parquet").orderBy("batch_id").collect(), start=1)}
        got_set = {(r[sat.key], r.hash_diff, batch_of[r.load_ts]) for r in got}
        assert got_set == _brute_sat(spark, odd_dir, source, sat, masked), sat.name
        assert len(got) == len(got_set)


def test_hub_keys_are_exact_and_first_seen(spark, odd_dir):
    hub = tables.hub_customer(spark, odd_dir).collect()
    for r in hub:
        assert r.customer_hk == hashlib.sha256(r.customer_id.encode()).hexdigest()
    assert len({r.customer_id for r in hub}) == len(hub)


def test_key_with_many_conflicting_states(spark):
    # Sixty loads of up to fifty states each, some repeated from earlier loads.
    rows = [("hot", b, "n", f"s{(b * b * i) % 97}", None) for b in range(1, 61) for i in range(1, 2 + b % 50)]
    dicts = [dict(zip(["customer_id", "batch_id", "customer_name", "email", "join_date"], r)) for r in rows]
    assert run_sat(spark, rows) == satellite(dicts, "customer_id", ["customer_name", "email", "join_date"])


def test_satellite_moves_rows_without_their_hashes(spark):
    history = satellite_history(satellite_candidates(sat_frame(spark, [("c1", 1, "n", "A", None)]), SAT_CUSTOMER), SAT_CUSTOMER)
    moved = moved_columns(history)
    assert "email" in moved and "hash_diff" not in moved
