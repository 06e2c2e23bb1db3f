import decimal
import hashlib

from pyspark.sql import functions as F

from vaultwerk.functions.hashing import hash_columns, value_text
from vaultwerk.functions.masking import mask_columns


def h(*parts):
    return hashlib.sha256("||".join(p for p in parts if p is not None).encode()).hexdigest()


def test_golden_prefixes(spark):
    df = spark.createDataFrame(
        [("C021", "hbk@example.com", "Shirt", "Clothing", 120.0)], "k string, email string, n string, c string, p double"
    )
    row = df.select(
        F.sha2("k", 256).alias("hub"),
        F.sha2("email", 256).alias("mail"),
        hash_columns(df, ["n", "c", "p"]).alias("diff"),
    ).first()
    assert row.hub.startswith("308fff13bc7355dd1061251d5603bce0")
    assert row.mail.startswith("83e06c5a4fa7b160d7fcaffa1cfb8bca")
    assert row.diff.startswith("0fd87ae8fa53e9f8b805089399e68da2")


def test_link_and_order_vectors(spark):
    df = spark.createDataFrame([("C002", "O1022", "P006", 4)], "c string, o string, p string, q int").withColumn(
        "d", F.to_date(F.lit("2024-06-11"))
    )
    row = df.select(hash_columns(df, ["c", "o", "p"]).alias("link"), hash_columns(df, ["c", "p", "d", "q"]).alias("diff")).first()
    assert row.link.startswith("f6e00476d65130e5ba965e198681b6bd")
    assert row.diff.startswith("0a2f0e2078423ea14f5675d4cd210b89")


def test_nulls_are_skipped(spark):
    df = spark.createDataFrame([("a", None, "b"), (None, "a", "b")], "x string, y string, z string")
    got = [r.v for r in df.select(hash_columns(df, ["x", "y", "z"]).alias("v")).collect()]
    assert got == [h("a", "b"), h("a", "b")]


def test_double_text_is_shortest_plain_decimal(spark):
    values = [120.0, 31.44, 1e7, 12345678.9, 0.0001, 1.5e-5, 123456789012.25, -2.5, 0.1 + 0.2, 1e-3]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(value_text(F.col("x"), df.schema["x"].dataType).alias("t")).collect()]
    want = []
    for v in values:
        text = format(decimal.Decimal(repr(v)), "f")
        want.append(text if "." in text else text + ".0")
    assert got == want


def test_masking_policy(spark):
    # Made-up personal data for the test.
    df = spark.createDataFrame([("Ann", " A@x"), (None, None)], "name string, email string")
    out = mask_columns(df, {"name": "redact", "email": "hash", "phone": "hash"}).collect()
    assert out[0].name == "REDACTED" and out[1].name == "REDACTED"
    assert out[0].email == hashlib.sha256(b" A@x").hexdigest()
    assert out[1].email is None


def test_unknown_method_fails(spark):
    df = spark.createDataFrame([("a",)], "name string")
    try:
        mask_columns(df, {"name": "scramble"})
    except ValueError:
        return
    raise AssertionError("unknown method accepted")
