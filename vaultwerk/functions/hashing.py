"""Hash keys and change fingerprints.

Every hub key, link key, satellite ``hash_diff`` and dimension or fact
``record_hk`` is ``H(v1, ..., vn)``: the lowercase hex SHA-256 of the UTF-8
text of the non-null values joined by ``'||'``. Null values are skipped, as
``concat_ws`` does, so the hashes match those of existing vaults built the
same way. All of it stays in JVM expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Separator placed between member texts before hashing.
HASH_SEPARATOR = "||"


def sha256_hex(col: Column) -> Column:
    """Lowercase hex SHA-256 of a column's text; null stays null."""
    return F.sha2(col.cast("string"), 256)


def _double_text(col: Column) -> Column:
    """Shortest decimal that reads back to the same double, in plain notation.

    Spark prints doubles like Java, which switches to scientific notation
    below 1e-3 and from 1e7 on (``1.0E7``). Those ranges go through a
    decimal, whose text keeps the same shortest digits, and lose trailing
    zeros down to one digit after the point (``10000000.0``).
    """
    magnitude = F.abs(col)
    plain_range = (magnitude >= F.lit(1e-3)) & (magnitude < F.lit(1e7))
    # Each branch becomes text on its own: a CASE over decimals of different
    # scales would coerce them to one common type and round.
    wide = F.when(magnitude < F.lit(1e-3), col.try_cast("decimal(38,37)").cast("string")).when(
        magnitude < F.lit(1e28), col.try_cast("decimal(38,10)").cast("string")
    ).otherwise(col.try_cast("decimal(38,0)").cast("string"))
    trimmed = F.regexp_replace(wide, r"(\.[0-9]*?)0+$", "$1")
    trimmed = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).when(
        ~trimmed.contains("."), F.concat(trimmed, F.lit(".0"))
    ).otherwise(trimmed)
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(col) | (magnitude == F.lit(float("inf"))), col.cast("string"))
        .when(plain_range | (col == F.lit(0.0)), col.cast("string"))
        .when(wide.isNotNull(), trimmed)
        .otherwise(col.cast("string"))
    )


def value_text(col: Column, data_type: T.DataType) -> Column:
    """Text form of a value inside a hash: dates ``yyyy-MM-dd``, integers in
    decimal, doubles as the shortest round-tripping decimal, text as is."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return _double_text(col.cast("double"))
    if isinstance(data_type, T.StringType):
        return col
    return col.cast("string")


def hash_text(texts: Sequence[Column]) -> Column:
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *texts), 256)


def record_text(df: DataFrame, names: Sequence[str]) -> Column:
    """The text that ``H`` digests. Two records have the same text exactly if
    they have the same hash; it compresses well, which a hash doesn't."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(HASH_SEPARATOR, *[value_text(F.col(n), types[n]) for n in names])


def hash_columns(df: DataFrame, names: Sequence[str]) -> Column:
    """``H`` over the named columns of ``df``, in the given order."""
    return F.sha2(record_text(df, names), 256)
