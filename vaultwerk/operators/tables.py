"""Table operators: physical clustering and file-system housekeeping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwerk.session import file_system, scratch_path

# Rows per file from which the cuts of a clustered table are taken.
SAMPLED_ROWS = 500
# Bytes of Parquet up to which a kept table is sent to every executor when it is joined.
LOOKUP_BYTES = 4_000_000


def cluster_by(df: DataFrame, key: str, files: int | None = None) -> DataFrame:
    """Range-partition on ``key`` and sort inside each partition, so each
    written file holds a contiguous key range and ranges do not overlap.

    All rows of one key lie in one file. Without ``files``, their number
    follows from the size of the data.
    """
    parts = [files] if files else []
    return df.repartitionByRange(*parts, F.col(key)).sortWithinPartitions(key)


def write_clustered(df: DataFrame, columns: Sequence[str], files: int, path: str) -> None:
    """Write ``df`` in ``files`` files, each of which holds a range of every one of ``columns``.

    The rows are halved again and again, by one column after the other, so a
    lookup by any of them meets few files. Where to cut follows from a sample of
    some 500 rows a file; a part with more rows gets more of the files. Rows that
    agree in all columns may be spread over several files. Nulls lie lowest.
    """
    rows = df.select(*columns)
    share = min(1.0, SAMPLED_ROWS * files / max(rows.count(), 1))
    sample = [tuple(r) for r in rows.sample(share, seed=17).collect()]

    def place(rows: list[tuple], files: int, first: int, turn: int) -> Column:
        for axis in [(turn + i) % len(columns) for i in range(len(columns))] if files > 1 else []:
            values = sorted(r[axis] for r in rows if r[axis] is not None)
            higher = [v for v in values if v > values[0]]
            if not higher:
                continue
            cut = max(values[len(values) * (files // 2) // files], higher[0])
            low = [r for r in rows if r[axis] is None or r[axis] < cut]
            high = [r for r in rows if r[axis] is not None and r[axis] >= cut]
            n = min(max(round(files * len(low) / len(rows)), 1), files - 1)
            return F.when(F.col(columns[axis]) >= F.lit(cut), place(high, files - n, first + n, axis + 1)).otherwise(
                place(low, n, first, axis + 1)
            )
        return F.lit(first) + F.pmod(F.xxhash64(*df.columns), F.lit(files)).cast("int")

    df.repartitionById(files, place(sample, files, 0, 0)).sortWithinPartitions(*columns).write.parquet(path)


def lookup_shares(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column of a table read from files: rows, files, and mean_share, the mean
    share of files whose range of the column includes one of its values."""
    bounds = [f(c).alias(f"{c}_{f.__name__}") for c in columns for f in (F.min, F.max)]
    ranges = table.groupBy(F.input_file_name().alias("file")).agg(F.count("*").alias("rows"), *bounds).collect()  # one row per file
    shares = []
    for column in columns:
        spans = table.sparkSession.createDataFrame(
            [(r[f"{column}_min"], r[f"{column}_max"]) for r in ranges], f"low {table.schema[column].dataType.simpleString()}, high {table.schema[column].dataType.simpleString()}"
        )
        values = table.select(F.col(column).alias("v")).filter("v is not null").distinct()
        hits = values.join(F.broadcast(spans), F.col("v").between(F.col("low"), F.col("high"))).count()
        share = hits / (values.count() * len(ranges)) if hits else None
        shares.append((column, sum(r["rows"] for r in ranges), len(ranges), share))
    return table.sparkSession.createDataFrame(shares, "column_name string, rows bigint, files bigint, mean_share double")


def kept(rows: DataFrame, name: str, lookup: bool = False) -> DataFrame:
    """``rows``, written to the checkpoint folder so that several readers don't derive them again.

    Those that are a ``lookup``, one side of a join, are sent to every executor if
    they turn out to be small, so the other side isn't moved for them.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    rows.write.option("compression", "zstd").parquet(path)
    read = spark.read.schema(rows.schema).parquet(path)
    store, hadoop_path = file_system(spark, path)
    return F.broadcast(read) if lookup and store.getContentSummary(hadoop_path).getLength() <= LOOKUP_BYTES else read


def remove_path(spark: SparkSession, path: str) -> bool:
    """Delete a folder this library wrote earlier in the same run."""
    store, hadoop_path = file_system(spark, path)
    return bool(store.delete(hadoop_path, True))
