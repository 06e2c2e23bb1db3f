"""Extracts delivered as folders of CSV files with a header.

An empty field is null and a quoted empty one is empty text. Quoted text may
hold commas, doubled quotes, backslashes, line breaks and outer blanks. Line
breaks keep a file from being split, so a large delivery should come in
several files; a batch's folder may hold any number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultwerk.model import Source, struct_of
from vaultwerk.sources.extracts import ShopInputs, check_delivery

# Stands for an unquoted empty field while a file is parsed. U+FFFF is no character, so no text holds it.
NULL_FIELD = "￿null"
CSV_OPTIONS = {
    "header": True, "enforceSchema": False, "columnPruning": False, "mode": "FAILFAST", "multiLine": True,
    "quote": '"', "escape": '"', "nullValue": NULL_FIELD, "emptyValue": "", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd", "enableDateTimeParsingFallback": False,
}


class CsvInputs(ShopInputs):
    """Extracts from ``deliveries``/<source>/batch_id=N/*.csv; calendar and settings as Parquet from ``folder``.

    Reading stops at a header that differs from the source's columns, at a row
    with too few or too many fields, and at a value that doesn't fit its type.
    """

    def __init__(self, spark: SparkSession, folder: str, deliveries: str):
        super().__init__(spark, folder)
        self.deliveries = deliveries.rstrip("/")

    def delivery(self, source: Source, batch: int) -> DataFrame:
        if (source.name, batch) in self._redelivered:
            return check_delivery(self._redelivered[source.name, batch], source, batch)
        path = f"{self.deliveries}/{source.name}/batch_id={batch}"
        rows = self.spark.read.schema(struct_of(source.columns_at(batch))).options(**CSV_OPTIONS).csv(path)
        return check_delivery(rows.withColumn("batch_id", F.lit(batch).cast("bigint")), source, batch)

    def extract(self, source: Source) -> DataFrame:
        return self.deliveries_of(source)
