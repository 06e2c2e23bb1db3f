"""Ingest: stamp, quarantine and mask a source extract.

Masking happens before anything is written, on valid and quarantined rows
alike, so no plaintext of a masked column reaches a file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwerk.functions.masking import mask_columns
from vaultwerk.model import Source

AUDIT_COLUMNS = ("ingestion_time", "record_source")


def audit_stamp(df: DataFrame, load_ts: Column, record_source: str) -> DataFrame:
    """Add the load instant and the source name to every row."""
    return df.withColumns(
        {"ingestion_time": load_ts.cast("timestamp_ntz"), "record_source": F.lit(record_source)}
    )


def stage_extract(
    extract: DataFrame,
    source: Source,
    rules: Mapping[str, str],
    load_ts: Column,
) -> DataFrame:
    """Masked, stamped rows of an extract in raw-table column order:
    source columns, ``ingestion_time``, ``record_source``, ``batch_id``."""
    masked = mask_columns(extract, rules)
    stamped = audit_stamp(masked, load_ts, source.name)
    return stamped.select(*source.column_names, *AUDIT_COLUMNS, "batch_id")
