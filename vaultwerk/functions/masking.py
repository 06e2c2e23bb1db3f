"""Personal-data masking by policy.

``hash`` replaces a value by the unsalted SHA-256 of its exact text (blanks
and case kept), which pseudonymizes rather than anonymizes: equal inputs
still give equal digests. ``redact`` replaces every value, nulls included,
by the literal ``REDACTED``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwerk.functions.hashing import sha256_hex

log = logging.getLogger(__name__)

# Methods a masking rule may name, and the text redaction writes.
MASK_METHODS = ("hash", "redact")
REDACTED = "REDACTED"


def mask_columns(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Apply ``{column: method}`` in one projection.

    A rule naming a column the frame lacks is skipped with a warning; a
    method other than ``hash`` or ``redact`` raises ``ValueError``.
    """
    unknown = sorted({m for m in rules.values() if m not in MASK_METHODS})
    if unknown:
        raise ValueError(f"unknown masking method(s): {unknown}")
    present = set(df.columns)
    replacements = {}
    for column, method in rules.items():
        if column not in present:
            log.warning("masking rule for absent column %r skipped", column)
            continue
        if method == "hash":
            replacements[column] = sha256_hex(F.col(column))
        else:
            replacements[column] = F.lit(REDACTED)
    return df.withColumns(replacements) if replacements else df
