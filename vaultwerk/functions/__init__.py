"""Column functions: key and record hashes, their text forms, masking."""

from vaultwerk.functions.hashing import hash_columns, hash_text, sha256_hex, value_text
from vaultwerk.functions.masking import mask_columns

__all__ = ["hash_columns", "hash_text", "sha256_hex", "value_text", "mask_columns"]
