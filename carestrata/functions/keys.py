"""Business keys: fixed-width hashes of a row's natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def key_text(key_columns: Sequence[Column], *, unambiguous: bool = False) -> Column:
    """Concatenate the key columns into a delimited string.

    By default, nulls are skipped and separators aren't escaped, so ("a", null) and (null, "a") collide.
    `unambiguous` length-prefixes each value so that distinct keys produce distinct strings.
    """
    parts = [col.cast("string") for col in key_columns]
    if unambiguous:
        parts = [
            F.coalesce(F.concat(F.length(part), F.lit(":"), part), F.lit("-"))
            for part in parts
        ]
    return F.concat_ws(KEY_SEPARATOR, *parts)


def business_key(key_columns: Sequence[Column], *, unambiguous: bool = False) -> Column:
    """Return the MD5 hash of the key string as lowercase hex. The result is never null."""
    return F.md5(key_text(key_columns, unambiguous=unambiguous))


def key_to_hex(binary_key: Column) -> Column:
    """Convert a binary business key (packed with `unhex` to halve its size) back to lowercase hex."""
    return F.translate(F.hex(binary_key), "ABCDEF", "abcdef")
