"""Parse strings into numbers and dates. Invalid input returns null regardless of ANSI mode."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats used by the source feeds, in the order they are tried.
DATE_FORMATS = ("MM/dd/yyyy", "yyyy/MM/dd", "yyyyMMdd")

# Spark casts also accept Java literals such as "5d" or "0x1p3", which are typos in source data.
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_FLOAT_PATTERN = r"(?i)\A\s*(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)|nan)\s*\z"
NUMERIC_PATTERNS = {
    "tinyint": _INTEGER_PATTERN,
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "float": _FLOAT_PATTERN,
    "double": _FLOAT_PATTERN,
}

_DATE_PARTS = ("yyyy", "MM", "dd")


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first format that matches the entire untrimmed string."""
    return F.coalesce(*(_parse_date_with_format(text, fmt) for fmt in formats))


def parse_as(
    text: Column,
    dtype: str,
    *,
    date_formats: Sequence[str] = DATE_FORMATS,
    strict: bool = False,
) -> Column:
    """Parse a string as any Spark type. With `strict`, invalid input fails the job instead of returning null."""
    if dtype == "string":
        return text
    if dtype == "date":
        value = parse_date(text, date_formats)
    elif dtype in NUMERIC_PATTERNS:
        value = F.when(text.rlike(NUMERIC_PATTERNS[dtype]), text.try_cast(dtype))
    else:
        value = text.try_cast(dtype)
    if not strict:
        return value
    error_message = F.concat(F.lit(f"not readable as {dtype}: "), text)
    return F.coalesce(value, F.when(text.isNotNull(), F.raise_error(error_message)))


def may_parse(text: str, dtype: str) -> bool:
    """Return False only if `parse_as` is guaranteed to return null for this string."""
    if dtype == "date":
        return any(character.isdigit() for character in text)
    return (
        dtype not in NUMERIC_PATTERNS or re.search(r"(?i)\d|nan|inf", text) is not None
    )


def _parse_date_with_format(text: Column, fmt: str) -> Column:
    """Parse a date, slicing fixed-width formats into ISO order because the general parser throws on every mismatch."""
    if sorted(re.findall(r"y+|M+|d+|[^-/. ]", fmt)) != sorted(_DATE_PARTS):
        return F.try_to_date(text, fmt)
    pattern = re.escape(fmt).replace("yyyy", "(?!0000)[0-9]{4}")
    pattern = pattern.replace("MM", "[0-9]{2}").replace("dd", "[0-9]{2}")
    iso_date = F.concat_ws(
        "-",
        *(F.substring(text, fmt.index(part) + 1, len(part)) for part in _DATE_PARTS),
    )
    return F.when(text.rlike(rf"\A{pattern}\z"), iso_date.try_cast("date"))
