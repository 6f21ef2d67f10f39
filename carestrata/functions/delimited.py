"""Line parsing and header validation for CSV files whose schema may vary between files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME_SEPARATORS = "[^a-z0-9]+"
_NON_BLANK_LINE_PATTERN = r"(?md)^[^\S\n]*+\S.*"
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'


def normalize_name(name: str) -> str:
    """Normalize a header to snake_case: lowercase runs of ASCII letters and digits joined by `_`."""
    return re.sub(_NAME_SEPARATORS, "_", name.lower()).strip("_")


def first_line(content: Column) -> Column:
    """Return the first non-blank line of a file's content, or null if there is none."""
    return F.rtrim(
        F.regexp_substr(_strip_bom(content), F.lit(_NON_BLANK_LINE_PATTERN)),
        F.lit("\r"),
    )


def line_count(content: Column) -> Column:
    """Count the non-blank lines in a file's content."""
    return F.regexp_count(_strip_bom(content), F.lit(_NON_BLANK_LINE_PATTERN))


def split_fields(line: Column) -> Column:
    """Split a CSV line into any number of untrimmed fields. Fields may be quoted, with inner quotes doubled."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1),
        unquote,
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))


def normal_name(header: Column) -> Column:
    """Normalize a column of header names using the same rules as `normalize_name`."""
    return F.btrim(F.regexp_replace(F.lower(header), _NAME_SEPARATORS, "_"), F.lit("_"))


def header_names(line: Column) -> Column:
    """Parse a header line into normalized column names."""
    return F.transform(split_fields(line), normal_name)


def name_array(names: Sequence[str]) -> Column:
    return F.array(*map(F.lit, names)).cast("array<string>")


def is_valid_header(names: Column) -> Column:
    """Check that column names are non-empty and unique, so fields can be mapped by name."""
    return ~F.array_contains(names, "") & (
        F.size(F.array_distinct(names)) == F.size(names)
    )


def validate_header(names: Column, expected: Column) -> list[Column]:
    """Compare header names with the expected names to report schema drift. `names` is null for an empty file."""
    missing = F.array_except(expected, names)
    unknown = F.filter(names, lambda name: ~F.array_contains(expected, name))
    status = (
        F.when(names.isNull(), "empty")
        .when(~is_valid_header(names), "rejected")
        .when(F.size(missing) + F.size(unknown) > 0, "changed")
        .when(names != expected, "reordered")
        .otherwise("same")
    )
    return [
        status.alias("status"),
        F.array_join(names, ",").alias("header_names"),
        F.array_join(missing, ",").alias("missing_columns"),
        F.array_join(unknown, ",").alias("unknown_columns"),
    ]


def _strip_bom(content: Column) -> Column:
    return F.regexp_replace(content, r"\A\uFEFF", "")
