"""Helpers for string columns that may contain a JSON object, such as rescued data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column) -> Column:
    """Parse a string into a map, returning null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. Requiring the string to parse both as a
    single array element and as an object member rules out trailing content.
    """
    as_element = F.from_json(
        F.format_string("[%s]", text), "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    as_member = F.from_json(
        F.format_string('{"value":%s}', text),
        "map<string,string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(
        (F.size(as_element) == 1) & as_member.isNotNull(), F.get(as_element, 0)
    )


def drop_json_keys(text: Column, should_drop: Callable[[Column], Column]) -> Column:
    """Drop matching JSON keys, returning null if none remain. Value types are preserved unless a key is duplicated."""
    parsed_maps = F.try_parse_json(text).try_cast(
        "map<string,variant>"
    ), parse_json_object(text)
    filtered_json = (
        F.to_json(F.map_filter(members, lambda key, _: ~should_drop(key)))
        for members in parsed_maps
    )
    return F.nullif(F.coalesce(*filtered_json), F.lit("{}"))
