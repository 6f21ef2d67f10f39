"""URL canonicalization, so that URLs for the same resource compare equal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = (
    r"(?s)^\s*(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_\w+|fbclid|gclid|jsessionid|phpsessid)(?:=|$)"
# Percent-encodings of unreserved characters (letters, digits and - . _ ~), which need no escaping.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^(?:2[de]|3\d|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def canonicalize_url(url: Column) -> Column:
    """Return the canonical URL used for web archive matching, or null if it has no host.

    Strips the http and https schemes, their default ports, user info, a leading `www.`, dot segments, empty
    segments, tracking parameters and the fragment. Lowercases the host, normalizes percent-encoding and sorts the
    query parameters.
    """
    scheme, authority, path, query = (
        F.regexp_extract(F.rtrim(url), _URL_PARTS_PATTERN, group)
        for group in range(1, 5)
    )
    host = F.regexp_replace(F.lower(authority), r"^www\d*\.|\.?(?::(?:80|443)?)?$", "")
    segments = F.aggregate(
        F.split(_normalize_percent_encoding(path), "/"),
        F.array().cast("array<string>"),
        _apply_path_segment,
    )
    query_params = F.filter(
        F.split(_normalize_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    canonical_url = F.concat(
        F.regexp_replace(
            F.concat(F.lower(scheme), F.lit("://")), "^(?:https?)?://", ""
        ),
        host,
        F.lit("/"),
        F.array_join(segments, "/"),
        F.regexp_replace(F.array_join(F.sort_array(query_params), "&"), "^(?=.)", "?"),
    )
    return F.when(authority != "", canonical_url)


def _apply_path_segment(path: Column, segment: Column) -> Column:
    parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
    return (
        F.when(segment.isin("", "."), path)
        .when(segment == "..", parent)
        .otherwise(F.concat(path, F.array(segment)))
    )


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column, index: Column) -> Column:
        hex_code = F.substring(part, 1, 2)
        suffix = F.substr(part, F.lit(3))
        decoded = F.when(
            part.rlike(_UNRESERVED_ESCAPE_PATTERN), F.unhex(hex_code).cast("string")
        )
        return F.when(index == 0, part).otherwise(
            F.concat(decoded.otherwise(F.concat(F.lit("%"), F.upper(hex_code))), suffix)
        )

    return F.when(
        text.contains("%"),
        F.array_join(F.transform(F.split(text, "%"), normalize_escape), ""),
    ).otherwise(text)
