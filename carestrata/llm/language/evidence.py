"""Extract language evidence (`text`, `declared` language and `host`) from documents and web pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BOILERPLATE_TAGS = "script|style|noscript|template|nav|aside|footer"
_MARKUP_PATTERN = rf"(?is)<!--.*?(?:-->|\z)|<({_BOILERPLATE_TAGS})\b.*?(?:</\1\s*>|\z)|<[a-z/!?][^>]*+>?|&#?\w{{1,30}};"
_HTML_LANGUAGE_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([\w-]+)"""
_META_LANGUAGE_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([\w-]+)"""
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*[^/?#:.])"


def extract_page_evidence(url: str = "url", html: str = "html") -> list[Column]:
    """Return columns for a page's text without boilerplate or markup, its declared language and its URL host."""
    declarations = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in (_HTML_LANGUAGE_PATTERN, _META_LANGUAGE_PATTERN)
    )
    return [
        F.regexp_replace(html, _MARKUP_PATTERN, " ").alias("text"),
        F.coalesce(*declarations).alias("declared"),
        F.regexp_extract(F.lower(url), _HOST_PATTERN, 1).alias("host"),
    ]


def extract_document_evidence(
    text: str = "text", source: str = "source"
) -> list[Column]:
    """Return evidence columns for a plain document, with a null declared language and its source as the host."""
    return [
        F.col(text).alias("text"),
        F.lit(None).cast("string").alias("declared"),
        F.col(source).alias("host"),
    ]
