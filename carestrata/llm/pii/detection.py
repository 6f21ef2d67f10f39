"""Detect mentions of people, addresses, contact details, account numbers and secrets in text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.llm.pii.lexicon import INTRODUCTIONS, SCRIPTS, STREET_WORDS, TITLES


class EntityPattern(NamedTuple):
    """Regexes for one format of an entity kind: a preserved `lead` prefix followed by the `value` to replace."""

    kind: str
    lead: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ASSIGNMENT = r"""[\"']? ?[=:] ?[\"']?"""
# Non-alphanumeric characters allowed in a secret. Plain words and symbol-only strings are not treated as secrets.
_SECRET_SYMBOLS = "_+/=!@#$%^&*-"
_NAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_STREET = {
    language: "|".join(words.split()) for language, words in STREET_WORDS.items()
}
_STREET_NAME = rf"(?:(?:de la|de[ls]?|du) )?{_NAME}(?: {_NAME})?"

ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}_.%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    ),
    EntityPattern(
        "secret",
        r"A[KS]IA(?=[A-Z0-9]{16})|gh[pousr]_|sk-(?=\w{20})|xox[abp]-",
        r"[\w-]{16,}+",
    ),
    EntityPattern(
        "secret", r"AIza|github_pat_|glpat-|[rs]k_(?:live|test)_", r"[\w-]{20,}+"
    ),
    EntityPattern("secret", "(?:Bearer )?eyJ", r"[\w-]{8,}+(?:\.[\w-]{8,}+){2}"),
    EntityPattern(
        "secret", "Bearer ", r"(?=[\w+/-]{0,63}\d)[\w+/-]{16,}+(?:\.[\w+/-]{8,}+)*+"
    ),
    EntityPattern(
        "secret",
        r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----\r?\n",
        r"[A-Za-z0-9+/=\r\n]{32,}+",
    ),
    EntityPattern(
        "secret",
        rf"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key){_ASSIGNMENT}",
        rf"(?![A-Z]?[a-z]++[!*]*+(?![\w{_SECRET_SYMBOLS}]))(?=(?:[{_SECRET_SYMBOLS}]*+[A-Za-z0-9]){{5}})[\w{_SECRET_SYMBOLS}]{{6,}}+",
    ),
    EntityPattern(
        "iban", "", r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d{1,3})?"
    ),
    EntityPattern(
        "card",
        r"(?<!\d[.,])(?!(?:(?:19|20)\d\d[ -]){2})",
        r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}",
    ),
    EntityPattern("national_id", "", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern("ipv4", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        "",
        r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}+){7}|\p{XDigit}{4}(?=[\p{XDigit}:]{0,30}::)(?:::?\p{XDigit}{1,4}+){1,6}",
    ),
    EntityPattern("mac", "", r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}"),
    EntityPattern(
        "phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern(
        "phone",
        r"\+(?:[17]|\d{3}(?=[ .-])|\d\d)[ .-]?",
        r"\(?\d(?:[ .()-]{0,2}\d){6,11}",
    ),
    EntityPattern(
        "street",
        "",
        rf"\d{{1,5}}+[A-Za-z]? (?:{_NAME} ){{1,3}}(?!St \p{{Lu}})(?:{_STREET['en']})",
    ),
    EntityPattern("street", "", rf"\d{{1,4}}+,? (?:{_STREET['fr']}) {_STREET_NAME}"),
    EntityPattern("street", "", rf"(?:{_STREET['es']}) {_STREET_NAME},? \d{{1,3}}+"),
    EntityPattern(
        "street",
        "",
        rf"\p{{Lu}}\p{{Ll}}{{6,30}}+(?= \d)(?<={_STREET['de']}) \d{{1,3}}+[a-z]?",
    ),
)

# Entity kinds whose punctuation and whitespace are ignored when comparing values.
FORMATTED_KINDS = ("iban", "card", "national_id", "phone")
NAME_KINDS = ("given_name", "surname")

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
# Fast path: no mention starts with a lowercase word followed by another word, so most words skip the entity patterns.
_NOT_PROSE = r"(?!\p{Ll}++[,.]? \p{L})"
_TITLE = {
    gender: rf"(?:{'|'.join(words.split())})\.? " for gender, words in TITLES.items()
}
_GIVEN_NAMES = {
    gender: [
        name
        for script in SCRIPTS.values()
        for name in script.given_names[gender].split()
    ]
    for gender in ("female", "male")
}
_KNOWN_NAME = "|".join(name for names in _GIVEN_NAMES.values() for name in names)
_TITLE_INITIALS = "".join(
    sorted({word[0] for words in TITLES.values() for word in words.split()})
)
_AFTER_INTRODUCTION = rf"(?<=(?iu:{'|'.join(INTRODUCTIONS)})\s{{1,4}})"
_NAME_BEFORE_EMAIL = rf"(?=({_NAME}) ({_NAME})(?: <[^\s<>@]{{1,64}}+@|[^@]{{1,80}}?(?iu:\1[._-]?\2)\d*+@))"
_PERSON_PREFIX = rf"(?:{'|'.join(_TITLE.values())}){{1,3}}|(?:{_KNOWN_NAME}) |(?:{_AFTER_INTRODUCTION}|{_NAME_BEFORE_EMAIL}){_NAME} "
_PERSON = (
    rf"(?=[\p{{Lu}}{_TITLE_INITIALS}]){_START}(?=\p{{L}}++\.? \p{{Lu}})"
    rf"(?:{_PERSON_PREFIX})(?:{_NAME} )?(?:\p{{Lu}}\. )?{_NAME}{_END}"
)
_STRUCTURED = "|".join(
    f"(?:{pattern.lead})(?:{pattern.value})" for pattern in ENTITY_PATTERNS
)


def split_at_mentions(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, the `mentions` in each text, the `gaps` around them and the detected `people`.

    A person is detected as a title or common given name followed by a surname, or as any full name that follows an
    introductory phrase, is an email display name or appears in an email address shortly after. Every occurrence of
    a name part in the same text is then a mention, including standalone and uppercase ones. Null text has null gaps.
    """
    text = F.col("text").cast("string")
    people = F.array_distinct(F.regexp_extract_all(text, F.lit(_PERSON), 0))
    # Use a generator (explode) so the expression is evaluated once, however often later steps reference it.
    with_people = documents.select(
        "doc_id", text.alias("text"), F.explode(F.array(people)).alias("people")
    )
    name_parts = F.flatten(F.transform("people", _extract_name_parts))
    name_variants = F.sort_array(
        F.array_union(name_parts, F.transform(name_parts, lambda part: F.upper(part))),
        asc=False,
    )
    alternatives = F.concat_ws("|", F.lit(_STRUCTURED), name_variants)
    pattern = F.concat(
        F.lit(f"{_START}{_NOT_PROSE}(?:"), alternatives, F.lit(f"){_END}")
    )
    with_mentions = with_people.withColumn(
        "mentions", F.explode(F.array(F.regexp_extract_all("text", pattern, 0)))
    )
    gaps = F.when(F.size("mentions") > 0, F.split("text", pattern)).when(
        F.isnotnull("text"), F.array("text")
    )
    return with_mentions.select("doc_id", "people", "mentions", gaps.alias("gaps"))


def classify_mentions(mentions: DataFrame) -> DataFrame:
    """Replace `mention` and `people` with the mention's `kind`, `lead`, `value`, `gender` and normalized `identity`."""
    mention = F.col("mention")
    anchored_regexes = [
        rf"^({pattern.lead})(?:{pattern.value})\z" for pattern in ENTITY_PATTERNS
    ]
    matching_people = F.filter(
        "people", lambda person: _has_given_name(person, mention)
    )
    name_fallback = F.struct(
        F.when(F.size(matching_people) > 0, "given_name")
        .otherwise("surname")
        .alias("kind"),
        F.lit("").alias("lead"),
    )
    pattern_matches = (
        F.when(
            mention.rlike(regex),
            F.struct(
                F.lit(pattern.kind).alias("kind"),
                F.regexp_extract(mention, regex, 1).alias("lead"),
            ),
        )
        for pattern, regex in zip(ENTITY_PATTERNS, anchored_regexes, strict=True)
    )
    classified = mentions.select(
        "*", F.inline(F.array(F.coalesce(*pattern_matches, name_fallback)))
    )
    value = F.substr(mention, F.length("lead") + 1)
    normalized = F.when(
        F.col("kind").isin(*FORMATTED_KINDS), F.regexp_replace(value, r"\W", "")
    ).otherwise(value)
    gender_by_name = (
        F.when(F.lower(mention).isin([name.lower() for name in names]), label)
        for label, names in _GIVEN_NAMES.items()
    )
    gender_by_title = (
        F.when(F.array_join(matching_people, ",").rlike(_TITLE[label]), label)
        for label in _GIVEN_NAMES
    )
    gender_by_suffix = F.when(F.lower(mention).rlike("[aаяαηή]$"), "female").otherwise(
        "male"
    )
    gender = F.when(
        F.col("kind") == "given_name",
        F.coalesce(*gender_by_name, *gender_by_title, gender_by_suffix),
    ).otherwise("")
    return classified.withColumns(
        {"value": value, "identity": F.lower(normalized), "gender": gender}
    ).drop("mention", "people")


def _extract_name_parts(person: Column) -> Column:
    return F.regexp_extract_all(
        F.regexp_replace(person, f"^(?:{'|'.join(_TITLE.values())})+", ""),
        F.lit(_NAME),
        0,
    )


def _has_given_name(person: Column, mention: Column) -> Column:
    return F.upper(F.concat(F.lit(" "), person)).contains(
        F.upper(F.concat(F.lit(" "), mention, F.lit(" ")))
    )
