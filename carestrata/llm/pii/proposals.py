"""Generate HMAC-seeded surrogate candidates that preserve an entity's kind, gender, script and format."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.llm.pii.lexicon import ALPHABETS, SCRIPTS, STREET_WORDS, Script
from carestrata.sources.inline import array_literal

# Widen the candidate space each time this many collisions occur, for entity kinds whose format allows it.
ATTEMPTS_PER_WIDTH = 4


def with_surrogate_candidates(attempts: DataFrame, key: bytes) -> DataFrame:
    """Add a lowercase `surrogate` derived deterministically from `kind`, `gender`, `identity`, `attempt` and `key`."""
    seed = _hmac(
        key, F.concat_ws("\x1f", "kind", "gender", "identity", "attempt").cast("binary")
    )
    identity = F.col("identity")
    extra_width = F.expr(f"int(attempt DIV {ATTEMPTS_PER_WIDTH})")
    candidates_by_kind = {
        "email": _generate_email(identity, extra_width),
        "card": _generate_card_number(identity),
        "iban": _generate_iban(identity),
        "ipv4": _generate_ipv4(identity, extra_width),
        "ipv6": _randomize_hex(identity),
        "mac": _randomize_hex(identity),
        "phone": F.concat(
            _pick("23456789", -1), _randomize_characters(F.substr(identity, F.lit(2)))
        ),
        "secret": _generate_secret(identity, extra_width),
        "street": _generate_street_address(identity),
        "given_name": _dispatch_by_script(
            identity, lambda script: _generate_given_name(script, extra_width)
        ),
        "surname": _dispatch_by_script(
            identity, lambda script: _generate_surname(script, identity, extra_width)
        ),
    }
    surrogate = F.coalesce(
        *(
            F.when(F.col("kind") == kind, candidate)
            for kind, candidate in candidates_by_kind.items()
        ),
        _randomize_characters(identity),
    )
    return (
        attempts.withColumn("seed", F.explode(F.array(seed)))
        .withColumn("surrogate", surrogate)
        .drop("seed")
    )


def _hmac(key: bytes, message: Column) -> Column:
    digest = message
    for pad in (0x36, 0x5C):
        padded_key = bytes(
            byte ^ pad for byte in hashlib.sha256(key).digest().ljust(64, b"\0")
        )
        digest = F.unhex(F.sha2(F.concat(F.lit(padded_key), digest), 256))
    return digest


def _seeded_random_int(upper_bound: Column | int, position: Column | int) -> Column:
    """Return an integer in [0, `upper_bound`) determined by the `seed` column and `position`."""
    return F.pmod(F.xxhash64("seed", F.lit(position)), F.lit(upper_bound)).cast("int")


def _pick(alphabet: Column | str, position: Column | int) -> Column:
    return F.substr(
        F.lit(alphabet),
        _seeded_random_int(F.length(F.lit(alphabet)), position) + 1,
        F.lit(1),
    )


def _pick_word(words: str) -> Column:
    return array_literal(words.lower().split(), "array<string>")[
        _seeded_random_int(len(words.split()), -1)
    ]


def _map_characters(text: Column, replace_character) -> Column:
    return F.array_join(F.transform(F.split(text, ""), replace_character), "")


def _randomize_characters(text: Column) -> Column:
    """Replace digits with random digits, vowels with vowels and other letters with consonants of the same script."""

    def replace_character(character: Column, position: Column) -> Column:
        replacements = (
            F.when(character.rlike(pattern), _pick(alphabet, position))
            for pattern, alphabet in ALPHABETS.items()
        )
        return F.coalesce(*replacements, character)

    return _map_characters(text, replace_character)


def _randomize_hex(text: Column) -> Column:
    def replace_character(character: Column, position: Column) -> Column:
        alphabet = (
            F.when(character >= "a", "abcdef")
            .when(character == ":", ":")
            .otherwise("0123456789")
        )
        return _pick(alphabet, position)

    return _map_characters(text, replace_character)


def _generate_email(identity: Column, extra_width: Column) -> Column:
    padded = F.replace(
        identity, F.lit("@"), F.concat(F.repeat(F.lit("0"), extra_width), F.lit("@"))
    )
    return F.concat(
        _randomize_characters(F.regexp_replace(padded, "[^.]+$", "")),
        F.substring_index(identity, ".", -1),
    )


def _generate_secret(identity: Column, extra_width: Column) -> Column:
    padded = F.concat(identity, F.repeat(F.lit("0"), extra_width))
    return F.when(
        identity.rlike("^(?=.*[a-f])[0-9a-f]+$"), _randomize_hex(padded)
    ).otherwise(_randomize_characters(padded))


def _generate_street_address(identity: Column) -> Column:
    """Randomize the street name and house number, preserving the street type."""
    de, en, es, fr = (
        "|".join(STREET_WORDS[language].lower().split())
        for language in ("de", "en", "es", "fr")
    )
    type_pattern = F.lit(rf"(?:{de})(?= \d)| (?:{en})$|^(?:{es}) | (?:{fr}) ")
    address = F.overlay(
        _randomize_characters(identity),
        F.regexp_substr(identity, type_pattern),
        F.regexp_instr(identity, type_pattern),
    )
    return F.regexp_replace(address, r"\b0", "1")


def _generate_card_number(identity: Column) -> Column:
    """Generate a card number with the same two-digit network prefix and Luhn validity as the original."""

    def luhn_sum(number: Column) -> Column:
        def weight_digit(digit: Column, position: Column) -> Column:
            return (
                F.when(position % 2 == 1, F.translate(digit, "123456789", "246813579"))
                .otherwise(digit)
                .cast("int")
            )

        return F.aggregate(
            F.transform(F.split(F.reverse(number), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    payload = F.concat(
        F.substring(identity, 1, 2),
        _randomize_characters(F.substr(identity, F.lit(3), F.length(identity) - 3)),
    )
    return F.concat(
        payload,
        F.pmod(
            luhn_sum(identity) - luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
        ).cast("string"),
    )


def _generate_iban(identity: Column) -> Column:
    """Generate an IBAN with the original country code and recomputed check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    country = F.substring(identity, 1, 2)
    account = _randomize_characters(F.substr(identity, F.lit(5)))
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ipv4(identity: Column, extra_width: Column) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        same_length_octet = F.array(
            1 + _seeded_random_int(9, position),
            10 + _seeded_random_int(90, position),
            100 + _seeded_random_int(155, position),
        )[F.length(octet) - 1]
        return (
            F.when(extra_width == 0, same_length_octet)
            .otherwise(_seeded_random_int(256, position))
            .cast("string")
        )

    return F.array_join(F.transform(F.split(identity, r"\."), replace_octet), ".")


def _dispatch_by_script(identity: Column, generate) -> Column:
    non_latin_cases = (
        F.when(identity.rlike(rf"^\p{{Is{name}}}"), generate(script))
        for name, script in SCRIPTS.items()
        if name != "Latin"
    )
    return F.coalesce(*non_latin_cases, generate(SCRIPTS["Latin"]))


def _pick_word_by_gender(is_female: Column, words: dict[str, str]) -> Column:
    return F.when(is_female, _pick_word(words["female"])).otherwise(
        _pick_word(words["male"])
    )


def _generate_stem(script: Script, num_syllables: Column) -> Column:
    def pick_letter(position: Column) -> Column:
        return F.when(position % 2 == 0, _pick(script.consonants, position)).otherwise(
            _pick(script.vowels, position)
        )

    return F.array_join(
        F.transform(F.sequence(F.lit(0), 2 * num_syllables), pick_letter), ""
    )


def _generate_given_name(script: Script, extra_width: Column) -> Column:
    """Pick a common name of the same gender, or synthesize one with a gendered suffix after repeated collisions."""
    is_female = F.col("gender") == "female"
    synthetic_name = F.concat(
        _generate_stem(script, extra_width),
        _pick_word_by_gender(is_female, script.given_endings),
    )
    return F.when(
        extra_width == 0, _pick_word_by_gender(is_female, script.given_names)
    ).otherwise(synthetic_name)


def _generate_surname(script: Script, identity: Column, extra_width: Column) -> Column:
    return F.concat(
        _generate_stem(script, extra_width + 2),
        _pick_word_by_gender(
            identity.rlike(script.female_surname), script.surname_endings
        ),
    )
