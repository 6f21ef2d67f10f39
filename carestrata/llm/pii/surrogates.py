"""Pseudonymize documents by replacing each PII entity with a surrogate that is consistent across the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.llm.pii.detection import (
    FORMATTED_KINDS,
    NAME_KINDS,
    classify_mentions,
    split_at_mentions,
)
from carestrata.llm.pii.proposals import with_surrogate_candidates
from carestrata.sources.scratch import stored

ENTITY_KEYS = ["kind", "gender", "identity"]

# Inclusive range of attempt numbers tried in each pass for entities that still have no surrogate.
_ATTEMPT_RANGES = ((0, 0), (1, 7), (8, 31), (32, 255))


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII with surrogates, returning `doc_id`, the rewritten `text` and `entities` for each input row.

    Each entity has a `kind`, `start` and `length`, where `start` is a zero-based code point offset into the new text.
    An entity gets the same surrogate across spellings and documents, formatted to match each mention. Anyone with
    `key` can verify guesses of the original values, so keep both the key and query plans built from it secret.

    Texts without mentions, including null and empty ones, are returned unchanged and never shuffled. Texts are
    scanned in full regardless of length, and the leftmost of overlapping mentions is used. Duplicate rows and null
    ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    texts = stored(
        split_at_mentions(documents).withColumn("row", F.monotonically_increasing_id())
    )
    has_mentions = F.coalesce(F.size("mentions"), F.lit(0)) > 0
    texts_with_pii = texts.filter(has_mentions)
    mention_structs = F.transform(
        "mentions",
        lambda mention, index: F.struct(
            mention.alias("mention"),
            index.alias("place"),
            F.length(F.col("gaps")[index]).alias("gap"),
        ),
    )
    mentions = stored(
        classify_mentions(
            texts_with_pii.select("row", "people", F.inline(mention_structs))
        )
    )
    replacements = mentions.join(
        assign_surrogates(mentions.select(ENTITY_KEYS).distinct(), key), ENTITY_KEYS
    )

    new_text = F.array_join(
        F.zip_with("gaps", "inserts", lambda gap, insert: F.concat_ws("", gap, insert)),
        "",
    )
    rewritten = texts_with_pii.join(_aggregate_by_document(replacements), "row").select(
        "doc_id", new_text.alias("text"), "entities"
    )
    return rewritten.union(
        texts.filter(~has_mentions).select("doc_id", F.get("gaps", 0), F.array())
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct entity a unique `surrogate` that does not match any entity's identity.

    Candidates that collide with an identity or an assigned surrogate are rejected, and duplicate candidates go to the
    earliest attempt. Unassigned entities are retried. Raises RuntimeError if no unused value is found for their format.
    """
    pending = entities
    used_values = entities.select(F.col("identity").alias("surrogate"))
    assigned = None
    for first, last in _ATTEMPT_RANGES:
        attempts = pending.withColumn(
            "attempt", F.explode(F.sequence(F.lit(first), F.lit(last)))
        )
        candidates = (
            stored(with_surrogate_candidates(attempts, key))
            .groupBy("surrogate")
            .agg(F.min(F.struct("attempt", *ENTITY_KEYS)).alias("claim"))
        )
        available = candidates.join(used_values, "surrogate", "left_anti").select(
            "surrogate", "claim.*"
        )
        selected = stored(
            available.groupBy(ENTITY_KEYS).agg(
                F.min_by("surrogate", "attempt").alias("surrogate")
            )
        )
        assigned = selected if assigned is None else assigned.union(selected)
        pending = pending.join(selected, ENTITY_KEYS, "left_anti")
        used_values = used_values.union(selected.select("surrogate"))
        if pending.isEmpty():
            return assigned
    raise RuntimeError(
        f"no free surrogate is left for some entities of the kind {pending.first().kind}"
    )


def _aggregate_by_document(replacements: DataFrame) -> DataFrame:
    formatted = replacements.select(
        "row", "place", "gap", "kind", "lead", _match_original_format().alias("written")
    )
    end = F.sum(F.col("gap") + F.length("lead") + F.length("written")).over(
        Window.partitionBy("row").orderBy("place")
    )
    spans = formatted.withColumn("length", F.length("written")).withColumn(
        "start", end - F.col("length")
    )
    entry = F.struct(
        "place",
        F.concat("lead", "written").alias("insert"),
        F.struct("kind", "start", "length").alias("entity"),
    )
    grouped = spans.groupBy("row").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return grouped.selectExpr(
        "row", "entries.insert AS inserts", "entries.entity AS entities"
    )


def _match_original_format() -> Column:
    """Format the surrogate to match the punctuation and letter case of the mention's `value`."""
    value = F.col("value")
    surrogate = F.col("surrogate")

    def substitute_char(char: Column, index: Column) -> Column:
        position = F.length(F.regexp_replace(F.left(value, index + 1), r"\W", ""))
        return F.when(char.rlike(r"\W"), char).otherwise(
            F.upper(F.substr(surrogate, position, F.lit(1)))
        )

    def match_case(new: Column, old: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    return (
        F.when(
            F.col("kind").isin(*FORMATTED_KINDS),
            F.array_join(F.transform(F.split(value, ""), substitute_char), ""),
        )
        .when(value == F.upper(value), F.upper(surrogate))
        .when(F.col("kind").isin(*NAME_KINDS), F.initcap(surrogate))
        .otherwise(
            F.array_join(
                F.zip_with(F.split(surrogate, ""), F.split(value, ""), match_case), ""
            )
        )
    )
