"""Combine the text likelihood, the declared language and a host-based prior using Bayes' rule.

    posterior ∝ P(text | language) · P(declared | language) · P(language | host, domain, suffix)

The last two factors are estimated from the input rows by grouped aggregation, using each text's likelihoods as a soft
vote. Smoothing is hierarchical: a host is smoothed toward its domain's other hosts, those toward the suffix's other
domains, and those toward the corpus and country priors. Above the host level every member gets one vote, so a large
host cannot dominate its domain. Estimates are leave-one-out: a text's vote is excluded from its own factors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.llm.common.batches import map_texts
from carestrata.llm.common.documents import text_hash, encode_utf8, exclude_documents
from carestrata.llm.language.evidence import extract_document_evidence
from carestrata.llm.language.text_model import UNDETERMINED, TextModel, language_code
from carestrata.operators.joins import lookup_join
from carestrata.sources.inline import array_literal
from carestrata.sources.scratch import stored

# Country-code TLDs, grouped by primary language.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "zh": "cn tw",
}

_RESULT_COLUMNS = ("language", "confidence", "text_language", "accepted")
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*))$"
# Prior assumptions: how often a country's pages use its primary language, and how often a declaration is correct.
_COUNTRY_PRIOR_WEIGHT = 0.7
_DECLARATION_PRIOR_WEIGHT = 0.8
# Lower bound on priors, so that strong text evidence can outweigh any number of votes from related pages.
_MIN_PRIOR = 1e-4


def identify_languages(
    evidence: DataFrame,
    model: TextModel,
    *,
    smoothing: float = 5.0,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Replace the `text`, `declared` and `host` columns with the most probable language, one row per input row.

    Adds `language`, its posterior probability `confidence`, `text_language` (predicted from the text alone) and
    `accepted` (true for a known language with at least `min_confidence`). `smoothing` is the pseudo-count that each
    level of the suffix, domain and host hierarchy contributes to the level below.

    Text that is null, has no letters or matches no known language gets `und` and is not accepted. A null declaration
    or host is ignored. Texts are never truncated, and ties are broken alphabetically by language code. Duplicate
    rows each vote and each get a result. Other columns pass through unless they share a name with a result column.
    Empty input produces empty output.
    """
    passthrough_columns = [
        f"`{name}`"
        for name in evidence.drop("text", "declared", "host", *_RESULT_COLUMNS).columns
    ]
    classes = array_literal(list(model.classes), "array<string>")
    declared_position = F.array_position(classes, language_code(F.col("declared")))
    texts = evidence.select(
        F.struct(F.lit(0), *passthrough_columns).alias("passed"),
        F.pmod(declared_position - 1, F.lit(len(model.classes)))
        .cast("int")
        .alias("declared"),
        F.nullif(F.lower(F.trim(F.col("host").cast("string"))), F.lit("")).alias(
            "host"
        ),
        encode_utf8("text").alias("text"),
    )
    broadcast_model = evidence.sparkSession.sparkContext.broadcast(model)
    scored = stored(
        map_texts(
            texts,
            lambda batch: broadcast_model.value.likelihoods(batch),
            "has_letters boolean, likelihood array<double>",
        )
    )
    voting_rows = scored.filter("has_letters")
    votes = _sum_votes_by_declaration(voting_rows, len(model.classes))
    corpus_prior = (votes.sum(axis=0) + 1) / (votes.sum() + len(model.classes))

    with_priors = lookup_join(
        scored,
        _compute_host_priors(voting_rows, model.classes, corpus_prior, smoothing),
        ["host"],
    )
    own_vote = F.transform(
        "likelihood", lambda prob: prob * F.col("has_letters").cast("int")
    )
    host_prior = _smoothed_shares(
        "host", own_vote, F.col("has_letters").cast("int"), F.col("expected"), smoothing
    )
    prior = F.coalesce(
        host_prior, array_literal(corpus_prior.tolist(), "array<double>")
    )
    declaration_likelihood = _declaration_likelihood(votes[:-1], own_vote, smoothing)
    joint = F.zip_with(
        F.zip_with(
            "likelihood",
            declaration_likelihood,
            lambda text_prob, declared_prob: text_prob * declared_prob,
        ),
        prior,
        lambda likelihood, class_prior: likelihood
        * F.greatest(class_prior, F.lit(_MIN_PRIOR)),
    )

    def predict_language(scores_column: str) -> Column:
        best = F.element_at(
            classes,
            F.array_position(scores_column, F.array_max(scores_column)).cast("int"),
        )
        return F.when(F.col("has_letters"), best).otherwise(UNDETERMINED)

    posterior = F.array_max("joint") / F.aggregate(
        "joint", F.lit(0.0), lambda acc, prob: acc + prob
    )
    predictions = with_priors.withColumn("joint", joint).select(
        *(f"passed.{name}" for name in passthrough_columns),
        predict_language("joint").alias("language"),
        F.when(F.col("has_letters"), posterior).otherwise(0.0).alias("confidence"),
        predict_language("likelihood").alias("text_language"),
    )
    return predictions.withColumn(
        "accepted",
        (F.col("language") != UNDETERMINED) & (F.col("confidence") >= min_confidence),
    )


def drop_unidentified(documents: DataFrame, model: TextModel, **options) -> DataFrame:
    """Keep documents that `identify_languages` accepts based on `text` and `source`, preserving all columns."""
    evidence = documents.select("doc_id", text_hash(), *extract_document_evidence())
    return exclude_documents(
        documents, identify_languages(evidence, model, **options).filter("NOT accepted")
    )


def _tally(df: DataFrame, level: str, vote: Column, num_classes: int) -> DataFrame:
    """Group by the `level` column, summing the vote vectors and counting the rows."""
    votes = F.array(*(F.sum(vote[index]) for index in range(num_classes)))
    return df.groupBy(level).agg(
        votes.alias(f"{level}_votes"), F.count("*").alias(f"{level}_voters")
    )


def _mean_vote(level: str) -> Column:
    return F.transform(f"{level}_votes", lambda votes: votes / F.col(f"{level}_voters"))


def _smoothed_shares(
    level: str,
    own_vote: Column,
    own_count: Column | int,
    parent_prior: Column,
    smoothing: float,
) -> Column:
    """Return the leave-one-out Dirichlet posterior mean of a level's class distribution."""
    other_votes = F.zip_with(f"{level}_votes", own_vote, lambda votes, own: votes - own)
    total_weight = F.col(f"{level}_voters") - own_count + smoothing
    return F.zip_with(
        other_votes,
        parent_prior,
        lambda votes, prior: (votes + smoothing * prior) / total_weight,
    )


def _sum_votes_by_declaration(voting_rows: DataFrame, num_classes: int) -> np.ndarray:
    """Return a vote matrix with one row per declared class and a final row for texts with no declaration."""
    votes = np.zeros((num_classes + 1, num_classes))
    for declared, totals, _ in _tally(
        voting_rows, "declared", F.col("likelihood"), num_classes
    ).collect():
        votes[num_classes if declared is None else declared] = totals
    return votes


def _declaration_likelihood(
    votes: np.ndarray, own_vote: Column, smoothing: float
) -> Column:
    """Return the leave-one-out estimate of P(declared | class), or 1 for every class if nothing is declared."""
    num_classes = len(votes)
    smoothed_votes = votes + smoothing * (
        _DECLARATION_PRIOR_WEIGHT * np.eye(num_classes)
        + (1 - _DECLARATION_PRIOR_WEIGHT) / num_classes
    )
    declared_votes = array_literal(smoothed_votes.tolist(), "array<array<double>>")[
        F.col("declared")
    ]
    class_totals = array_literal(smoothed_votes.sum(axis=0).tolist(), "array<double>")
    other_votes = (
        F.zip_with(counts, own_vote, lambda count, own: count - own)
        for counts in (declared_votes, class_totals)
    )
    likelihoods = F.zip_with(
        *other_votes, lambda count, total: F.greatest(count / total, F.lit(_MIN_PRIOR))
    )
    return F.coalesce(likelihoods, F.array_repeat(F.lit(1.0), num_classes))


def _compute_host_priors(
    voting_rows: DataFrame,
    classes: tuple[str, ...],
    corpus_prior: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Return each host's vote totals and the class distribution `expected` from its domain and suffix."""
    num_classes = len(classes)
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")), F.col("host")
    )
    hosts = _tally(
        voting_rows.filter("host IS NOT NULL"), "host", F.col("likelihood"), num_classes
    )
    hosts = stored(
        hosts.withColumns({"domain": domain, "host_mean": _mean_vote("host")})
    )
    domains = _tally(hosts, "domain", F.col("host_mean"), num_classes).withColumns(
        {
            "suffix": F.regexp_extract("domain", r"\.([a-z][^.]*)$", 1),
            "domain_mean": _mean_vote("domain"),
        }
    )
    country_prior = array_literal(corpus_prior.tolist(), "array<double>")
    for language, one_hot in zip(classes, np.eye(num_classes), strict=True):
        if language in COUNTRY_SUFFIXES:
            probs = (
                _COUNTRY_PRIOR_WEIGHT * one_hot
                + (1 - _COUNTRY_PRIOR_WEIGHT) * corpus_prior
            )
            matches_suffix = F.col("suffix").isin(COUNTRY_SUFFIXES[language].split())
            country_prior = F.when(
                matches_suffix, array_literal(probs.tolist(), "array<double>")
            ).otherwise(country_prior)
    priors = _tally(domains, "suffix", F.col("domain_mean"), num_classes).withColumn(
        "expected", country_prior
    )
    for children, child_level, parent_level in (
        (domains, "domain", "suffix"),
        (hosts, "host", "domain"),
    ):
        expected = _smoothed_shares(
            parent_level, F.col(f"{child_level}_mean"), 1, F.col("expected"), smoothing
        ).alias("expected")
        joined = lookup_join(children, priors, [parent_level])
        priors = joined.select(
            child_level, f"{child_level}_votes", f"{child_level}_voters", expected
        )
    return priors
