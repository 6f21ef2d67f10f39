"""Resolve not-modified WARC revisits to the payload and headers a browser cache would have served.

Each revisit is as-of joined to the latest earlier full response for its canonical URL. Validator checks and header
merging follow HTTP caching rules (RFC 9111, sections 4.3.4 and 3.2). The as-of join operates only on URLs and
timestamps, so payloads are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.llm.warc.records import get_header
from carestrata.llm.warc.urls import canonicalize_url
from carestrata.operators.joins import lookup_join
from carestrata.operators.ranking import SLICE, build_quantile_bucketizer
from carestrata.sources.scratch import stored

# A revisit never updates connection-specific headers or headers that the stored payload depends on.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
)

_FIELDS = (
    "record_id",
    "target_uri",
    "warc_date",
    "refers_to",
    "payload_digest",
    "http_status",
    "http_headers",
    "payload",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit from `parse_records`, with `record_id`, `target_uri`, `canonical_url`, `warc_date`.

    `original_id` and `original_date` identify the latest strictly earlier, untruncated 200 response for the URL.
    `outcome` is `resolved`, `mismatch` (a validator contradicts that response), `unverified` (only the response has
    validators) or `no_original`. Only resolved rows populate `http_status`, the merged `http_headers` and `payload`.

    Revisits and responses with a null URL or date never match. Timestamp ties between responses go to the greatest
    `record_id`. Empty and large payloads pass through unchanged. Duplicate revisits each produce a row; duplicate
    responses do not fan out the join. Extra columns are ignored, and empty input returns an empty result.
    """
    is_revisit = F.col("warc_type") == "revisit"
    is_full_response = F.expr(
        "warc_type = 'response' AND http_status = 200 AND truncated IS NULL"
    )
    captures = stored(
        records.filter(is_revisit | is_full_response).select(
            *_FIELDS,
            is_revisit.alias("is_revisit"),
            canonicalize_url(F.col("target_uri")).alias("canonical_url"),
            F.unix_micros("warc_date").alias("moment"),
            F.xxhash64("http_headers", "payload").alias("content_hash"),
            F.monotonically_increasing_id().alias("capture"),
        )
    )
    revisits = captures.filter("is_revisit").drop("capture", "payload")
    responses = captures.filter("NOT is_revisit").select(
        "capture", F.struct(*_FIELDS).alias("original")
    )
    matched_df = lookup_join(
        revisits, _find_latest_prior_responses(captures), ["canonical_url", "moment"]
    )
    classified_df = lookup_join(
        _salt_unmatched_keys(matched_df), responses, ["capture"]
    ).withColumn("outcome", _classify_outcome())
    is_resolved = F.col("outcome") == "resolved"
    return classified_df.select(
        "record_id",
        "target_uri",
        "canonical_url",
        "warc_date",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.warc_date").alias("original_date"),
        F.when(is_resolved, F.col("original.http_status")).alias("http_status"),
        F.when(
            is_resolved,
            merge_headers(F.col("original.http_headers"), F.col("http_headers")),
        ).alias("http_headers"),
        F.when(is_resolved, F.col("original.payload")).alias("payload"),
    )


def merge_headers(cached_headers: Column, new_headers: Column) -> Column:
    """Merge header lines, replacing each updatable field in `cached_headers` with all its lines in `new_headers`."""
    cached_headers, new_headers = (
        F.array_compact(F.coalesce(lines, F.array()))
        for lines in (cached_headers, new_headers)
    )

    def parse_name(line: Column) -> Column:
        return F.lower(F.trim(F.substring_index(line, ":", 1)))

    def add_connection_options(names: Column, line: Column) -> Column:
        return F.when(
            parse_name(line) == "connection",
            F.concat(names, F.split(F.lower(line), r"[\s:,]+")),
        ).otherwise(names)

    def apply_updates(excluded_names: Column) -> Column:
        updates = F.filter(
            new_headers,
            lambda line: ~F.array_contains(excluded_names, parse_name(line)),
        )
        unchanged_headers = F.aggregate(
            updates,
            cached_headers,
            lambda lines, update: F.filter(
                lines, lambda line: parse_name(line) != parse_name(update)
            ),
        )
        return F.concat(unchanged_headers, updates)

    return F.aggregate(
        new_headers,
        F.split(F.lit(" ".join(HOP_BY_HOP_HEADERS + PAYLOAD_HEADERS)), " "),
        add_connection_options,
        apply_updates,
    )


def _find_latest_prior_responses(captures: DataFrame) -> DataFrame:
    """Return the `capture` ID of the latest prior response for each revisit URL and timestamp.

    Timestamps are split into quantile buckets to handle skew, so a URL with many captures is spread across
    tasks. Only the last response in each bucket is carried forward to the URL's later buckets.
    """
    valid_df = captures.filter("canonical_url IS NOT NULL AND moment IS NOT NULL")
    response = F.when(
        ~F.col("is_revisit"), F.struct("moment", "record_id", "content_hash", "capture")
    )
    timeline_df = valid_df.groupBy("canonical_url", "moment").agg(
        F.max(response).alias("response"), F.bool_or("is_revisit").alias("asked")
    )
    bucketed_df = build_quantile_bucketizer(valid_df, "moment").transform(timeline_df)

    def max_preceding(value_col: str, order_col: str, *partition_cols: str) -> Column:
        return F.max(value_col).over(
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    within_bucket_df = bucketed_df.withColumn(
        "near", max_preceding("response", "moment", "canonical_url", SLICE)
    )
    bucket_latest_df = bucketed_df.groupBy("canonical_url", SLICE).agg(
        F.max("response").alias("last")
    )
    prior_bucket_df = bucket_latest_df.select(
        "canonical_url",
        SLICE,
        max_preceding("last", SLICE, "canonical_url").alias("far"),
    )
    joined_df = within_bucket_df.filter("asked").join(
        prior_bucket_df, ["canonical_url", SLICE]
    )
    return joined_df.select(
        "canonical_url", "moment", F.coalesce("near", "far")["capture"].alias("capture")
    )


def _salt_unmatched_keys(df: DataFrame) -> DataFrame:
    """Salt the null join keys of unmatched revisits to avoid skew, using negative values that never match."""
    return df.withColumn(
        "capture",
        F.coalesce(
            "capture", -1 - F.shiftrightunsigned(F.xxhash64("record_id", "moment"), 1)
        ),
    )


def _classify_outcome() -> Column:
    (etag, last_modified), (original_etag, original_last_modified) = (
        [
            get_header(F.array_join(headers_col, "\n"), name)
            for name in ("ETag", "Last-Modified")
        ]
        for headers_col in ("http_headers", "original.http_headers")
    )
    digest_matches = F.lower("payload_digest") == F.lower("original.payload_digest")
    refers_to_original = F.col("refers_to") == F.col("original.record_id")
    # A weak ETag on the revisit also matches its strong form on the original, but not vice versa.
    etag_matches = etag.eqNullSafe(original_etag) | etag.eqNullSafe(
        F.concat(F.lit("W/"), original_etag)
    )
    validator_matches = F.when(etag.isNotNull(), etag_matches).when(
        last_modified.isNotNull(), last_modified.eqNullSafe(original_last_modified)
    )
    checks_pass = F.least(validator_matches, digest_matches, refers_to_original)
    fallback_outcome = F.when(
        F.coalesce(original_etag, original_last_modified).isNull(), "resolved"
    ).otherwise("unverified")
    outcome = F.coalesce(
        F.elt(checks_pass.cast("int") + 1, F.lit("mismatch"), F.lit("resolved")),
        fallback_outcome,
    )
    return F.when(F.col("capture") < 0, "no_original").otherwise(outcome)
