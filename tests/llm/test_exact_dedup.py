from __future__ import annotations

import hashlib

import pytest

from carestrata.llm import jobs
from carestrata.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from carestrata.llm.statements import EXACT_DUPLICATE_GROUPS
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, run_reference_sql
from tests.support import assert_same_rows, collect_records, collect_sorted_tuples


def groups(docs_df, **options):
    return collect_sorted_tuples(
        find_exact_duplicates(docs_df, **options).select(
            "doc_id", "keep_id", "group_size", "kept"
        )
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        collect_records(jobs.exact_duplicate_groups(spark, sample_dir)),
        run_reference_sql(sample_dir, EXACT_DUPLICATE_GROUPS),
    )


@pytest.mark.parametrize("salts", [1, 2, 64])
def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, salts):
    rows = [
        (1, "aé"),
        (9, "a \té"),
        (2, "a é"),
        (8, "a\v\fé"),
        (3, "Aé"),
        (None, "a\r\né"),
    ]
    assert groups(documents(spark, rows), salts=salts) == [
        (None, 8, 4, False),
        (1, 8, 4, False),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (8, 8, 4, True),
        (9, 8, 4, False),
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs_df = documents(spark, enumerate(["a", "b", "a ", "c", " b", "a"] * 3))
    assert groups(docs_df, digest=lambda content: b"same", salts=2) == groups(docs_df)


def test_handles_edge_case_rows(spark):
    assert groups(documents(spark, EDGE_CASE_ROWS)) == [
        (None, None, 1, True),
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
        (5, 5, 1, True),
    ]
    assert groups(documents(spark, [])) == []


def test_long_texts_are_compared_without_truncation(spark):
    long_text = generate_text(1, 300_000)
    groups_df = find_exact_duplicates(
        documents(
            spark, [(1, long_text + "a"), (2, long_text + "b"), (3, long_text + " a")]
        )
    )
    expected_digest = hashlib.sha256(
        long_text.replace(" ", "").encode() + b"a"
    ).digest()
    assert collect_sorted_tuples(
        groups_df.select("doc_id", "keep_id", groups_df.digest == expected_digest)
    ) == [(1, 3, True), (2, 2, False), (3, 3, True)]


def test_handles_heavily_skewed_duplicate_group(spark):
    docs_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', string(id)) AS text"
    )
    counts_df = (
        find_exact_duplicates(docs_df)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [
        (1, 20_000, False, 19_999),
        (1, 20_000, True, 1),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_deduplication_keeps_one_complete_row_per_group(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "carestrata.llm.common.documents.BROADCAST_KEY_BYTES", broadcast_bytes
    )
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert collect_sorted_tuples(
        drop_exact_duplicates(docs_df)
    ) == collect_sorted_tuples(docs_df.filter("length(text) > 0").distinct())
