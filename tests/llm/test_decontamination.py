from __future__ import annotations

import random

import pytest

from carestrata.llm import jobs
from carestrata.llm.decontamination import drop_contaminated, find_contamination
from carestrata.llm.statements import BENCHMARK_OVERLAP
from tests.llm.brute_force import find_benchmark_matches
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, run_reference_sql
from tests.support import assert_same_rows, collect_records, collect_sorted_tuples


def make_benchmark_df(spark, items):
    return documents(spark, items, "item_id long, text string")


def collect_matches(matches_df) -> list[tuple]:
    rows = sorted(
        collect_records(matches_df),
        key=lambda row: (row["doc_id"] or 0, row["n_words"]),
    )
    positions_by_row = [
        [pos for span in row["spans"] for pos in range(span["start"], span["end"])]
        for row in rows
    ]
    assert all(positions == sorted(set(positions)) for positions in positions_by_row)
    return [
        (row["n_words"], set(positions), set(row["item_ids"]))
        for row, positions in zip(rows, positions_by_row, strict=True)
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        collect_records(jobs.benchmark_overlap(spark, sample_dir)),
        run_reference_sql(sample_dir, BENCHMARK_OVERLAP),
    )


@pytest.mark.parametrize(
    ("window", "shingle", "sieve_words"), [(10, 3, 1 << 20), (6, 2, 1), (4, 4, 64)]
)
def test_finds_all_matches_regardless_of_prefilter_saturation(
    spark, monkeypatch, window, shingle, sieve_words
):
    monkeypatch.setattr("carestrata.llm.decontamination.SIEVE_WORDS", sieve_words)
    rng = random.Random(window)

    def generate_random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "é", "É"][: rng.choice([3, 3, 5])])
            + rng.choice(" _.\n")
            for _ in range(n_words)
        )

    items = list(
        enumerate(
            generate_random_text(n_words)
            for n_words in [0, 2, 3, 5, 7, 9, 10, 11, 14, 30, 30]
        )
    )
    texts = [
        generate_random_text(rng.randrange(25))
        + rng.choice(items)[1][rng.randrange(8) :]
        + generate_random_text(doc_id % 3)
        for doc_id in range(200)
    ]
    matches_df = find_contamination(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, items),
        window=window,
        shingle=shingle,
    )
    assert collect_matches(matches_df) == find_benchmark_matches(texts, items, window)


def test_lower_containment_threshold_tolerates_one_changed_word(spark):
    texts = [
        "so a b c d e f g h i j",
        "a b c d X f g h i j",
        "a b X d e f g X i j",
        "f g h i j a b c d e",
    ]
    matches_df = find_contamination(
        documents(spark, enumerate(texts)),
        make_benchmark_df(spark, [(7, "a b c d e f g h i j")]),
        percent=60,
    )
    assert [len(positions) for _, positions, _ in collect_matches(matches_df)] == [
        10,
        10,
        0,
        0,
    ]


def test_handles_edge_case_rows_and_match_at_end_of_long_text(spark):
    passage = generate_text(1, 12, "fr")
    items = [
        (1, None),
        (2, "..."),
        (3, "Twice"),
        (3, "Twice"),
        (None, "another text"),
        (4, passage),
        (5, "id"),
    ]
    rows = [
        EDGE_CASE_ROWS[-1],
        *EDGE_CASE_ROWS[:-1],
        (6, f"{generate_text(2, 200_000)} {passage}"),
    ]
    docs_df = documents(spark, rows)
    assert collect_matches(
        find_contamination(docs_df, make_benchmark_df(spark, items))
    ) == find_benchmark_matches([text for _, text in rows], items)
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, make_benchmark_df(spark, items[:-1]))
    ) == collect_sorted_tuples(
        docs_df.filter("doc_id IS NULL OR doc_id < 4 OR text = 'one id'")
    )


def test_empty_tables(spark):
    assert collect_matches(
        find_contamination(documents(spark, [(1, "a b")]), make_benchmark_df(spark, []))
    ) == [(2, set(), set())]
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()
