from __future__ import annotations

import random
from itertools import combinations

import pytest

from carestrata.llm import jobs
from carestrata.llm.jaccard import candidates, join
from carestrata.llm.jaccard.join import drop_near_duplicates, find_near_duplicates
from carestrata.llm.statements import NEAR_DUPLICATE_GROUPS
from tests.llm.brute_force import find_near_duplicate_groups, get_shingles
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, run_reference_sql
from tests.support import assert_same_rows, collect_records, collect_sorted_tuples


def groups(result):
    return collect_sorted_tuples(
        result.members.select("doc_id", "n_shingles", "component_id")
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(3)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


@pytest.fixture(scope="module")
def families() -> dict[int, str]:
    """Generate texts by successive small edits, so that transitive matches and near-threshold pairs are common."""
    rng = random.Random(3)
    texts = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate([1, 4, 5, 30, 60, 60, 120, 400])
    ]
    while len(texts) < 500:
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(4), rng))
    return dict(zip(rng.sample(range(-100, 900), len(texts)), texts, strict=True))


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        collect_records(jobs.near_duplicate_groups(spark, sample_dir)),
        run_reference_sql(sample_dir, NEAR_DUPLICATE_GROUPS),
    )


def test_small_size_limits_and_fan_out_do_not_change_results(
    spark, families, monkeypatch
):
    for name, value in {"BLOCK_BYTES": 9000, "TALLY_BYTES": 20_000}.items():
        monkeypatch.setattr(f"carestrata.llm.jaccard.shingle_sets.{name}", value)
    monkeypatch.setattr("carestrata.llm.jaccard.frequencies.FAN_OUT", 3)
    monkeypatch.setattr("carestrata.llm.jaccard.groups.LINKS_PER_TASK", 300)
    monkeypatch.setattr(candidates, "CELL_DOUBLINGS", 2)
    monkeypatch.setattr(candidates, "TILE_SETS", 8)
    result = find_near_duplicates(documents(spark, families.items()))
    assert groups(result) == find_near_duplicate_groups(families)
    for left_id, right_id, n_shared, n_union in result.links.collect():
        left = get_shingles(families[left_id])
        right = get_shingles(families[right_id])
        assert (n_shared, n_union) == (len(left & right), len(left | right))


def test_exhaustive_search_finds_all_groups_without_hub_pairs(
    spark, families, monkeypatch
):
    monkeypatch.setattr(
        join, "hub_pairs", lambda *args: candidates.hub_pairs(*args).limit(0)
    )
    result = find_near_duplicates(
        documents(spark, families.items()), width=3, percent=90, fragments=7
    )
    assert groups(result) == find_near_duplicate_groups(families, width=3, percent=90)


def test_every_link_option_returns_and_counts_all_similar_pairs(
    spark, families, monkeypatch
):
    monkeypatch.setattr(candidates, "TILE_SETS", 8)
    texts = families | {1000: None, 1001: "", 1002: ""}
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    min_id_by_text = {
        text or "": doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }

    def are_similar(left_id: int, right_id: int) -> bool:
        n_shared = len(shingle_sets[left_id] & shingle_sets[right_id])
        return (
            left_id != right_id
            and n_shared > 0
            and 100 * n_shared
            >= 80
            * (len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - n_shared)
        )

    result = find_near_duplicates(documents(spark, texts.items()), every_link=True)
    assert groups(result) == find_near_duplicate_groups(texts)
    assert collect_sorted_tuples(
        result.links.selectExpr("least(one_id, other_id)", "greatest(one_id, other_id)")
    ) == [
        pair
        for pair in combinations(sorted(min_id_by_text.values()), 2)
        if are_similar(*pair)
    ]
    assert collect_sorted_tuples(
        result.members.select("doc_id", "text_id", "n_links")
    ) == [
        (
            doc_id,
            min_id_by_text[texts[doc_id] or ""],
            sum(are_similar(doc_id, other_id) for other_id in texts),
        )
        for doc_id in sorted(texts)
    ]


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(200)]
    long_text = generate_text(1, 100_000)
    texts = {
        1: " ".join(words[:104]),
        2: "\n".join(words[:84]).upper(),
        3: " ".join(words[21:104]),
        4: long_text,
        5: f"{generate_text(2, 5000)} {long_text}",
        6: f"{long_text} {generate_text(3, 40_000)}",
        7: "É " + "y" * 99 + "a",
        8: "é " + "y" * 99 + "a",
        9: "é " + "y" * 99 + "b",
    }
    actual = groups(find_near_duplicates(documents(spark, texts.items())))
    assert actual == find_near_duplicate_groups(texts)
    assert [component_id for _, _, component_id in actual] == [
        1,
        1,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
    ]


def test_large_near_duplicate_group_is_connected_by_few_links(spark):
    """The original text is absent, so a variant with three edits matches only variants that share an edit position."""
    words = [f"w{i}" for i in range(150)]

    def make_variant(doc_id: int) -> str:
        edit_positions = {
            10 + doc_id % 5 * 5 + 40 * edit_index
            for edit_index in range(1 if doc_id % 2 else 3)
        }
        return " ".join(
            f"x{doc_id}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        )

    result = find_near_duplicates(
        documents(spark, [(doc_id, make_variant(doc_id)) for doc_id in range(4000)])
    )
    assert collect_sorted_tuples(result.members.groupBy("component_id").count()) == [
        (0, 4000)
    ]
    assert result.links.count() < 10 * 4000


def test_handles_edge_case_rows(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (6, "No  id at ALL")])
    assert groups(find_near_duplicates(docs_df)) == [
        (None, 1, 6),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 3, 4),
        (4, 3, 4),
        (5, 1, 5),
        (5, 1, 5),
        (6, 1, 6),
    ]
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(docs_df.dropna(subset="doc_id").distinct())


@pytest.mark.parametrize("every_link", [False, True])
def test_empty_input_returns_empty_output(spark, every_link):
    result = find_near_duplicates(documents(spark, []), every_link=every_link)
    assert result.members.isEmpty() and result.links.isEmpty()
