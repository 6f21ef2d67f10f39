"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestrata.operators.clustering import with_clusters
from carestrata.operators.components import connected_components
from carestrata.operators.joins import attach_labels, lookup_join
from carestrata.operators.latest import latest_per_key, merge_latest
from carestrata.operators.ranking import compute_exact_quantiles, with_running_totals
from carestrata.operators.regression import fit_least_squares, fit_logistic
from carestrata.operators.robust_lines import fit_huber_lines
from carestrata.operators.similarity import edit_distance_join
from carestrata.operators.surrogate_keys import with_dense_keys, with_unique_keys
from carestrata.operators.timeline import Timeline
from carestrata.sources.inline import create_inline_table
from carestrata.sources.scratch import materialize
from tests.support import collect_sorted_tuples


def make_partitioned_df(spark, rows, schema):
    return materialize(create_inline_table(spark, rows, schema).repartition(3))


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_last(spark):
    rows = [
        ("k", 1, "z"),
        ("k", 2, None),
        ("k", None, "z"),
        (None, 1, "a"),
        (None, 1, "b"),
    ]
    df = make_partitioned_df(spark, rows, "k string, t int, _place string")
    assert collect_sorted_tuples(latest_per_key(df, ["k"], ["t", "_place"])) == [
        (None, 1, "b"),
        ("k", 2, None),
    ]


def test_merge_replaces_rows_only_when_incoming_is_newer(spark):
    def make_merge_input(origin: str, **times):
        return make_partitioned_df(
            spark,
            [(key, t, origin, 1) for key, t in times.items()],
            "k string, t int, origin string, n int",
        )

    existing_df = make_merge_input("old", kept=1, beaten=None, tied=1, newer=3)
    incoming_df = make_merge_input("new", added=1, beaten=0, tied=1, newer=2)
    merged_df = merge_latest(
        existing_df,
        incoming_df,
        "k",
        ["t"],
        {"n": lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)},
    )
    assert collect_sorted_tuples(merged_df.drop("t")) == [
        ("added", "new", 1),
        ("beaten", "new", 2),
        ("kept", "old", 1),
        ("newer", "old", 2),
        ("tied", "old", 2),
    ]


def test_lookups_keep_unmatched_rows_and_null_safe_matching_is_opt_in(spark):
    df = make_partitioned_df(spark, [("a",), ("b",), (None,)], "code string")
    lookup_df = make_partitioned_df(
        spark, [("a", "A"), (None, "none")], "code string, label string"
    )
    assert collect_sorted_tuples(lookup_join(df, lookup_df, ["code"])) == [
        (None, None),
        ("a", "A"),
        ("b", None),
    ]
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, ["code"], match_nulls=True)
    ) == [(None, "none"), ("a", "A"), ("b", None)]
    assert collect_sorted_tuples(attach_labels(df, "code", {"a": "A"}, "label")) == [
        (None, None),
        ("a", "A"),
        ("b", None),
    ]


@pytest.fixture(scope="module")
def tied_values() -> list[tuple]:
    rng = random.Random(5)
    values = [None, 0.0, -0.0, 1.0, 1.0, 1.0, -1e300, 1e300]
    groups = rng.choices(["a", "a", "b", None], k=600)
    return [
        ("lone", 4.0),
        *((group, rng.choice([*values, *[rng.gauss(0, 9)] * 9])) for group in groups),
    ]


def test_running_totals_match_brute_force_counts(spark, tied_values):
    def compute_expected_counts(group, value):
        group_values = [
            other for name, other in tied_values if name == group and other is not None
        ]
        if value is None:
            return None, None, None
        return (
            group_values.count(value),
            sum(other <= value for other in group_values),
            len(group_values),
        )

    actual = collect_sorted_tuples(
        with_running_totals(
            make_partitioned_df(spark, tied_values, "g string, v double"),
            ["g"],
            "v",
            {"n": F.lit(1)},
        )
    )
    assert len(actual) == len(tied_values)
    assert all(row[2:] == compute_expected_counts(*row[:2]) for row in actual)


def test_exact_quantiles_match_numpy(spark, tied_values):
    probabilities = {
        "lowest": 0.0,
        "low": 0.25,
        "middle": 0.5,
        "high": 0.8,
        "highest": 1.0,
    }
    actual = collect_sorted_tuples(
        compute_exact_quantiles(
            make_partitioned_df(spark, tied_values, "g string, v double"),
            ["g"],
            "v",
            probabilities,
        )
    )
    assert [row[0] for row in actual] == [None, "a", "b", "lone"]
    for group, count, *quantiles in actual:
        values = [
            value for name, value in tied_values if name == group and value is not None
        ]
        assert (count, quantiles) == (
            len(values),
            pytest.approx(np.quantile(values, list(probabilities.values()))),
        )


@pytest.mark.parametrize("rows_per_window", [0, 10_000])
def test_timeline_matches_reference_with_and_without_time_bucketing(
    spark, monkeypatch, rows_per_window
):
    monkeypatch.setattr(
        "carestrata.operators.timeline.ROWS_PER_WINDOW", rows_per_window
    )
    rng = random.Random(9)
    events = [
        (rng.choice([None, "rare", *["hot"] * 18]), t, rng.choice([None, 1, 2]))
        for t in range(500)
    ]
    expected_rows = []
    for key in (None, "hot", "rare"):
        times, values = zip(
            *((t, value) for name, t, value in events if name == key), strict=True
        )
        lag_lead_rows = zip(times, [None, *values], [*values[1:], None], strict=False)
        expected_rows += [
            (key, *row, row_number, len(times))
            for row_number, row in enumerate(lag_lead_rows, start=1)
        ]

    df = make_partitioned_df(spark, events, "k string, t int, v int").withColumn(
        "moment", F.timestamp_seconds("t")
    )
    timeline = Timeline(df, "k", "moment")
    df = timeline.with_lead(
        timeline.with_lag(df, "before", F.col("v")), "after", F.col("v")
    )
    assert (
        collect_sorted_tuples(
            timeline.with_sums(df, {"n": F.lit(1)}).drop("v", "moment")
        )
        == expected_rows
    )


def test_surrogate_keys(spark):
    hashes = sorted(hashlib.md5(bytes(i)).hexdigest() for i in range(700))
    df = make_partitioned_df(spark, zip(hashes), "hash string")
    assert collect_sorted_tuples(with_dense_keys(df, "sk", "hash", after=10)) == list(
        zip(hashes, range(11, 711), strict=True)
    )
    sparse_keys = {row[1] for row in collect_sorted_tuples(with_unique_keys(df, "sk"))}
    assert len(sparse_keys) == 700 and min(sparse_keys) > 0


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(7)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((399, leaf) for leaf in range(200, 399)),
        (500, 500),
        (501, None),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(70)]
    components: dict[int, set] = {}
    for a, b in (edge for edge in edges if None not in edge):
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected_rows = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            connected_components(
                make_partitioned_df(spark, edges, "a int, b int"), "a", "b"
            )
        )
        == expected_rows
    )


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_distance", "segments", "crowded_above"),
    [
        (2, 12, 100),
        (2, 3, 100),
        (1, 12, 100),
        (3, 5, 100),
        (0, 4, 0),
        (2, 5, 0),
        (1, 3, 1),
    ],
)
def test_edit_distance_join_matches_brute_force(
    spark, max_distance, segments, crowded_above
):
    rng = random.Random(11)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "a", "é", "😀"])
                + text[position + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices("abé😀 ", k=length))
        for length in [1, 2, 3, 5, 11, 12, 13, 25, 26, 60]
    ]
    probes, targets = (
        {(rng.choice("xxy"), add_typos(text)) for text in originals * 10}
        for _ in range(2)
    )
    pairs = (
        (probe_block, p, t, levenshtein(p, t))
        for (probe_block, p), (target_block, t) in product(probes, targets)
        if probe_block == target_block
    )
    input_dfs = (
        make_partitioned_df(
            spark, [*side, (None, "a"), ("x", None)], "block string, name string"
        )
        for side in (probes, targets)
    )
    actual_df = edit_distance_join(
        *input_dfs, ["block"], "name", max_distance, segments, crowded_above
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        pair for pair in pairs if pair[3] <= max_distance
    )


def test_edit_distance_join_handles_long_common_prefix(spark):
    prefix = "A HEALTH NETWORK WITH A RATHER LONG NAME, AND ITS OUTLYING CAMPUS NUMBER "
    suffixes = [
        str(number) for number in random.Random(17).sample(range(10**5, 10**7), 900)
    ]
    probes, targets = suffixes[:300], suffixes[250:]
    input_dfs = (
        make_partitioned_df(
            spark, [(prefix + suffix,) for suffix in side], "name string"
        )
        for side in (probes, targets)
    )
    pairs = (
        (prefix + p, prefix + t, levenshtein(p, t)) for p, t in product(probes, targets)
    )
    assert collect_sorted_tuples(edit_distance_join(*input_dfs, [], "name")) == sorted(
        pair for pair in pairs if pair[2] <= 2
    )


def test_least_squares_with_constant_and_collinear_features(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=50)
    year = rng.integers(2015, 2025, 50).astype(float)
    features = np.column_stack([a, 1 - 2 * a, np.full(50, 0.1), year])
    label = 9000 + 40 * a + 100 * (year - 2020) + rng.normal(size=50)
    df = make_partitioned_df(
        spark,
        np.column_stack([label, features]).tolist(),
        "y double, a double, b double, c double, d double",
    )
    design = np.column_stack([np.ones(50), a, year - 2020])
    fitted = design @ np.linalg.lstsq(design, label)[0]
    actual = collect_sorted_tuples(
        df.select("y", fit_least_squares(df, list("abcd"), "y").predict())
    )
    assert [row[1] for row in actual] == pytest.approx(
        fitted[np.argsort(label)], rel=1e-10
    )


def test_logistic_regression_recovers_class_rates_and_handles_single_class(spark):
    df = make_partitioned_df(
        spark,
        [(x, i < (20 if x else 70)) for x in (0.0, 1.0) for i in range(100)],
        "x double, y boolean",
    )
    probabilities = collect_sorted_tuples(
        df.select("x", fit_logistic(df, ["x"], "y").probability()).distinct()
    )
    assert [probability for _, probability in probabilities] == pytest.approx(
        [0.7, 0.2], abs=0.01
    )
    assert collect_sorted_tuples(
        df.select(fit_logistic(df.filter("y"), ["x"], "y").probability()).distinct()
    ) == [(1.0,)]


def test_huber_regression_minimizes_loss(spark):
    rng, delta = np.random.default_rng(2), 0.01
    x = rng.uniform(0, 1, 60)
    samples = {
        "mild": (x, 0.1 + 0.2 * x + rng.normal(0, 0.01, 60)),
        "outliers": (x, 0.1 + 0.2 * x + np.where(x > 0.9, 500, 0)),
        "all far": (x, rng.normal(0, 30, 60)),
        "leverage": (np.append(x, 1e4), np.append(0.2 * x, -50)),
        "three": (x[:3], np.array([0.0, 5.0, 1.0])),
        "exact": (x, 3 * x),
        "two places": (np.array([0.0, 0.0, 1.0, 1.0]), np.array([0.0, 1.0, 0.0, 3.0])),
    }
    points = [
        (name, float(a), float(b))
        for name, sample in samples.items()
        for a, b in zip(*sample, strict=True)
    ]
    df = make_partitioned_df(
        spark,
        [*points, ("flat", 1.0, 1.0), ("flat", 1.0, 2.0)],
        "g string, x double, y double",
    )
    actual = collect_sorted_tuples(fit_huber_lines(df, ["g"], "x", "y", delta))
    assert [row[0] for row in actual] == sorted(samples)
    for name, intercept, slope, total_loss in actual:
        xs, ys = samples[name]
        residuals = ys - intercept - slope * xs
        loss = np.where(
            abs(residuals) <= delta,
            residuals**2 / 2,
            delta * (abs(residuals) - delta / 2),
        ).sum()
        assert total_loss == pytest.approx(loss, rel=1e-9, abs=1e-15)
        # The loss is convex, so a zero gradient implies a global minimum.
        clipped_residuals = np.clip(residuals, -delta, delta)
        assert (
            clipped_residuals.sum(),
            clipped_residuals @ xs / xs.max(),
        ) == pytest.approx((0, 0), abs=1e-6), name


def test_clustering_recovers_separated_blobs_regardless_of_partitioning(spark):
    rng = random.Random(13)
    points = [
        (blob, blob * 10 + rng.random(), rng.random())
        for blob in range(3)
        for _ in range(20 + 10 * blob)
    ]
    df = make_partitioned_df(spark, points, "blob int, x double, y double")
    clustered_dfs = (
        with_clusters(df.repartition(num_partitions), ["x", "y"], 3)
        for num_partitions in (1, 5)
    )
    actual = [
        collect_sorted_tuples(clustered_df.select("blob", "cluster_id").distinct())
        for clustered_df in clustered_dfs
    ]
    assert actual == [[(0, 0), (1, 1), (2, 2)]] * 2


@pytest.mark.parametrize("distinct_points", [1, 3, 7])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, distinct_points):
    df = make_partitioned_df(
        spark,
        [(0.1, 0.1 * (i % distinct_points)) for i in range(21)],
        "x double, y double",
    )
    actual_df = with_clusters(df, ["x", "y"], 5).select("cluster_id").distinct()
    assert collect_sorted_tuples(actual_df) == [
        (i,) for i in range(min(5, distinct_points))
    ]
