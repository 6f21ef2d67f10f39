from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carestrata.llm import jobs
from carestrata.llm.common.sampling import bounded_sample
from carestrata.llm.quality import (
    CHUNK_STRIDE,
    QualityNetwork,
    score_quality,
    train_quality_network,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, table
from tests.support import collect_records, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def network(spark) -> QualityNetwork:
    """Train a network to classify a text as low quality if it contains a synthetic marker at any position."""
    rows = [
        (
            doc_id,
            generate_text(doc_id, doc_id % 70)
            + " #@#" * (doc_id % 2)
            + " "
            + generate_text(-doc_id, doc_id % 50),
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows] + [
        (None, 1),
        (0, None),
        (2, 1),
        (999, 0),
    ]
    return train_quality_network(
        documents(spark, rows), documents(spark, labels, LABELS_SCHEMA), steps=200
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = QualityNetwork(
        *(w + rng.normal(0, 0.1, w.shape) for w in QualityNetwork.untrained(rng))
    )
    texts = pa.array([generate_text(1, 60).encode(), b"", b"ab " * 200])
    labels = np.array([1.0, 0.0, 0.0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.scores(texts))).mean()

    for weight, gradient in zip(network, network.gradients(texts, labels), strict=True):
        baseline_loss = compute_loss()
        perturbation = rng.normal(0, 1e-8, weight.shape)
        weight += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )
        weight -= perturbation


def test_detects_marker_across_chunk_boundary(network):
    clean_text = generate_text(1000, 60).encode()
    marked_texts = [
        clean_text[:offset] + b" #@# " + clean_text[offset:]
        for offset in range(CHUNK_STRIDE - 12, CHUNK_STRIDE + 4)
    ]
    scores = network.scores(pa.array([clean_text, *marked_texts]))
    assert scores[0] > 0.5 > scores[1:].max()


def test_marker_at_end_of_long_text_lowers_score(spark, network):
    long_text = generate_text(7, 200_000)
    (_, clean_score), (_, marked_score) = collect_sorted_tuples(
        score_quality(
            documents(spark, [(1, long_text), (2, f"{long_text} #@#")]), network
        )
    )
    assert marked_score < clean_score


def test_handles_edge_case_rows(spark, network):
    scores = collect_sorted_tuples(
        score_quality(documents(spark, EDGE_CASE_ROWS), network)
    )
    assert [doc_id for doc_id, _ in scores] == [None, 1, 2, 3, 4, 4, 5, 5] and all(
        0 <= score <= 1 for _, score in scores
    )
    assert scores[1][1] == pytest.approx(scores[2][1]) and scores[4][
        1
    ] == pytest.approx(scores[5][1])
    assert score_quality(documents(spark, []), network).isEmpty()


def test_untrained_network_returns_neutral_scores(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    untrained_network = train_quality_network(
        docs_df, documents(spark, [], LABELS_SCHEMA)
    )
    assert {
        score
        for _, score in collect_sorted_tuples(score_quality(docs_df, untrained_network))
    } == {0.5}


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    texts_df = spark.range(500).select(F.lpad("id", 10, "0").alias("text"))
    row_limited, byte_limited = (
        bounded_sample(texts_df.repartition(n), F.length("text"), n, 205)
        for n in (7, 30)
    )
    assert (len(row_limited), len(byte_limited)) == (
        7,
        20,
    ) and row_limited == byte_limited[:7]


def test_job_accuracy_on_held_out_labels(spark, sample_dir, monkeypatch):
    training_ids = set()

    def train_spy(docs_df, labels_df):
        training_ids.update(row.doc_id for row in labels_df.collect())
        return train_quality_network(docs_df, labels_df)

    monkeypatch.setattr(jobs, "train_quality_network", train_spy)
    scored_rows = collect_records(jobs.quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in scored_rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in scored_rows)
    predictions = {
        row["doc_id"]: row["predicted"] for row in scored_rows if row["held_out"]
    }
    assert training_ids and training_ids.isdisjoint(predictions)
    for label in (0, 1):
        doc_ids = [
            row["doc_id"]
            for row in table(sample_dir, "labels")
            if row["quality"] == label
        ]
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id in doc_ids
                    if doc_id in predictions
                ]
            )
            >= 0.9
        )


def test_training_handles_very_long_documents(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 300_000)),
            (2, generate_text(2, 40)),
            (3, "### $$$"),
            (4, None),
        ],
    )
    trained_network = train_quality_network(
        docs_df,
        documents(spark, [(1, 1), (2, 1), (3, 0), (4, 0)], LABELS_SCHEMA),
        steps=100,
    )
    assert [
        score > 0.5
        for _, score in collect_sorted_tuples(score_quality(docs_df, trained_network))
    ] == [True, True, False, False]
