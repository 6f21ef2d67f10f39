"""A byte-level convolutional network, implemented in NumPy, for scoring document quality.

Each text is split into overlapping chunks so that every window of FILTER_BYTES bytes falls within a chunk. Learned
filters are convolved over the byte embeddings and max-pooled per chunk. A hidden layer encodes each chunk, and the
encodings are mean- and max-pooled to predict one probability. The text's bytes are the network's only input.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.common.batches import map_texts
from carestrata.llm.common.descent import optimize_adam
from carestrata.llm.common.documents import encode_utf8
from carestrata.llm.common.ragged import lengths_to_offsets, from_binary
from carestrata.llm.common.sampling import bounded_sample

CHUNK_STRIDE = 128
FILTER_BYTES = 4
EMBEDDING_SIZE = 8
FILTERS = 32
HIDDEN_SIZE = 16
MAX_EXAMPLES = 1_000_000

_PADDING = 256
_CHUNK_BATCH_SIZE = 32
_TEXTS_PER_STEP = 32
_TYPICAL_TEXT_BYTES = 8 << 10


class QualityNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> QualityNetwork:
        """Initialize a network with random filters and a zeroed output layer, so every text scores 0.5."""
        patch_size = FILTER_BYTES * EMBEDDING_SIZE
        weights = (
            rng.normal(0, 1, (_PADDING + 1, EMBEDDING_SIZE)),
            rng.normal(0, patch_size**-0.5, (patch_size, FILTERS)),
            np.full(FILTERS, -2.0),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_SIZE)),
            np.zeros(HIDDEN_SIZE),
            np.zeros(2 * HIDDEN_SIZE),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def scores(self, texts: pa.Array) -> np.ndarray:
        patches, offsets = _extract_chunk_patches(texts)
        pooled = np.concatenate(
            [responses.max(axis=0) for responses in self._responses(patches)]
        )
        return self._combine(pooled, offsets)[-1]

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> QualityNetwork:
        """Compute the mean cross-entropy gradients, backpropagating only through each filter's argmax patch."""
        patches, offsets = _extract_chunk_patches(texts)
        max_indices, pooled = map(
            np.concatenate, zip(*map(_max_pool, self._responses(patches)), strict=True)
        )
        conv_out, hidden_out, features, scores = self._combine(pooled, offsets)

        grad_logits = (scores - labels) / len(labels)
        chunk_counts = np.diff(offsets)
        doc_idx = np.repeat(np.arange(len(labels)), chunk_counts)
        is_max = hidden_out == features[doc_idx, HIDDEN_SIZE:]
        ties = np.add.reduceat(is_max, offsets[:-1], dtype=np.int64)
        w_mean, w_max = np.split(self.output, 2)
        grad_hidden_out = grad_logits[doc_idx, None] * (
            w_mean / chunk_counts[doc_idx, None] + w_max * is_max / ties[doc_idx]
        )
        grad_hidden = grad_hidden_out * (hidden_out > 0)
        grad_pooled = grad_hidden @ self.hidden.T * (1 - conv_out**2)
        return QualityNetwork(
            *self._convolution_gradients(patches, max_indices, grad_pooled),
            grad_pooled.sum(axis=0),
            conv_out.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ features,
            grad_logits.sum(keepdims=True),
        )

    def _convolution_gradients(
        self, patches: np.ndarray, max_indices: np.ndarray, grad_pooled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the embedding and filter gradients from sums grouped by patch position, byte value and filter."""
        grad_by_byte = np.empty((FILTER_BYTES, _PADDING + 1, FILTERS))
        for position, sums in enumerate(grad_by_byte):
            bins = np.take_along_axis(
                patches[:, :, position], max_indices, axis=1
            ) * FILTERS + np.arange(FILTERS)
            sums.flat = np.bincount(bins.ravel(), grad_pooled.ravel(), sums.size)
        grad_embedding = np.einsum(
            "pbf,pef->be", grad_by_byte, self.filters.reshape(FILTER_BYTES, -1, FILTERS)
        )
        return grad_embedding, np.einsum(
            "pbf,be->pef", grad_by_byte, self.embedding
        ).reshape(self.filters.shape)

    def _responses(self, patches: np.ndarray) -> Iterator[np.ndarray]:
        """Yield filter responses of shape (position, chunk, filter) for each batch of chunks."""
        for start in range(0, len(patches), _CHUNK_BATCH_SIZE):
            inputs = self.embedding.take(
                patches[start : start + _CHUNK_BATCH_SIZE].swapaxes(0, 1), axis=0
            )
            yield inputs.reshape(CHUNK_STRIDE, -1, len(self.filters)) @ self.filters

    def _combine(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        conv_out = np.tanh(pooled + self.filter_bias, dtype=np.float64)
        hidden_out = np.maximum(conv_out @ self.hidden + self.hidden_bias, 0)
        mean = np.add.reduceat(hidden_out, offsets[:-1]) / np.diff(offsets)[:, None]
        features = np.hstack([mean, np.maximum.reduceat(hidden_out, offsets[:-1])])
        return (
            conv_out,
            hidden_out,
            features,
            0.5 + 0.5 * np.tanh((features @ self.output + self.output_bias) / 2),
        )


def train_quality_network(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 5000,
    max_bytes: int = 64 << 20,
    steps: int = 300,
    seed: int = 0,
) -> QualityNetwork:
    """Train the network on the full text of documents labeled 0 or 1 in `labels` (`doc_id`, `label`).

    Examples are sampled by id hash, up to `max_examples` rows or `max_bytes` of text. Rows with a null id or label
    are ignored, and multiple labels for an id are averaged. With no examples, every score is 0.5.
    Very long examples are not truncated, but are used in fewer steps so they don't dominate training time.
    """
    if not 0 <= max_examples <= MAX_EXAMPLES:
        raise ValueError(f"max_examples must lie in 0..{MAX_EXAMPLES}")
    sample = _sample_examples(documents, labels, max_examples, max_bytes)
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy()
    sizes = np.diff(from_binary(texts)[1])
    rng = np.random.default_rng(seed)
    network = QualityNetwork.untrained(rng)

    def compute_batch_gradients() -> QualityNetwork:
        indices = rng.integers(len(targets), size=_TEXTS_PER_STEP)
        indices = indices[
            rng.random(len(indices)) * sizes[indices] <= _TYPICAL_TEXT_BYTES
        ]
        if not len(indices):
            return QualityNetwork(*map(np.zeros_like, network))
        return network.gradients(texts.take(indices), targets[indices])

    optimize_adam(
        network, compute_batch_gradients, steps if len(targets) else 0, rate=0.01
    )
    return network


def score_quality(documents: DataFrame, network: QualityNetwork) -> DataFrame:
    """Return `doc_id` and `score`, the probability of label 1 given the full `text`, for each input row.

    Null text is scored as empty, long texts are not truncated, and identical texts get identical scores.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select("doc_id", encode_utf8("text").alias("text"))
    return map_texts(
        texts, lambda batch: {"score": network.scores(batch)}, "score double"
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = documents.select("doc_id", encode_utf8("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return bounded_sample(
        examples.select("text", "label"),
        F.octet_length("text"),
        max_examples,
        max_bytes,
    )


def _max_pool(responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return responses.argmax(axis=0).astype(np.int16), responses.max(axis=0)


def _extract_chunk_patches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte patch at each filter position of each chunk, and the offsets delimiting each text's chunks."""
    content, text_offsets = from_binary(texts)
    overlap = FILTER_BYTES - 1
    offsets = lengths_to_offsets(
        (np.diff(text_offsets) + overlap - 1) // CHUNK_STRIDE + 1
    )
    padded = np.full(offsets[-1] * CHUNK_STRIDE + overlap, _PADDING, np.uint16)
    for start, text in zip(
        offsets[:-1] * CHUNK_STRIDE + overlap,
        np.split(content, text_offsets[1:-1]),
        strict=True,
    ):
        padded[start : start + len(text)] = text
    chunks = sliding_window_view(padded, CHUNK_STRIDE + overlap)[::CHUNK_STRIDE]
    return sliding_window_view(chunks, FILTER_BYTES, axis=1), offsets
