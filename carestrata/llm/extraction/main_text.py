"""Train the tree model on labelled pages and use it to extract main text from HTML."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.common.batches import map_texts
from carestrata.llm.common.documents import encode_utf8
from carestrata.llm.common.ragged import lengths_to_offsets
from carestrata.llm.common.sampling import bounded_sample
from carestrata.llm.extraction.dom import Node, parse
from carestrata.llm.extraction.tree_model import BOILERPLATE, CONTENT, FRAME, TreeModel

BLOCK_SEPARATOR = "\n\n"

_SLICE_BYTES = 256 << 10


def train_extractor(
    labelled_df: DataFrame,
    *,
    max_pages: int = 2000,
    max_bytes: int = 32 << 20,
    steps: int = 400,
) -> TreeModel:
    """Fit the model on pages with `html` and the expected `main_text`.

    Training uses a hash-based sample capped at `max_pages` distinct pages or `max_bytes`. Rows with a null in either
    column are dropped. A model trained on no examples extracts no content.
    """
    examples_df = labelled_df.select("html", "main_text").dropna()
    sample = bounded_sample(
        examples_df,
        F.octet_length("html") + F.octet_length("main_text"),
        max_pages,
        max_bytes,
    )
    trees = [parse(html) for html in sample["html"].to_pylist()]
    return TreeModel.fit(
        trees, list(map(node_states, trees, sample["main_text"].to_pylist())), steps
    )


def extract_main_text(
    pages_df: DataFrame, model: TreeModel, *, threshold: float = 0.5
) -> DataFrame:
    """Return `page_id`, `url` and the extracted `text` for each input row.

    Blocks with a content probability of at least `threshold` are joined in page order, separated by a blank line.
    Null or empty `html` and pages without an article produce an empty string. There is no limit on page length or
    nesting depth, and malformed markup is repaired on a best-effort basis. Duplicate rows and null ids or URLs are
    preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        trees = [
            parse(html.decode(errors="replace")) for html in html_batch.to_pylist()
        ]
        is_content = model.content_marginals(trees) >= threshold
        content_masks = np.split(
            is_content, lengths_to_offsets([len(tree) for tree in trees])[1:-1]
        )
        return {
            "text": pa.array(
                map(_join_content_blocks, trees, content_masks), pa.string()
            )
        }

    return map_texts(
        pages_df.select("page_id", "url", encode_utf8("html").alias("text")),
        extract_batch,
        "text string",
        _SLICE_BYTES,
    )


def node_states(tree: list[Node], main_text: str) -> np.ndarray:
    """Derive each node's training label by matching text blocks against `main_text` in order."""
    target_text = " ".join(main_text.split()) + " "
    offset = 0
    matched_block_counts = np.zeros(len(tree), np.int64)
    for index, node in enumerate(tree):
        if node.text and target_text.startswith(node.text + " ", offset):
            offset += len(node.text) + 1
            matched_block_counts[index] = 1
    for index in range(len(tree) - 1, 0, -1):
        matched_block_counts[tree[index].parent] += matched_block_counts[index]
    states = np.where(matched_block_counts > 0, CONTENT, BOILERPLATE)
    common_ancestors = [
        index
        for index in np.flatnonzero(
            matched_block_counts == max(matched_block_counts[0], 1)
        )
        if not tree[index].text
    ]
    states[common_ancestors[:-1]] = FRAME
    return states


def _join_content_blocks(tree: list[Node], is_content: Sequence[bool]) -> str:
    return BLOCK_SEPARATOR.join(
        node.text
        for node, is_selected in zip(tree, is_content, strict=True)
        if is_selected and node.text
    )
