"""A conditional random field (CRF) over DOM trees, with exact marginals from sum-product message passing.

Each node is BOILERPLATE (no main text in its subtree), CONTENT (the article root, or a descendant with main text) or
FRAME (an ancestor of the article root). Node potentials depend on the node's features, and parent-child edge
potentials depend on the child's tag. Inference is vectorized across all trees in a batch, one depth level at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from carestrata.llm.common.descent import optimize_adam
from carestrata.llm.common.ragged import lengths_to_offsets
from carestrata.llm.extraction.dom import Node
from carestrata.llm.extraction.features import extract_node_features

BOILERPLATE, CONTENT, FRAME = STATES = range(3)

_UNKNOWN_FEATURE_INDEX = 0
_PAGES_PER_STEP = 25
_L2_PENALTY = 0.005


@dataclass(frozen=True)
class Forest:
    """A batch of trees flattened into arrays. Each node's first feature is its tag."""

    parents: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray
    feature_bounds: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[list[Node]], vocabulary: dict[str, int]) -> Forest:
        tree_offsets = lengths_to_offsets([len(tree) for tree in trees]).tolist()
        parents = np.array(
            [
                offset + node.parent
                for offset, tree in zip(tree_offsets, trees)
                for node in tree
            ]
        )
        depths = np.array([node.depth for tree in trees for node in tree])
        levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        node_features = [
            features for tree in trees for features in extract_node_features(tree)
        ]
        feature_indices = np.array(
            [
                vocabulary.get(name, _UNKNOWN_FEATURE_INDEX)
                for features in node_features
                for name in features
            ]
        )
        return cls(
            parents,
            levels,
            feature_indices,
            lengths_to_offsets([len(features) for features in node_features]),
        )

    @property
    def tags(self) -> np.ndarray:
        return self.features[self.feature_bounds[:-1]]


@dataclass(frozen=True)
class TreeModel:
    """CRF log potentials per (feature, state), (parent state, child state) and (child tag, parent state, child state)."""

    feature_numbers: dict[str, int]
    node_weights: np.ndarray
    edge_weights: np.ndarray
    tag_edge_weights: np.ndarray

    @classmethod
    def fit(
        cls, trees: Sequence[list[Node]], states: Sequence[np.ndarray], steps: int
    ) -> TreeModel:
        """Fit the model by maximizing the L2-regularized log-likelihood of the labelled node states."""
        feature_names = sorted(
            {
                name
                for tree in trees
                for features in extract_node_features(tree)
                for name in features
            }
        )
        vocabulary = {
            name: index
            for index, name in enumerate(
                feature_names, start=_UNKNOWN_FEATURE_INDEX + 1
            )
        }
        num_states = len(STATES)
        weights = [
            np.zeros(shape)
            for shape in (
                (len(feature_names) + 1, num_states),
                (num_states, num_states),
                (len(feature_names) + 1, num_states, num_states),
            )
        ]
        model = cls(vocabulary, *weights)
        batch_slices = (
            slice(start, start + _PAGES_PER_STEP)
            for start in range(0, len(trees), _PAGES_PER_STEP)
        )
        batches = [
            (
                Forest.of(trees[batch_slice], vocabulary),
                np.concatenate(states[batch_slice]),
            )
            for batch_slice in batch_slices
        ]
        gradients = (
            model.gradients(*batches[step % len(batches)]) for step in range(steps)
        )
        optimize_adam(
            weights, lambda: next(gradients), steps if trees else 0, rate=0.05
        )
        return model

    def content_marginals(self, trees: Sequence[list[Node]]) -> np.ndarray:
        """Return each node's probability of being CONTENT, concatenated across trees."""
        return self.marginals(Forest.of(trees, self.feature_numbers))[0][:, CONTENT]

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the pairwise (parent state, child state) marginals."""
        subtree_scores = np.add.reduceat(
            self.node_weights[forest.features], forest.feature_bounds[:-1]
        )
        edge_scores = self.edge_weights + self.tag_edge_weights[forest.tags]
        conditional_probs = np.zeros_like(edge_scores)
        roots, *child_levels = forest.levels
        for level in reversed(child_levels):
            joint_scores = edge_scores[level] + subtree_scores[level, None, :]
            upward_messages = np.logaddexp.reduce(joint_scores, axis=2)
            conditional_probs[level] = np.exp(
                joint_scores - upward_messages[:, :, None]
            )
            np.add.at(subtree_scores, forest.parents[level], upward_messages)
        beliefs = np.zeros_like(subtree_scores)
        beliefs[roots] = np.exp(
            subtree_scores[roots]
            - np.logaddexp.reduce(subtree_scores[roots], axis=1, keepdims=True)
        )
        for level in child_levels:
            beliefs[level] = np.einsum(
                "np,nps->ns", beliefs[forest.parents[level]], conditional_probs[level]
            )
        return beliefs, beliefs[forest.parents, :, None] * conditional_probs

    def gradients(self, forest: Forest, states: np.ndarray) -> list[np.ndarray]:
        """Return the loss gradients: expected minus observed feature counts, averaged over pages, plus the L2 term."""
        node_residuals, edge_residuals = self.marginals(forest)
        nodes = np.arange(len(states))
        children = np.setdiff1d(nodes, forest.levels[0])
        node_residuals[nodes, states] -= 1
        edge_residuals[
            children, states[forest.parents[children]], states[children]
        ] -= 1
        feature_grad = _sum_by_index(
            forest.features,
            np.repeat(node_residuals, np.diff(forest.feature_bounds), axis=0),
            self.node_weights,
        )
        grads = (
            feature_grad,
            edge_residuals.sum(axis=0),
            _sum_by_index(forest.tags, edge_residuals, self.tag_edge_weights),
        )
        weights = self.node_weights, self.edge_weights, self.tag_edge_weights
        return [
            grad / len(forest.levels[0]) + _L2_PENALTY * weight
            for grad, weight in zip(grads, weights)
        ]


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray, template: np.ndarray
) -> np.ndarray:
    columns = values.reshape(len(values), -1).T
    return np.stack(
        [np.bincount(indices, column, len(template)) for column in columns], axis=1
    ).reshape(template.shape)
