"""A tree-structured conditional random field with exact inference by sum-product message passing.

Each node takes one of a few states. Node potentials are linear in the node's features, and edge
potentials depend on the parent state, the child state and the child's type. Inference is
vectorised across trees, one depth level at a time.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10


class Trees(NamedTuple):
    """A batch of trees, stored as flat node arrays."""

    parents: np.ndarray
    levels: list[np.ndarray]  # node indices per depth, roots first
    features: np.ndarray
    edge_types: np.ndarray  # type of the edge from each node to its parent


def group_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    return np.split(
        np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
    )


def _softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and the log-sum-exp along the last axis."""
    by_state = np.ascontiguousarray(np.moveaxis(scores, -1, 0))
    max_score = by_state.max(axis=0)
    exp_scores = np.exp(by_state - max_score)
    total = exp_scores.sum(axis=0)
    return np.moveaxis(exp_scores / total, 0, -1), np.log(total) + max_score


class TreeModel(NamedTuple):
    node_weights: np.ndarray  # indexed by (feature, state)
    edge_weights: np.ndarray  # indexed by (edge type, parent state, child state)

    def infer(self, trees: Trees) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the node marginals, parent-edge marginals and log partition function."""
        roots, *child_levels = trees.levels
        inside = trees.features @ self.node_weights
        num_states = inside.shape[1]
        # Upward pass: each node sends its parent the subtree's log score for each parent state.
        edges = np.zeros((len(inside), num_states, num_states))
        for nodes in reversed(child_levels):
            scores = self.edge_weights[trees.edge_types[nodes]] + inside[nodes, None, :]
            edges[nodes], messages = _softmax(scores)
            for state in range(num_states):
                np.add.at(inside[:, state], trees.parents[nodes], messages[:, state])
        # Downward pass: multiply P(child state | parent state) by the parent's marginal.
        marginals = np.empty_like(inside)
        marginals[roots], log_partitions = _softmax(inside[roots])
        for nodes in child_levels:
            edges[nodes] *= marginals[trees.parents[nodes], :, None]
            marginals[nodes] = np.einsum("nps->ns", edges[nodes])
        return marginals, edges, log_partitions.sum()


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a strictly convex `objective`, which returns (value, gradient), with L-BFGS."""
    value, gradient = objective(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.insert(0, s @ direction / (s @ y))
            direction = direction - alphas[0] * y
        s, y = history[-1] if history else (gradient / np.abs(gradient).sum(), gradient)
        direction = direction * (s @ y) / (y @ y)
        for (s, y), alpha in zip(history, alphas):
            direction = direction + (alpha - y @ direction / (s @ y)) * s
        while (trial := objective(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (direction, trial[1] - gradient),
        ]
        point, (value, gradient) = point + direction, trial
    return point


def fit_tree_model(
    trees: Trees,
    labels: np.ndarray,
    num_states: int,
    num_edge_types: int,
    ridge: float,
    steps: int,
) -> TreeModel:
    """Fit the model to the node `labels` by L2-regularised maximum likelihood."""
    type_one_hot = np.eye(num_edge_types)[trees.edge_types]

    def sufficient_statistics(nodes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        edge_stats = type_one_hot.T @ edges.reshape(len(edges), -1)
        return np.concatenate(((trees.features.T @ nodes).ravel(), edge_stats.ravel()))

    def build_model(weights: np.ndarray) -> TreeModel:
        node_weights, edge_weights = np.split(
            weights, [trees.features.shape[1] * num_states]
        )
        return TreeModel(
            node_weights.reshape(-1, num_states),
            edge_weights.reshape(-1, num_states, num_states),
        )

    state_one_hot = np.eye(num_states)[labels]
    parent_one_hot = state_one_hot[trees.parents] * (trees.parents >= 0)[:, None]
    observed = sufficient_statistics(
        state_one_hot, parent_one_hot[:, :, None] * state_one_hot[:, None, :]
    )

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, edges, log_partition = build_model(weights).infer(trees)
        value = log_partition - observed @ weights + ridge / 2 * weights @ weights
        return (
            value,
            sufficient_statistics(marginals, edges) - observed + ridge * weights,
        )

    return build_model(_minimize_lbfgs(loss, np.zeros(len(observed)), steps))
