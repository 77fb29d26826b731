"""A skip-chain conditional random field with loopy belief propagation inference in NumPy.

The model follows Sutton and McCallum, "Collective Segmentation and Labeling of Distant
Entities in Information Extraction" (2004). Arrays have one row per label, so a sweep over
all edges of many documents takes only a few vectorised operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

# Stronger couplings would let messages around a cycle reinforce themselves and override features.
_MAX_COUPLING = 1.0
# A feature that occurs in fewer node groups would only overfit to those groups.
_MIN_GROUPS = 4


@dataclass(frozen=True)
class Graph:
    """Nodes with hashed features, grouped by similarity, and two rows of endpoints per edge type.

    ``features`` has one row per template and one column per node. Each entry of
    ``shared_features`` adds to the potentials of all nodes in the group given by the
    corresponding entry of ``sharing_groups``.
    """

    features: np.ndarray
    groups: np.ndarray
    shared_features: np.ndarray
    sharing_groups: np.ndarray
    chain_edges: np.ndarray
    skip_edges: np.ndarray

    def __len__(self) -> int:
        return len(self.groups)


class SkipChainCRF:
    """A CRF with feature weights, a chain transition matrix and a skip-edge agreement weight."""

    def __init__(self, num_labels: int, sweeps: int = 6):
        self.sweeps = sweeps
        self.known = pd.Index(np.zeros(0, np.uint64))
        # The last column is reserved for out-of-vocabulary features and stays zero.
        self.weights = np.zeros((num_labels, 1))
        self.transitions = np.zeros((num_labels, num_labels))
        self.agreement = np.zeros(1)

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        beliefs, _ = self._propagate(
            graph, self._potentials(graph, *self._look_up(graph))
        )
        return _softmax(beliefs)

    def fit(
        self,
        graph: Graph,
        labels: np.ndarray,
        num_steps: int = 80,
        l2_penalty: float = 0.2,
    ) -> None:
        """Maximise the L2-penalised likelihood with Adam, approximating marginals by beliefs."""
        num_labels = len(self.transitions)
        node_features = {
            "key": graph.features.ravel(),
            "group": np.resize(graph.groups, graph.features.size),
        }
        deduplicated_keys = pd.DataFrame(node_features).drop_duplicates()["key"]
        keys, group_counts = np.unique_counts(
            np.append(deduplicated_keys, graph.shared_features)
        )
        self.known = pd.Index(keys[group_counts >= _MIN_GROUPS])
        self.weights = np.zeros((num_labels, len(self.known) + 1))
        node_features, shared_features = self._look_up(graph)
        one_hot = np.eye(num_labels)[:, labels]
        parameters = [self.weights, self.transitions, self.agreement]
        moments = [np.zeros((2, *param.shape)) for param in parameters]

        for step in range(num_steps):
            beliefs, cavities = self._propagate(
                graph, self._potentials(graph, node_features, shared_features), 3
            )
            errors = one_hot - _softmax(beliefs)
            group_errors = _scatter_add(graph.groups, errors, len(graph))[
                :, graph.sharing_groups
            ]
            weight_grad = _scatter_add(
                shared_features, group_errors, self.weights.shape[1]
            )
            weight_grad += sum(
                _scatter_add(row, errors, self.weights.shape[1])
                for row in node_features
            )
            weight_grad[:, -1] = 0
            chain_grad, skip_grad = (
                one_hot[:, edges[0]] @ one_hot[:, edges[1]].T
                - _expected_pair_counts(factor, *cavity)
                for (edges, factor), cavity in zip(self._edge_kinds(graph), cavities)
            )
            gradients = [weight_grad, chain_grad, np.trace(skip_grad)]
            for param, gradient, (mean, mean_square) in zip(
                parameters, gradients, moments
            ):
                gradient = gradient - l2_penalty * param
                mean += 0.2 * (gradient - mean)
                mean_square += 0.1 * (gradient**2 - mean_square)
                param += (
                    0.2 * (1 - step / num_steps) * mean / (np.sqrt(mean_square) + 0.5)
                )
            for couplings in (self.transitions, self.agreement):
                couplings.clip(-_MAX_COUPLING, _MAX_COUPLING, out=couplings)

    def _look_up(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        node_features, shared_features = (
            self.known.get_indexer(keys.ravel()).reshape(keys.shape)
            % self.weights.shape[1]
            for keys in (graph.features, graph.shared_features)
        )
        return node_features, shared_features

    def _potentials(
        self, graph: Graph, node_features: np.ndarray, shared_features: np.ndarray
    ) -> np.ndarray:
        pooled = _scatter_add(
            graph.sharing_groups, self.weights.take(shared_features, axis=1), len(graph)
        )
        return (
            sum(self.weights.take(row, axis=1) for row in node_features)
            + pooled[:, graph.groups]
        )

    def _edge_kinds(self, graph: Graph) -> list[tuple[np.ndarray, np.ndarray]]:
        skip_weights = self.agreement * np.eye(len(self.transitions))
        return [
            (graph.chain_edges, np.exp(self.transitions)),
            (graph.skip_edges, np.exp(skip_weights)),
        ]

    def _propagate(
        self, graph: Graph, potentials: np.ndarray, sweeps: int | None = None
    ) -> tuple:
        """Run belief propagation and return log beliefs and cavity distributions per edge type.

        A cavity distribution is an endpoint's belief excluding the other endpoint's message.
        The number of sweeps is fixed, so a document's labels do not depend on its batch.
        """
        edge_types, beliefs = self._edge_kinds(graph), potentials
        incoming = [(0.0, 0.0)] * len(edge_types)
        for _ in range(sweeps or self.sweeps):
            cavities = [
                [
                    _softmax(beliefs.take(nodes, axis=1) - msg)
                    for nodes, msg in zip(edges, messages)
                ]
                for (edges, _), messages in zip(edge_types, incoming)
            ]
            incoming = [
                (np.log(factor @ dst_cavity), np.log(factor.T @ src_cavity))
                for (_, factor), (src_cavity, dst_cavity) in zip(edge_types, cavities)
            ]
            beliefs = potentials.copy()
            for (edges, _), messages in zip(edge_types, incoming):
                beliefs += _scatter_add(edges.ravel(), np.hstack(messages), len(graph))
        return beliefs, cavities


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(indices, row, size) for row in values], float)


def _expected_pair_counts(
    factor: np.ndarray, src_cavity: np.ndarray, dst_cavity: np.ndarray
) -> np.ndarray:
    """Sum the pairwise beliefs over all edges for each pair of labels."""
    normalisers = (src_cavity * (factor @ dst_cavity)).sum(axis=0)
    return factor * ((src_cavity / normalisers) @ dst_cavity.T)
