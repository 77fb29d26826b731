"""Attribute the toxicity labels in a sample to individual words using a noisy-OR model.

Raw counts flag every rare word that happens to appear in a long toxic document. In a noisy-OR
model, each word has a probability of making its document toxic, so a document already explained
by an obvious insult provides little evidence about its other words. The estimated probabilities
are used to initialize the classifier.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import compress

import numpy as np

_MIN_FREQUENCY_RATIO = 2
_COMMON_MIN_TEXTS = 20
# Stop early: at convergence, the model would explain away insults that only co-occur with others.
_EM_ITERATIONS = 4
_BACKGROUND_PROBABILITY = 0.02


class CandidateFeatures:
    """Feature ``hashes`` overrepresented in toxic documents, and their occurrences in them.

    ``common`` holds all hashes that appear in many toxic documents, including non-candidates.
    """

    def __init__(self, doc_hashes: Iterable[np.ndarray], labels: np.ndarray):
        unique_hashes = [np.unique(doc) for doc in doc_hashes]
        toxic, clean = (
            np.concatenate([*compress(unique_hashes, labels == y)]) for y in (1, 0)
        )
        clean.sort()
        hashes, toxic_counts = np.unique_counts(toxic)
        clean_counts = clean.searchsorted(hashes, "right") - clean.searchsorted(
            hashes, "left"
        )
        prior_odds = max(labels.sum() / (1 - labels).sum(), 0.25)
        is_candidate = (toxic_counts > 1) & (
            toxic_counts > _MIN_FREQUENCY_RATIO * prior_odds * clean_counts
        )

        self.hashes = hashes[is_candidate]
        self.common = hashes[toxic_counts >= _COMMON_MIN_TEXTS]
        self.in_toxic = toxic_counts[is_candidate]
        self.in_all = (toxic_counts + clean_counts)[is_candidate]
        self.toxic_texts = int(labels.sum())
        positions = np.flatnonzero(np.isin(toxic, self.hashes))
        doc_ends = np.cumsum([len(doc) for doc in compress(unique_hashes, labels == 1)])
        self.owners = doc_ends.searchsorted(positions, "right")
        self.numbers = self.hashes.searchsorted(toxic[positions])


def estimate_toxicity_probabilities(
    groups: Sequence[CandidateFeatures],
) -> list[np.ndarray]:
    """Estimate each candidate's toxicity probability with expectation-maximization (EM).

    All feature groups are fitted jointly on the same documents. Expected counts are discounted
    by 1 so that no estimate depends on a single example.
    """
    expected_counts = [group.in_toxic for group in groups]
    for _ in range(_EM_ITERATIONS):
        probabilities = [
            (counts - 1).clip(0) / (group.in_all + 1)
            for group, counts in zip(groups, expected_counts)
        ]
        log_prob_clean = np.log1p(-_BACKGROUND_PROBABILITY) + sum(
            np.bincount(
                group.owners, np.log1p(-probs)[group.numbers], group.toxic_texts
            )
            for group, probs in zip(groups, probabilities)
        )
        inverse_prob_toxic = -1 / np.expm1(log_prob_clean)
        expected_counts = [
            probs
            * np.bincount(group.numbers, inverse_prob_toxic[group.owners], len(probs))
            for group, probs in zip(groups, probabilities)
        ]
    return probabilities
