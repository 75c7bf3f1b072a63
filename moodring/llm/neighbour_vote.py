"""A calibrated k-nearest-neighbour text classifier using the cosine similarity of TF-IDF vectors."""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np

from moodring.llm.block_max import BlockMaxIndex, SparseVector

N_EVIDENCE = 3


class TfIdf:
    """TF-IDF vectorizer with sublinear term frequency, smoothed IDF and L2 normalisation.

    Dimension 0 represents all out-of-vocabulary words and is treated as occurring in every document.
    """

    def __init__(
        self, terms: Sequence[str], doc_freqs: dict[str, int], n_documents: int
    ):
        self._dimensions = {term: dimension for dimension, term in enumerate(terms, 1)}
        self._idf = [
            1.0,
            *(
                1 + math.log((1 + n_documents) / (1 + doc_freqs.get(term, 0)))
                for term in terms
            ),
        ]

    def vector(self, tokens: list[str], n_words: int) -> SparseVector:
        """Vectorize a text from its in-vocabulary tokens and word count. Empty text counts as one unknown word."""
        counts = Counter(self._dimensions[word] for word in tokens) + Counter(
            {0: max(n_words, 1) - len(tokens)}
        )
        dimensions = tuple(sorted(counts))
        weights = [
            (1 + math.log(counts[dimension])) * self._idf[dimension]
            for dimension in dimensions
        ]
        norm = math.hypot(*weights)
        return dimensions, tuple(weight / norm for weight in weights)


class KnnClassifier:
    """Indexes ``(vector, doc_id, label)`` examples and calibrates their weighted vote with Platt scaling.

    Examples with identical vectors form one index entry and share the remaining top-k slots.
    Calibration is fitted on leave-one-out scores.
    """

    def __init__(
        self, examples: list[tuple[SparseVector, int, bool]], n_neighbours: int
    ):
        groups = defaultdict(list)
        # Sorting puts examples with the same words in the same blocks, which tightens the block-max bounds.
        for vector, doc_id, label in sorted(examples):
            groups[vector].append((doc_id, label))
        self._index = BlockMaxIndex(list(groups))
        self._n_neighbours = n_neighbours
        self._doc_ids = np.array([group[0][0] for group in groups.values()], np.int64)
        self._sizes = np.array([len(group) for group in groups.values()], np.int64)
        self._positives = np.array(
            [sum(label for _, label in group) for group in groups.values()], np.int64
        )

        calibration_samples = []
        for group_index, (vector, group) in enumerate(groups.items()):
            indices, similarities = self._index.nearest(vector, n_neighbours + 1)
            is_self = indices == group_index
            for label, count in Counter(label for _, label in group).items():
                score = self._vote(
                    similarities,
                    self._sizes[indices] - is_self,
                    self._positives[indices] - is_self * label,
                )
                calibration_samples += [(score, label)] * count
        self._slope, self._intercept = _fit_platt_scaling(calibration_samples)

    def judge(
        self, vector: SparseVector
    ) -> tuple[float, list[tuple[int, float, float]]]:
        """Return the positive-class probability, and the nearest entries' id, similarity and positive rate."""
        indices, similarities = self._index.nearest(vector, self._n_neighbours)
        sizes = self._sizes[indices]
        positives = self._positives[indices]
        evidence = zip(
            self._doc_ids[indices[:N_EVIDENCE]], similarities, positives / sizes
        )
        return _sigmoid(
            self._slope * self._vote(similarities, sizes, positives) + self._intercept
        ), list(evidence)

    def _vote(
        self, similarities: np.ndarray, sizes: np.ndarray, positives: np.ndarray
    ) -> float:
        """Weight labels by squared similarity. One negative pseudo-count stops a few distant neighbours dominating."""
        neighbour_counts = np.diff(
            np.minimum(sizes.cumsum(), self._n_neighbours), prepend=0
        )
        weights = neighbour_counts * similarities**2
        return np.sum(weights * positives / np.maximum(sizes, 1)) / (weights.sum() + 1)


def _sigmoid(x):
    return (1 + np.tanh(x / 2)) / 2


def _fit_platt_scaling(
    samples: list[tuple[float, bool]], n_steps: int = 50
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. Platt's label smoothing keeps them finite on separable scores."""
    scores, labels = np.array(samples).reshape(-1, 2).T
    n_positive = labels.sum()
    if not n_positive:
        return 0.0, -np.inf
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(2)
    for _ in range(n_steps):
        fitted = _sigmoid(features @ coefs)
        hessian = features.T @ (features * (fitted * (1 - fitted))[:, None])
        coefs += np.linalg.lstsq(hessian, features.T @ (targets - fitted))[0]
    return coefs[0], coefs[1]
