"""A linear-chain conditional random field (CRF) over words, vectorized across sequences."""

from dataclasses import dataclass

import numpy as np

from sensorlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
    slices,
)

# Bounds memory per training step by reducing the batch size when there are many labels.
_CHAIN_LABELS_PER_STEP = 1 << 13


@dataclass(frozen=True)
class WordFeatures:
    """Sparse word features. The feature ids of word ``i`` are ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    def take(self, word_ids: np.ndarray) -> "WordFeatures":
        """Return the features of the given words."""
        counts = self.offsets[word_ids + 1] - self.offsets[word_ids]
        return WordFeatures(
            self.ids[concat_ranges(self.offsets[word_ids], counts)],
            lengths_to_offsets(counts),
        )


@dataclass(frozen=True)
class Crf:
    """CRF parameters: ``weights[feature, label]`` and ``transitions[label, next label]``, both as log-potentials."""

    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: WordFeatures) -> np.ndarray:
        """Return the unary potential of each word and label, scaled so that each word's maximum is 1."""
        scores = segment_sums(
            self.weights.take(features.ids, axis=0),
            features.offsets,
            self.weights.dtype.type,
        )
        return np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)

    def forward_backward(
        self, potentials: np.ndarray, sequence_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's label marginals given its whole sequence, and the expected transition counts.

        ``sequence_offsets`` indexes into ``potentials``. Each step processes one position of all sequences that reach it.
        """
        transition_potentials = np.exp(self.transitions)
        ones = np.ones((len(self.transitions), 1))
        lengths = np.diff(sequence_offsets)
        starts = sequence_offsets[np.argsort(-lengths, kind="stable")]
        indices_by_step = [
            starts[: np.count_nonzero(lengths > step)] + step
            for step in range(lengths.max(initial=0))
        ]
        unary_by_step = [
            potentials.take(word_idx, axis=0) for word_idx in indices_by_step
        ]

        alphas = []
        for unary in unary_by_step:
            alpha = (
                unary * (alphas[-1][: len(unary)] @ transition_potentials)
                if alphas
                else unary
            )
            alphas.append(alpha / (alpha @ ones))

        marginals = np.empty_like(potentials)
        expected_counts = np.zeros_like(transition_potentials)
        next_message = potentials[:0]
        for word_idx, unary, alpha in zip(
            reversed(indices_by_step), reversed(unary_by_step), reversed(alphas)
        ):
            beta = np.ones_like(unary)
            beta[: len(next_message)] = next_message @ transition_potentials.T
            alpha /= (alpha * beta) @ ones
            marginals[word_idx] = alpha * beta
            expected_counts += alpha[: len(next_message)].T @ next_message
            next_message = unary * beta
            next_message /= next_message @ ones
        return marginals, expected_counts * transition_potentials

    def between_messages(
        self,
        potentials: np.ndarray,
        chunk_offsets: np.ndarray,
        forward_in: np.ndarray,
        backward_in: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run `forward_backward` on chunks of longer sequences, given the messages into each chunk's first and last word.

        Returns the marginals, the forward messages to the next chunks and the backward messages to the previous ones.
        """
        first_idx = chunk_offsets[:-1]
        last_idx = chunk_offsets[1:] - 1
        transition_potentials = np.exp(self.transitions)
        conditioned = potentials.copy()
        conditioned[first_idx] *= forward_in
        conditioned[last_idx] *= backward_in
        marginals, _ = self.forward_backward(conditioned, chunk_offsets)
        forward_out = marginals[last_idx] / backward_in @ transition_potentials
        backward_out = marginals[first_idx] / forward_in @ transition_potentials.T
        return (
            marginals,
            forward_out / forward_out.sum(axis=1, keepdims=True),
            backward_out / backward_out.sum(axis=1, keepdims=True),
        )


def fit_crf(
    vocabulary: WordFeatures,
    word_ids: np.ndarray,
    labels: np.ndarray,
    sequence_offsets: np.ndarray,
    shape: tuple[int, int],
    rng: np.random.Generator,
    epochs: int = 3,
    batch_size: int = 64,
    learning_rate: float = 0.1,
) -> Crf:
    """Fit weights of ``shape`` (features, labels) by maximizing the conditional likelihood of ``labels`` with Adagrad.

    ``word_ids`` indexes into ``vocabulary``, and ``sequence_offsets`` indexes into ``word_ids``. Small datasets
    are trained for extra epochs so that they get enough gradient steps.
    """
    n_features, n_labels = shape
    model = Crf(np.zeros(shape, np.float32), np.zeros((n_labels, n_labels)))
    weight_sq_grads = np.ones(shape, np.float32)
    transition_sq_grads = np.ones_like(model.transitions)
    batches = list(
        slices(
            len(sequence_offsets) - 1,
            min(batch_size, _CHAIN_LABELS_PER_STEP // n_labels + 1),
        )
    )
    for _ in range(max(epochs, 30 // max(len(batches), 1))):
        order = rng.permutation(len(sequence_offsets) - 1)
        for batch in batches:
            lengths = np.diff(sequence_offsets)[order[batch]]
            batch_idx = concat_ranges(sequence_offsets[order[batch]], lengths)
            offsets = lengths_to_offsets(lengths)
            features, one_hot = (
                vocabulary.take(word_ids[batch_idx]),
                np.eye(n_labels)[labels[batch_idx]],
            )
            marginals, expected_counts = model.forward_backward(
                model.potentials(features), offsets
            )

            active_features = np.flatnonzero(
                np.bincount(features.ids, minlength=n_features)
            )
            feature_idx, word_idx = np.searchsorted(
                active_features, features.ids
            ), offsets_to_segment_ids(features.offsets)
            gradient = np.column_stack(
                [
                    np.bincount(feature_idx, error[word_idx])
                    for error in (one_hot - marginals).T
                ]
            )
            weight_sq_grads[active_features] += gradient**2
            model.weights[active_features] += (
                learning_rate * gradient / np.sqrt(weight_sq_grads[active_features])
            )

            # Transitions use a higher learning rate because each competes with dozens of features per word.
            source_idx = concat_ranges(offsets[:-1], lengths - 1)
            gradient = one_hot[source_idx].T @ one_hot[source_idx + 1] - expected_counts
            transition_sq_grads += gradient**2
            model.transitions[:] += (
                10 * learning_rate * gradient / np.sqrt(transition_sq_grads)
            )
    return model
