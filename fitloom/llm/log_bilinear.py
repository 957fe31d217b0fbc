"""Task-local network for a log-bilinear language model (Mnih and Hinton, 2007).

The context units' embeddings are multiplied by position-specific matrices and summed to predict the next unit's
embedding. A unit's score is the dot product of its output embedding with that prediction, plus a bias.
Noise-contrastive estimation (Mnih and Teh, 2012) trains the unnormalized scores to distinguish targets from noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fitloom.functions.matrices import row_slices

_BATCH_TOKENS = 1024
# Number of tokens that share the same noise samples, so they can be scored with matrix multiplication.
_GROUP_TOKENS = 32
_N_NOISE_SAMPLES = 8
_RATE = 0.15


@dataclass
class LogBilinear:
    """Stores weights in ``state[0]`` and Adagrad accumulators in ``state[1]``, so model averaging is a single sum."""

    noise: np.ndarray
    n_context: int
    width: int
    state: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, n_context: int, width: int, seed: int
    ) -> LogBilinear:
        """Initialize a model that predicts the unigram distribution, which is also the noise distribution."""
        noise = frequencies / frequencies.sum()
        n_params = len(noise) * (2 * width + 1) + n_context * width**2
        model = cls(
            noise,
            n_context,
            width,
            np.stack([np.zeros(n_params), np.ones(n_params)], dtype=np.float32),
        )
        input_weights, position_weights, output_weights = model._parts(model.state[0])
        input_weights[:] = np.random.default_rng(seed).normal(
            0, 0.1, input_weights.shape
        )
        position_weights[:] = np.tile(np.eye(width), (n_context, 1))
        output_weights[:, -1] = np.log(noise)
        return model

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Update the model in place with one Adagrad step per mini-batch. ``contexts`` has one row per target."""
        weights, squared_gradient_sums = self.state
        input_weights, position_weights, output_weights = self._parts(weights)
        gradient = np.empty_like(weights)
        input_gradient, position_gradient, output_gradient = self._parts(gradient)
        log_noise = np.log(_N_NOISE_SAMPLES * self.noise, dtype=np.float32)
        # Pad the last group with examples from the start of the permutation.
        order = np.resize(
            rng.permutation(len(targets)),
            (-(-len(targets) // _GROUP_TOKENS), _GROUP_TOKENS),
        )
        noise_samples = rng.choice(
            len(self.noise), (len(order), _N_NOISE_SAMPLES), p=self.noise
        )

        for start in range(0, len(order), _BATCH_TOKENS // _GROUP_TOKENS):
            groups = slice(start, start + _BATCH_TOKENS // _GROUP_TOKENS)
            rows = order[groups].ravel()
            noise_ids = noise_samples[groups]
            context_ids = contexts.take(rows, axis=0)
            target_ids = targets[rows]
            context_vectors, predicted = self._predict(context_ids)
            grouped = predicted.reshape(len(noise_ids), _GROUP_TOKENS, -1)
            target_vectors = output_weights.take(target_ids, axis=0)
            noise_vectors = output_weights.take(noise_ids, axis=0)

            target_error = (
                _sigmoid(
                    np.einsum("ij,ij->i", predicted, target_vectors)
                    - log_noise[target_ids]
                )[:, None]
                - 1
            )
            noise_error = _sigmoid(
                grouped @ noise_vectors.transpose(0, 2, 1)
                - log_noise[noise_ids][:, None, :]
            )
            hidden_gradient = (
                target_error * target_vectors
                + (noise_error @ noise_vectors).reshape(predicted.shape)
            )[:, :-1]

            gradient[:] = 0
            _scatter_add_rows(output_gradient, target_ids, target_error * predicted)
            _scatter_add_rows(
                output_gradient, noise_ids, noise_error.transpose(0, 2, 1) @ grouped
            )
            _scatter_add_rows(
                input_gradient, context_ids, hidden_gradient @ position_weights.T
            )
            position_gradient[:] = context_vectors.T @ hidden_gradient
            squared_gradient_sums += gradient * gradient
            weights -= _RATE * gradient / np.sqrt(squared_gradient_sums)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context, normalized over all units.

        The normalizer requires a matrix product with all units, so it is computed once per distinct context.
        """
        output_weights = self._parts(self.state[0])[2]
        keys = np.ravel_multi_index(contexts.T, (len(self.noise),) * self.n_context)
        unique_keys, context_indices = np.unique(keys, return_inverse=True)
        predicted = self._predict(
            np.column_stack(
                np.unravel_index(unique_keys, (len(self.noise),) * self.n_context)
            )
        )[1]

        log_normalizers = np.empty(len(unique_keys))
        for rows in row_slices(len(unique_keys), 8 * len(output_weights)):
            scores = predicted[rows] @ output_weights.T
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            log_normalizers[rows] = max_scores + np.log(
                np.exp(scores, out=scores).sum(axis=1), dtype=np.float64
            )
        log_probs = -log_normalizers[context_indices]
        for rows in row_slices(len(targets), 2 * self.width):
            operands = predicted.take(
                context_indices[rows], axis=0
            ), output_weights.take(targets[rows], axis=0)
            log_probs[rows] += np.einsum("ij,ij->i", *operands)
        return log_probs

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predicted embeddings, which end in a 1 for the bias."""
        input_weights, position_weights, _ = self._parts(self.state[0])
        context_vectors = input_weights.take(contexts, axis=0).reshape(
            len(contexts), len(position_weights)
        )
        predicted = np.ones((len(contexts), self.width + 1), np.float32)
        predicted[:, :-1] = context_vectors @ position_weights
        return context_vectors, predicted

    def _parts(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the input embeddings, stacked position matrices, and output embeddings with biases."""
        n_inputs = len(self.noise) * self.width
        n_outputs = len(self.noise) * (self.width + 1)
        return (
            values[:n_inputs].reshape(-1, self.width),
            values[n_inputs:-n_outputs].reshape(-1, self.width),
            values[-n_outputs:].reshape(-1, self.width + 1),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to the given ``rows`` in place, accumulating over duplicate indices.

    ``np.add.at`` is only fast on flat arrays with NumPy's built-in dtype instance, not the copy created by unpickling.
    """
    flat_indices = rows.reshape(-1, 1).astype(np.intp) * matrix.shape[1] + np.arange(
        matrix.shape[1]
    )
    np.add.at(
        matrix.ravel().view(np.float32),
        flat_indices.ravel(),
        values.ravel().view(np.float32),
    )
