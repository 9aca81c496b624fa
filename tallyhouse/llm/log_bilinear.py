"""Log-bilinear language model trained with noise-contrastive estimation (NCE; Mnih and Teh, 2012).

Each context embedding is multiplied by a position-specific matrix, and the results are summed into a predicted
embedding. A symbol's logit is the dot product of that prediction with the symbol's target embedding, plus a bias.
"""

from dataclasses import dataclass

import numpy as np

CONTEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class Network:
    """Model and AdaGrad hyperparameters. Each batch of `batch_size` examples shares `noise_samples` noise samples."""

    context: int = 2
    dimensions: int = 16
    noise_samples: int = 32
    batch_size: int = 1024
    learning_rate: float = 0.2
    seed: int = 0


class LogBilinear:
    """Log-bilinear model with vocabulary size `symbols`. Its matrices are views into the flat `parameters` array."""

    def __init__(
        self, network: Network, symbols: int, parameters: np.ndarray | None = None
    ):
        self.network, self.symbols = network, symbols
        table_size = symbols * network.dimensions
        offsets = np.cumsum(
            [table_size, table_size, network.context * network.dimensions**2, symbols]
        )
        self.parameters = (
            np.zeros(offsets[-1], np.float32)
            if parameters is None
            else parameters.astype(np.float32)
        )
        *matrices, self.biases = np.split(self.parameters, offsets[:-1])
        self.inputs, self.targets, self.positions = (
            matrix.reshape(-1, network.dimensions) for matrix in matrices
        )

    @classmethod
    def untrained(cls, network: Network, frequencies: np.ndarray) -> "LogBilinear":
        """Initialise a model that predicts the unigram `frequencies` regardless of context."""
        model = cls(network, len(frequencies))
        rng = np.random.default_rng(network.seed)
        model.inputs[:] = rng.normal(0, 0.1, model.inputs.shape)
        model.positions[:] = rng.normal(
            0, len(model.positions) ** -0.5, model.positions.shape
        )
        model.biases[:] = np.log(frequencies)
        return model

    def log_probabilities(
        self, contexts: np.ndarray, target_ids: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context, normalised over the vocabulary."""
        codes = np.ravel_multi_index(contexts.T, [self.symbols] * self.network.context)
        codes, inverse = np.unique(codes, return_inverse=True)
        distinct = np.column_stack(
            np.unravel_index(codes, [self.symbols] * self.network.context)
        )
        predicted = self._embedded(distinct) @ self.positions
        logsumexp = np.empty(len(distinct), np.float32)
        for start in range(0, len(distinct), CONTEXT_BATCH_SIZE):
            logits = predicted[start : start + CONTEXT_BATCH_SIZE] @ self.targets.T
            logits += self.biases
            max_logits = logits.max(axis=1)
            logits -= max_logits[:, None]
            logsumexp[start : start + CONTEXT_BATCH_SIZE] = (
                np.log(np.exp(logits, out=logits).sum(axis=1)) + max_logits
            )
        logits = np.einsum(
            "ij,ij->i",
            predicted.take(inverse, axis=0),
            self.targets.take(target_ids, axis=0),
        )
        return logits + self.biases[target_ids] - logsumexp[inverse]

    def contrastive_gradient(
        self,
        contexts: np.ndarray,
        target_ids: np.ndarray,
        noise_ids: np.ndarray,
        log_noise: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the NCE logistic loss for each target against the shared `noise_ids`.

        `log_noise` is the log of each symbol's expected count among the noise samples.
        """
        embedded = self._embedded(contexts)
        predicted = embedded @ self.positions
        target_vectors = self.targets.take(target_ids, axis=0)
        offsets = self.biases - log_noise
        target_errors = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, target_vectors) + offsets[target_ids]
            )[:, None]
            - 1
        )
        noise_errors = _sigmoid(
            predicted @ self.targets[noise_ids].T + offsets[noise_ids]
        )
        predicted_grad = (
            target_errors * target_vectors + noise_errors @ self.targets[noise_ids]
        )

        gradient = LogBilinear(self.network, self.symbols)
        gradient.positions[:] = embedded.T @ predicted_grad
        _scatter_add_rows(
            gradient.inputs, contexts.ravel(), predicted_grad @ self.positions.T
        )
        _scatter_add_rows(gradient.targets, target_ids, target_errors * predicted)
        _scatter_add_rows(gradient.targets, noise_ids, noise_errors.T @ predicted)
        np.add.at(gradient.biases, target_ids, target_errors.ravel())
        np.add.at(gradient.biases, noise_ids, noise_errors.sum(axis=0))
        return gradient.parameters

    def _embedded(self, contexts: np.ndarray) -> np.ndarray:
        return self.inputs.take(contexts, axis=0).reshape(len(contexts), -1)


class Trainer:
    """Trains a model in place, drawing noise samples from the unigram `frequencies`."""

    def __init__(
        self, model: LogBilinear, frequencies: np.ndarray, rng: np.random.Generator
    ):
        self.model = model
        self._frequencies = frequencies
        self._random = rng
        self._log_noise = np.log(model.network.noise_samples * frequencies).astype(
            np.float32
        )
        # Initialise the AdaGrad accumulator well above 0 to keep the first updates of rare symbols small.
        self._squares = np.full_like(model.parameters, model.network.batch_size)
        self.seen = 0

    def learn(self, contexts: np.ndarray, target_ids: np.ndarray) -> None:
        """Train for one epoch over the shuffled examples."""
        network = self.model.network
        order = self._random.permutation(len(target_ids))
        starts = range(0, len(order), network.batch_size)
        noise = self._random.choice(
            self.model.symbols,
            (len(starts), network.noise_samples),
            p=self._frequencies,
        )
        for start, noise_ids in zip(starts, noise):
            batch = order[start : start + network.batch_size]
            examples = contexts.take(batch, axis=0), target_ids[batch]
            gradient = self.model.contrastive_gradient(
                *examples, noise_ids, self._log_noise
            )
            self._squares += gradient * gradient
            self.model.parameters -= (
                network.learning_rate * gradient / np.sqrt(self._squares)
            )
        self.seen += len(order)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add `values` to the rows of `matrix` at `row_indices` in place. Duplicate indices accumulate."""
    width = matrix.shape[1]
    np.add.at(
        matrix.ravel(),
        (row_indices[:, None] * width + np.arange(width)).ravel(),
        values.ravel(),
    )
