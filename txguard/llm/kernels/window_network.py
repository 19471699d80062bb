"""A small feedforward network that predicts a masked word's class from its context window."""

import math
from dataclasses import dataclass

import numpy as np

from txguard.llm.kernels.arrays import lengths_to_offsets, ranges

PADDING_ID = 0
"""Input id used to pad the start and end of each text."""

_STEP_WORDS = 512
_SCORING_BATCH_SIZE = 1024
_DENSE_RATE, _EMBEDDING_RATE = 0.01, 0.02


@dataclass(frozen=True)
class Architecture:
    """Network dimensions: ``reach`` context words per side, embeddings of size ``width``, and ``hidden`` ReLU units."""

    n_inputs: int
    n_classes: int
    reach: int = 2
    width: int = 12
    hidden: int = 32

    def shapes(self) -> list[tuple[int, int]]:
        """Return the shapes of the hidden weights and biases, output weights and biases, and embeddings."""
        hidden_shapes = [(self.hidden, 2 * self.reach * self.width), (self.hidden, 1)]
        return [
            *hidden_shapes,
            (self.n_classes, self.hidden),
            (self.n_classes, 1),
            (self.n_inputs, self.width),
        ]


class WindowNetwork:
    """Stores all weights as views into one flat ``parameters`` vector, so models are easy to average across tasks."""

    def __init__(self, architecture: Architecture, parameters: np.ndarray):
        self.architecture = architecture
        self.parameters = parameters.astype(np.float32)

    @classmethod
    def untrained(
        cls, architecture: Architecture, class_priors: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialize a network that predicts the class priors regardless of context."""
        rng = np.random.default_rng(seed)
        network = cls(
            architecture,
            rng.standard_normal(sum(map(math.prod, architecture.shapes()))),
        )
        hidden_weights, hidden_bias, output_weights, output_bias, embeddings = (
            network._weights()
        )
        hidden_weights *= math.sqrt(2 / hidden_weights.shape[1])
        embeddings *= 0.3
        hidden_bias[:], output_weights[:], output_bias[:, 0] = (
            0,
            0,
            np.log(class_priors),
        )
        return network

    def log_probabilities(
        self, inputs: np.ndarray, classes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each word's class given its context."""
        weights, (padded, centers) = self._weights(), self._padded(inputs, offsets)
        contexts = self._contexts(padded, centers)
        log_probs = np.empty(len(classes), np.float32)
        for start in range(0, len(classes), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            *_, logits = _forward(weights, contexts[batch])
            target_logits = logits[classes[batch], np.arange(logits.shape[1])]
            log_probs[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def _weights(self) -> list[np.ndarray]:
        shapes = self.architecture.shapes()
        parts = np.split(
            self.parameters, lengths_to_offsets(list(map(math.prod, shapes)))[1:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def _padded(
        self, inputs: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad both ends of each text and return the padded inputs and the word positions within them."""
        radius = self.architecture.reach
        padded = np.insert(
            inputs.astype(np.int32), np.repeat(offsets, radius), PADDING_ID
        )
        return padded, ranges(
            offsets[:-1] + radius * np.arange(1, len(offsets)), np.diff(offsets)
        )

    def _contexts(self, padded: np.ndarray, centers: np.ndarray) -> np.ndarray:
        radius = self.architecture.reach
        return np.column_stack(
            [
                padded.take(centers + shift)
                for shift in range(-radius, radius + 1)
                if shift
            ]
        )


class Trainer(WindowNetwork):
    """Trains a copy of a network, using Adam for the dense layers and sparse SGD for the embeddings."""

    def __init__(self, network: WindowNetwork, lr_scale: float, seed: int):
        super().__init__(network.architecture, network.parameters)
        self._pace = lr_scale
        self._random = np.random.default_rng(seed)
        self._dense = self.parameters[: -self._weights()[-1].size]
        self._mean, self._square = np.zeros_like(self._dense), np.zeros_like(
            self._dense
        )
        self._n_steps = 0
        self.n_words = 0

    def learn(
        self, inputs: np.ndarray, classes: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Run one training pass over the texts, masking each word once in random order."""
        weights, (padded, centers) = self._weights(), self._padded(inputs, offsets)
        embeddings = weights[-1].reshape(-1)
        flat_indices = np.arange(len(embeddings)).reshape(weights[-1].shape)
        order = self._random.permutation(len(classes))
        contexts = self._contexts(padded, centers[order])
        classes = classes[order]
        for start in range(0, len(order), _STEP_WORDS):
            batch = slice(start, start + _STEP_WORDS)
            dense_grad, embedding_grad = compute_gradients(
                weights, contexts[batch], classes[batch]
            )
            embedding_grad *= self._pace * _EMBEDDING_RATE
            np.subtract.at(
                embeddings,
                flat_indices.take(contexts[batch], axis=0).ravel(),
                embedding_grad.ravel(),
            )
            self._adam_step(dense_grad / _STEP_WORDS)
        self.n_words += len(classes)

    def _adam_step(self, gradient: np.ndarray) -> None:
        self._n_steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        step_size = (
            self._pace
            * _DENSE_RATE
            * math.sqrt(1 - 0.999**self._n_steps)
            / (1 - 0.9**self._n_steps)
        )
        self._dense -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)


def compute_gradients(
    weights: list[np.ndarray], contexts: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return summed cross-entropy gradients for the flattened dense parameters and each context's embeddings."""
    embedded, hidden, errors = _forward(weights, contexts)
    np.exp(errors, out=errors)
    errors /= errors.sum(axis=0)
    errors[classes, np.arange(len(classes))] -= 1
    hidden_errors = (weights[2].T @ errors) * (hidden[:-1] > 0)
    output_grad = errors @ hidden.T
    dense_grads = (
        hidden_errors @ embedded,
        hidden_errors.sum(axis=1),
        output_grad[:, :-1],
        output_grad[:, -1],
    )
    return (
        np.concatenate([grad.ravel() for grad in dense_grads]),
        hidden_errors.T @ weights[0],
    )


def _forward(
    weights: list[np.ndarray], contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass and return the context embeddings, hidden activations and max-shifted logits.

    The embeddings have one row per example; the activations and logits have one column per example.
    The activations end with a row of ones for the bias.
    """
    hidden_weights, hidden_bias, output_weights, output_bias, embeddings = weights
    embedded = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
    hidden = np.ones((len(hidden_bias) + 1, len(contexts)), embedded.dtype)
    np.maximum(hidden_weights @ embedded.T + hidden_bias, 0, out=hidden[:-1])
    logits = np.hstack([output_weights, output_bias]) @ hidden
    logits -= logits.max(axis=0)
    return embedded, hidden, logits
