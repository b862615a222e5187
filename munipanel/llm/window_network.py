"""A small neural network that predicts a masked token from its surrounding context window.

The context embeddings are concatenated and passed through one hidden layer. The output is a
class-factored softmax: a softmax over token classes times a softmax within the token's class. This
gives a normalised distribution at a fraction of the cost of a full-vocabulary softmax. See Goodman,
"Classes for fast maximum entropy training", 2001.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. The context spans ``radius`` tokens on each side of the masked token."""

    radius: int = 2
    embedding: int = 12
    hidden: int = 24
    classes: int = 32
    class_size: int = 64

    @property
    def tokens(self) -> int:
        """The vocabulary size. Each class covers a contiguous range of token ids."""
        return self.classes * self.class_size

    @property
    def layers(self) -> dict[str, tuple[int, ...]]:
        """The shape of each layer's weights, in storage order."""
        return {
            "embeddings": (self.tokens, self.embedding),
            "hidden": (2 * self.radius * self.embedding, self.hidden),
            "hidden_bias": (self.hidden,),
            "classes": (self.hidden, self.classes),
            "class_bias": (self.classes,),
            "members": (self.classes, self.hidden, self.class_size),
            "member_bias": (self.classes, self.class_size),
        }

    def views(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight or gradient vector into per-layer views."""
        end_offsets = np.cumsum(
            [math.prod(dimensions) for dimensions in self.layers.values()]
        )
        parts = zip(
            self.layers.items(), np.split(vector, end_offsets[:-1]), strict=True
        )
        return {name: part.reshape(dimensions) for (name, dimensions), part in parts}


@dataclass(frozen=True)
class WindowNetwork:
    """A masked-token network whose weights are stored in one flat vector.

    Methods take ``contexts``, one row of context token ids per masked token, and ``targets``, the
    masked token ids. Rows must be sorted by target class.
    """

    shape: NetworkShape
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int = 0
    ) -> "WindowNetwork":
        """Initialise a network that predicts the smoothed unigram distribution of ``counts``."""
        weights = np.zeros(sum(map(math.prod, shape.layers.values())), dtype=np.float32)
        layers = shape.views(weights)
        rng = np.random.default_rng(seed)
        for name, stddev in {
            "embeddings": 0.3,
            "hidden": len(layers["hidden"]) ** -0.5,
        }.items():
            layers[name][:] = rng.normal(0, stddev, shape.layers[name])
        smoothed = counts.reshape(shape.classes, shape.class_size) + 0.5
        layers["class_bias"][:] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        layers["member_bias"][:] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        return cls(shape, weights)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context."""
        layers = self.shape.views(self.weights)
        _, hidden = self._encode(layers, contexts)
        log_probs = np.zeros(len(targets))
        for logits, labels in self._outputs(layers, hidden, targets):
            log_probs += logits[np.arange(len(labels)), labels]
            log_probs -= np.log(np.exp(logits, out=logits).sum(axis=1))
        return log_probs

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood with respect to ``weights``."""
        gradient = np.zeros_like(self.weights)
        layers = self.shape.views(self.weights)
        grads = self.shape.views(gradient)
        inputs, hidden = self._encode(layers, contexts)
        class_grad, member_grad = (
            _softmax_gradient(logits, labels)
            for logits, labels in self._outputs(layers, hidden, targets)
        )

        grads["classes"][:] = hidden.T @ class_grad
        grads["class_bias"][:] = class_grad.sum(axis=0)
        hidden_grad = class_grad @ layers["classes"].T
        for class_id, rows in self._class_rows(targets):
            grads["members"][class_id] = hidden[rows].T @ member_grad[rows]
            grads["member_bias"][class_id] = member_grad[rows].sum(axis=0)
            hidden_grad[rows] += member_grad[rows] @ layers["members"][class_id].T

        hidden_grad *= hidden > 0
        grads["hidden"][:] = inputs.T @ hidden_grad
        grads["hidden_bias"][:] = hidden_grad.sum(axis=0)
        input_grad = (hidden_grad @ layers["hidden"].T).reshape(
            -1, self.shape.embedding
        )
        context_ids = contexts.ravel()
        for dim, dim_grad in enumerate(input_grad.T):
            grads["embeddings"][:, dim] = np.bincount(
                context_ids, dim_grad, self.shape.tokens
            )
        return gradient

    def _encode(
        self, layers: dict, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        inputs = layers["embeddings"].take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = inputs @ layers["hidden"]
        hidden += layers["hidden_bias"]
        return inputs, np.maximum(hidden, 0, out=hidden)

    def _outputs(
        self, layers: dict, hidden: np.ndarray, targets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (logits, labels) for classes and members, with each row's max logit subtracted."""
        class_logits = hidden @ layers["classes"]
        class_logits += layers["class_bias"]
        member_logits = np.empty(
            (len(targets), self.shape.class_size), dtype=hidden.dtype
        )
        for class_id, rows in self._class_rows(targets):
            np.matmul(
                hidden[rows], layers["members"][class_id], out=member_logits[rows]
            )
            member_logits[rows] += layers["member_bias"][class_id]
        for logits in (class_logits, member_logits):
            logits -= logits.max(axis=1, keepdims=True)
        class_ids, member_ids = np.divmod(targets, self.shape.class_size)
        return [(class_logits, class_ids), (member_logits, member_ids)]

    def _class_rows(self, targets: np.ndarray) -> list[tuple[int, slice]]:
        class_ids = targets // self.shape.class_size
        bounds = pairwise(
            np.searchsorted(class_ids, np.arange(self.shape.classes + 1)).tolist()
        )
        return [
            (class_id, slice(*span))
            for class_id, span in enumerate(bounds)
            if span[0] < span[1]
        ]


def _softmax_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    grad = np.exp(logits, out=logits)
    grad /= grad.sum(axis=1, keepdims=True)
    grad[np.arange(len(labels)), labels] -= 1
    return grad
