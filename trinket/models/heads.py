"""Classifier heads: small networks that turn feature vectors into class logits."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
from numpy.random import Generator

from trinket.models.backbones import GRID

Weights = dict[str, np.ndarray]

NORM_EPSILON = 1e-5

# Dropout rates during training, for a two-layer head's input and for the input to the
# output layer of either head.
INPUT_DROPOUT = 0.5
OUTPUT_DROPOUT = 0.3


@dataclass(frozen=True, eq=False)
class Head(ABC):
    """Base classifier head: a subclass-specific first layer followed by a linear output layer.

    ``categories[i]`` is the class name for logit ``i``. Weight names match the checkpoint columns.
    """

    categories: tuple[str, ...]
    weights: Weights

    WEIGHT_NAMES: ClassVar[tuple[str, ...]]
    # Weights that represent part of the backbone, and so stay frozen during warm-up.
    BACKBONE_WEIGHTS: ClassVar[tuple[str, ...]] = ()

    @classmethod
    def untrained(cls, input_dim: int, categories: Sequence[str], seed: int) -> Self:
        """Create a randomly initialised head for vectors of length ``input_dim``."""
        rng = np.random.default_rng(seed)
        first_weight, first_bias = cls._untrained_first_layer(input_dim, rng)
        arrays = (
            first_weight,
            first_bias,
            *_init_linear_layer(len(first_bias), len(categories), rng),
        )
        return cls(tuple(categories), dict(zip(cls.WEIGHT_NAMES, arrays, strict=True)))

    @property
    def width(self) -> int:
        """The input feature dimension."""
        return self.weights[self.WEIGHT_NAMES[0]].shape[-1]

    @abstractmethod
    def embed(self, inputs: np.ndarray) -> np.ndarray:
        """Apply the first layer to the inputs."""

    def output_layer(self, embeddings: np.ndarray) -> np.ndarray:
        return embeddings @ self.weights["out_weight"].T + self.weights["out_bias"]

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.output_layer(self.embed(inputs))

    @abstractmethod
    def gradients(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        dropout_rng: Generator | None = None,
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss and the forward-pass logits."""

    def flatten(self, arrays: Weights | None = None) -> np.ndarray:
        """Concatenate the weights, or arrays of the same shapes, into a new flat vector."""
        return np.concatenate(
            [(arrays or self.weights)[n].ravel() for n in self.WEIGHT_NAMES]
        )

    def flags(self, names: Collection[str]) -> np.ndarray:
        """Return a boolean mask that selects the named weights in the flat vector."""
        return self.flatten(
            {n: np.full(w.shape, n in names) for n, w in self.weights.items()}
        )

    def viewing(self, flat_weights: np.ndarray) -> Self:
        """Return a head whose weights are views of ``flat_weights`` and reflect updates to it."""
        weights, offset = {}, 0
        for name in self.WEIGHT_NAMES:
            shape = self.weights[name].shape
            size = self.weights[name].size
            weights[name] = flat_weights[offset : offset + size].reshape(shape)
            offset += size
        return type(self)(self.categories, weights)

    def in_double_precision(self) -> Self:
        return self.viewing(self.flatten().astype(np.float64))

    @classmethod
    @abstractmethod
    def _untrained_first_layer(
        cls, input_dim: int, rng: Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first layer's initial weight and bias."""

    def _output_gradients(
        self, embeddings: np.ndarray, labels: np.ndarray, dropout_rng: Generator | None
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Return the output layer's gradients, the gradient of its input, and the logits."""
        mask = _dropout_mask(embeddings, OUTPUT_DROPOUT, dropout_rng)
        embeddings = embeddings * mask
        logits = self.output_layer(embeddings)
        grad_logits = np.exp(log_softmax(logits))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        gradients = {
            "out_weight": grad_logits.T @ embeddings,
            "out_bias": grad_logits.sum(axis=0),
        }
        return gradients, grad_logits @ self.weights["out_weight"] * mask, logits


class TwoLayerHead(Head):
    """A hidden layer of ReLU units before the output layer; used on convolutional features."""

    WEIGHT_NAMES = ("hidden_weight", "hidden_bias", "out_weight", "out_bias")
    HIDDEN_UNITS = 512

    def embed(self, inputs):
        hidden = inputs @ self.weights["hidden_weight"].T
        hidden += self.weights["hidden_bias"]
        return np.maximum(hidden, 0, out=hidden)

    def gradients(self, inputs, labels, dropout_rng=None):
        inputs = inputs * _dropout_mask(inputs, INPUT_DROPOUT, dropout_rng)
        gradients, _, logits = self._hidden_gradients(inputs, labels, dropout_rng)
        return gradients, logits

    @classmethod
    def _untrained_first_layer(cls, input_dim, rng):
        return _init_linear_layer(input_dim, cls.HIDDEN_UNITS, rng)

    def _hidden_gradients(
        self, inputs: np.ndarray, labels: np.ndarray, dropout_rng: Generator | None
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Return both layers' gradients, the hidden pre-activation gradient, and the logits."""
        hidden = TwoLayerHead.embed(self, inputs)
        gradients, grad_hidden, logits = self._output_gradients(
            hidden, labels, dropout_rng
        )
        grad_hidden *= hidden > 0
        gradients.update(
            hidden_weight=grad_hidden.T @ inputs, hidden_bias=grad_hidden.sum(axis=0)
        )
        return gradients, grad_hidden, logits


class GridNetwork(TwoLayerHead):
    """A two-layer head combined with a trainable version of the grid backbone.

    Its inputs are the cell means of a finer grid. The backbone layer is initialised to average-pool
    them to a 4 x 4 grid, so it matches the grid backbone until fine-tuning updates it.
    """

    WEIGHT_NAMES = ("backbone_weight", *TwoLayerHead.WEIGHT_NAMES)
    BACKBONE_WEIGHTS = ("backbone_weight",)

    @classmethod
    def untrained(cls, input_dim, categories, seed):
        pool_size = math.isqrt(input_dim // GRID.width)
        pooling_1d = np.kron(np.eye(GRID.side), np.full(pool_size, 1 / pool_size))
        pooling_weights = np.kron(np.eye(3), np.kron(pooling_1d, pooling_1d)).astype(
            np.float32
        )
        head = TwoLayerHead.untrained(GRID.width, categories, seed)
        return cls(
            head.categories, {"backbone_weight": pooling_weights, **head.weights}
        )

    def embed(self, inputs):
        return super().embed(inputs @ self.weights["backbone_weight"].T)

    def gradients(self, inputs, labels, dropout_rng=None):
        features = inputs @ self.weights["backbone_weight"].T
        mask = _dropout_mask(features, INPUT_DROPOUT, dropout_rng)
        gradients, grad_hidden, logits = self._hidden_gradients(
            features * mask, labels, dropout_rng
        )
        gradients["backbone_weight"] = (
            grad_hidden @ self.weights["hidden_weight"] * mask
        ).T @ inputs
        return gradients, logits


class NormHead(Head):
    """Layer normalisation before the output layer; used on vision transformer features."""

    WEIGHT_NAMES = ("norm_weight", "norm_bias", "out_weight", "out_bias")

    def embed(self, inputs):
        return (
            _standardise(inputs) * self.weights["norm_weight"]
            + self.weights["norm_bias"]
        )

    def gradients(self, inputs, labels, dropout_rng=None):
        gradients, grad_embeddings, logits = self._output_gradients(
            self.embed(inputs), labels, dropout_rng
        )
        grad_scale = grad_embeddings * _standardise(inputs)
        gradients.update(
            norm_weight=grad_scale.sum(axis=0), norm_bias=grad_embeddings.sum(axis=0)
        )
        return gradients, logits

    @classmethod
    def _untrained_first_layer(cls, input_dim, rng):
        return np.ones(input_dim, np.float32), np.zeros(input_dim, np.float32)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log-probabilities per row. Numerically stable for large logits."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _standardise(inputs: np.ndarray) -> np.ndarray:
    centred = inputs - inputs.mean(axis=1, keepdims=True)
    return centred / np.sqrt(
        np.square(centred).mean(axis=1, keepdims=True) + NORM_EPSILON
    )


def _init_linear_layer(
    input_dim: int, output_dim: int, rng: Generator
) -> tuple[np.ndarray, np.ndarray]:
    bound = input_dim**-0.5
    weight, bias = (
        rng.uniform(-bound, bound, shape)
        for shape in ((output_dim, input_dim), output_dim)
    )
    return weight.astype(np.float32), bias.astype(np.float32)


def _dropout_mask(
    values: np.ndarray, rate: float, rng: Generator | None
) -> np.ndarray | float:
    if rng is None:
        return 1.0
    return (rng.random(values.shape, np.float32) >= rate) * np.float32(1 / (1 - rate))
