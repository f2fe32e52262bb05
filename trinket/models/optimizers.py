"""Adam optimizer and reduce-on-plateau learning rate scheduler."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Default Adam hyperparameters from Kingma and Ba (2015).
LEARNING_RATE = 0.001
BETAS = (0.9, 0.999)
EPSILON = 1e-8

# The learning rate is multiplied by LR_DECAY_FACTOR once more than PATIENCE consecutive epochs fail
# to exceed the best accuracy times MIN_IMPROVEMENT_RATIO. Reductions of MIN_LR_DELTA or less are
# skipped.
LR_DECAY_FACTOR = 0.5
PATIENCE = 2
MIN_IMPROVEMENT_RATIO = 1.0001
MIN_LR_DELTA = 1e-8


@dataclass
class Adam:
    """Adam optimizer holding first and second moment estimates for one flat weight vector."""

    mean: np.ndarray
    square: np.ndarray
    steps: int = 0

    @classmethod
    def at_rest(cls, weights: np.ndarray) -> Adam:
        return cls(np.zeros_like(weights), np.zeros_like(weights))

    def copy(self) -> Adam:
        return Adam(self.mean.copy(), self.square.copy(), self.steps)

    def update(self, weights: np.ndarray, gradient: np.ndarray, lr: float) -> None:
        """Apply one optimizer step, updating ``weights`` in place."""
        self.steps += 1
        self.mean += (1 - BETAS[0]) * (gradient - self.mean)
        self.square += (1 - BETAS[1]) * (np.square(gradient) - self.square)
        bias_correction1, bias_correction2 = (1 - beta**self.steps for beta in BETAS)
        weights -= (
            lr
            / bias_correction1
            * self.mean
            / (np.sqrt(self.square / bias_correction2) + EPSILON)
        )


class Plateau(NamedTuple):
    """Scheduler that reduces the learning rate when validation accuracy plateaus."""

    rate: float = LEARNING_RATE
    best: float = -math.inf
    bad_epochs: int = 0

    def after(self, accuracy: float | None) -> Plateau:
        """Return the state after one epoch. An accuracy of None or NaN counts as no improvement."""
        if accuracy is not None and accuracy > self.best * MIN_IMPROVEMENT_RATIO:
            return Plateau(self.rate, accuracy, 0)
        return self.after_stalling(1)

    def after_stalling(self, num_epochs: int) -> Plateau:
        """Return the state after ``num_epochs`` more epochs without improvement."""
        num_decays, bad_epochs = divmod(self.bad_epochs + num_epochs, PATIENCE + 1)
        lr = self.rate
        while num_decays and lr - lr * LR_DECAY_FACTOR > MIN_LR_DELTA:
            lr = lr * LR_DECAY_FACTOR
            num_decays = num_decays - 1
        return Plateau(lr, self.best, bad_epochs)
