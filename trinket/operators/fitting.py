"""Single passes over sharded examples: a training epoch, an evaluation or a full gradient.

An epoch follows the model averaging of McDonald, Hall and Mann (2010): every shard starts from the
same weights and runs mini-batch updates over its own rows, and the results are averaged, weighted
by row count. Shards have a fixed size, so the number of sequential updates per epoch does not
depend on the dataset size, and more data reduces the variance of the average.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from trinket.models.heads import Head, log_softmax
from trinket.models.optimizers import Adam
from trinket.operators.examples import ShardResult, Recorder, Shard, ShardedExamples
from trinket.vocabulary import BATCH_SIZE, TRAIN, VAL

_SCORED_AT_ONCE = 1024
_TALLY_SIZE = 5


class Score(NamedTuple):
    """Mean cross-entropy loss and accuracy in percent. Metrics are None if there are no rows.

    ``batch_loss`` is the unweighted mean of per-batch mean losses, as reported in the epoch log.
    """

    rows: int
    loss: float | None = None
    accuracy: float | None = None
    batch_loss: float | None = None

    @classmethod
    def of(cls, totals: np.ndarray) -> Score:
        rows, loss, correct, batches, batch_loss = totals.tolist()
        if not rows:
            return cls(0)
        return cls(int(rows), loss / rows, 100 * correct / rows, batch_loss / batches)

    def __str__(self) -> str:
        return (
            f"loss {self.loss:.4f}, {self.accuracy:.2f}% right"
            if self.rows
            else "no rows"
        )


class EpochPlan(NamedTuple):
    """Settings for one epoch. ``seed`` and ``epoch`` determine the shuffling and dropout."""

    epoch: int
    rate: float
    batch_size: int
    dropout: bool
    seed: int
    is_backbone_frozen: bool


def train_epoch(
    examples: ShardedExamples,
    head: Head,
    optimizer: Adam,
    plan: EpochPlan,
    record: Recorder | None = None,
) -> tuple[Head, Adam, Score]:
    """Train for one epoch. The score and recorded logits are from before each batch's update."""
    totals = examples.total(
        lambda shard: _train_shard(shard, head, optimizer, plan), TRAIN, record
    )
    score = Score.of(totals[:_TALLY_SIZE])
    if not score.rows:
        return head, optimizer, score
    averages = totals[_TALLY_SIZE:] / score.rows
    weights, first_moment, second_moment = np.split(averages[1:].astype(np.float32), 3)
    return (
        head.viewing(weights),
        Adam(first_moment, second_moment, round(averages[0])),
        score,
    )


def validate(
    examples: ShardedExamples,
    head: Head,
    batch_size: int = BATCH_SIZE,
    record: Recorder | None = None,
) -> Score:
    """Score the validation rows, in double precision and without dropout."""
    totals = examples.total(
        lambda shard: _score_shard(shard, head, batch_size), VAL, record
    )
    return Score.of(totals)


def compute_full_gradient(
    examples: ShardedExamples, head: Head
) -> tuple[np.ndarray, Score, Score]:
    """Return the flat gradient of the mean training loss, and the train and validation scores."""
    totals = examples.total(
        lambda shard: ShardResult(_compute_shard_gradient(shard, head))
    )
    train_totals, val_totals, gradient = np.split(
        totals, [_TALLY_SIZE, 2 * _TALLY_SIZE]
    )
    return (
        gradient / max(train_totals[0], 1),
        Score.of(train_totals),
        Score.of(val_totals),
    )


def checksum(examples: ShardedExamples) -> list[int]:
    """Sum the per-shard CRC32 checksums of the inputs and of the labels to detect data changes."""

    def shard_checksum(shard: Shard) -> ShardResult:
        arrays = (shard.inputs, shard.labels)
        return ShardResult(np.array([zlib.crc32(array.tobytes()) for array in arrays]))

    return [int(value) for value in examples.total(shard_checksum)]


def _train_shard(
    shard: Shard, head: Head, optimizer: Adam, plan: EpochPlan
) -> ShardResult:
    weights = head.flatten()
    optimizer = optimizer.copy()
    head = head.viewing(weights)
    rng = np.random.default_rng([plan.seed, plan.epoch, shard.number])
    order = rng.permutation(len(shard.labels))
    frozen = head.BACKBONE_WEIGHTS if plan.is_backbone_frozen else ()
    logits = np.empty((len(order), len(head.categories)))
    for start in range(0, len(order), plan.batch_size):
        batch = slice(start, start + plan.batch_size)
        inputs = shard.inputs[order[batch]]
        labels = shard.labels[order[batch]]
        gradients, logits[batch] = head.gradients(
            inputs, labels, rng if plan.dropout else None
        )
        for name in frozen:
            gradients[name].fill(0)
        optimizer.update(weights, head.flatten(gradients), plan.rate)
    totals = _compute_score_totals(logits, shard.labels[order], plan.batch_size)
    state = np.concatenate(
        [[optimizer.steps], weights, optimizer.mean, optimizer.square]
    )
    return ShardResult(np.concatenate([totals, len(order) * state]), order, logits)


def _score_shard(shard: Shard, head: Head, batch_size: int = BATCH_SIZE) -> ShardResult:
    head = head.in_double_precision()
    logits = np.empty((len(shard.labels), len(head.categories)))
    for chunk, inputs in _pieces(shard):
        logits[chunk] = head.logits(inputs)
    return ShardResult(
        _compute_score_totals(logits, shard.labels, batch_size),
        np.arange(len(logits)),
        logits,
    )


def _compute_shard_gradient(shard: Shard, head: Head) -> np.ndarray:
    head = head.in_double_precision()
    zero_totals = np.zeros(_TALLY_SIZE)
    gradient = np.zeros_like(head.flatten())
    if not shard.is_train:
        return np.concatenate([zero_totals, _score_shard(shard, head).values, gradient])
    logits = np.empty((len(shard.labels), len(head.categories)))
    for chunk, inputs in _pieces(shard):
        gradients, logits[chunk] = head.gradients(inputs, shard.labels[chunk])
        gradient += len(inputs) * head.flatten(gradients)
    return np.concatenate(
        [_compute_score_totals(logits, shard.labels, BATCH_SIZE), zero_totals, gradient]
    )


def _compute_score_totals(
    logits: np.ndarray, labels: np.ndarray, batch_size: int
) -> np.ndarray:
    """Compute the partial aggregates that are summed across shards to build a ``Score``."""
    indices = np.arange(len(labels))
    losses = -log_softmax(logits)[indices, labels]
    batch_losses = np.bincount(indices // batch_size, losses) / np.bincount(
        indices // batch_size
    )
    correct = np.count_nonzero(logits.argmax(axis=1) == labels)
    return np.array(
        [len(indices), losses.sum(), correct, len(batch_losses), batch_losses.sum()]
    )


def _pieces(shard: Shard) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(shard.labels), _SCORED_AT_ONCE):
        chunk = slice(start, start + _SCORED_AT_ONCE)
        yield chunk, shard.inputs[chunk].astype(np.float64)
