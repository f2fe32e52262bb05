"""Train a classifier head with per-epoch validation, checkpointing and metric history."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trinket.models.backbones import Backbone
from trinket.models.heads import Head, TwoLayerHead
from trinket.models.optimizers import LEARNING_RATE, Adam, Plateau
from trinket.operators import fitting
from trinket.operators.examples import ShardedExamples, get_training_classes
from trinket.operators.features import attach_vectors, get_most_common_width
from trinket.operators.training_set import attach_photo_features
from trinket.reporting import log
from trinket.sources.checkpoints import (
    Checkpoint,
    CheckpointFolder,
    EpochResult,
    TrainingState,
    derive_deterministic_id,
)
from trinket.sources.history_json import METRIC_TO_JSON_KEY
from trinket.sources.run_logs import RunLogs
from trinket.storage.location import Location
from trinket.storage.scratch import materialize
from trinket.storage.versions import VersionedFolder
from trinket.vocabulary import (
    BATCH_SIZE,
    BEST_MODEL,
    EPOCHS,
    FINAL_MODEL,
    SEED,
    SPLITS,
    TRAIN,
    TUNING_PHASE,
    WARMUP_EPOCHS,
    WARMUP_PHASE,
)

LAST_MODEL = "last_model"
REFITTED_MODEL = "refitted_model"
HISTORY_FILE = "training_history.json"
REFIT_EPOCHS = 15
ROWS_PER_SHARD = 1280


@dataclass(frozen=True)
class TrainingData:
    """Split metadata, and the same rows with one backbone's ``features`` and ``is_fallback``."""

    split_rows: DataFrame
    examples: DataFrame
    backbone: str
    width: int

    @classmethod
    def from_vectors(
        cls,
        split_rows: DataFrame,
        features: DataFrame,
        backbone: str,
        width: int | None = None,
    ) -> TrainingData:
        """Build training data from stored feature vectors.

        ``width`` defaults to the most common width. Products without a vector get a zero vector.
        """
        width = width or get_most_common_width(features, backbone)
        examples = attach_vectors(split_rows, features, backbone, width)
        return cls(split_rows, examples, backbone, width)

    @classmethod
    def from_photos(
        cls, split_rows: DataFrame, files: DataFrame, backbone: Backbone
    ) -> TrainingData:
        """Extract features from the processed photos, materialized for reuse across epochs."""
        examples = materialize(
            attach_photo_features(split_rows, files, backbone), "examples"
        )
        return cls(
            examples.select(split_rows.columns), examples, backbone.name, backbone.width
        )

    def shard(
        self, rows_per_shard: int = ROWS_PER_SHARD, classes: Sequence[str] | None = None
    ) -> ShardedExamples:
        """Shard the examples of ``classes``, which defaults to all types in the train split."""
        classes = classes or get_training_classes(self.split_rows)
        if not classes:
            raise ValueError("there are no train rows to learn from")
        return ShardedExamples(
            self.split_rows, self.examples, classes, self.width, rows_per_shard
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. ``epochs`` includes both warmup and fine-tuning.

    The first ``warmup_epochs`` use a fixed learning rate and freeze any trainable backbone layers.

    Regardless of dataset size, each shard of ``rows_per_shard`` rows is trained independently for
    an epoch and the results are averaged. Larger shards give more sequential updates, while
    smaller shards give more parallelism.
    """

    head: type[Head] = TwoLayerHead
    epochs: int = EPOCHS
    warmup_epochs: int = WARMUP_EPOCHS
    batch_size: int = BATCH_SIZE
    learning_rate: float = LEARNING_RATE
    dropout: bool = True
    seed: int = SEED
    rows_per_shard: int = ROWS_PER_SHARD

    def __post_init__(self):
        if self.rows_per_shard < 1 or self.rows_per_shard % self.batch_size:
            raise ValueError("rows_per_shard must be a positive multiple of batch_size")

    def plan(self, epoch: int, learning_rate: float) -> fitting.EpochPlan:
        is_warmup = epoch <= self.warmup_epochs
        return fitting.EpochPlan(
            epoch, learning_rate, self.batch_size, self.dropout, self.seed, is_warmup
        )


def train(
    data: TrainingData,
    output: Location,
    settings: TrainingSettings = TrainingSettings(),
    logs: RunLogs | None = None,
) -> tuple[EpochResult, ...]:
    """Train in two phases and write the best and final checkpoints and the history to ``output``.

    Every epoch is validated and checkpointed. A rerun with the same examples and settings resumes
    after the last saved epoch and gives the same result as an uninterrupted run. If ``logs`` is
    given, all model outputs and epoch metrics are logged under the checkpoints' ``run_id``.
    """
    store = CheckpointFolder(output)
    with data.shard(settings.rows_per_shard) as examples:
        checkpoint = _get_initial_checkpoint(store, examples, data.backbone, settings)
        while checkpoint.epoch < settings.epochs:
            checkpoint = _train_epoch(checkpoint, examples, settings, logs)
            if checkpoint.state.history[-1].is_best:
                store.save(BEST_MODEL, checkpoint)
            store.save(LAST_MODEL, checkpoint)
    store.save(FINAL_MODEL, checkpoint)
    _write_history(checkpoint.state.history, output)
    return checkpoint.state.history


def load_best_checkpoint(output: Location) -> Checkpoint:
    """Load a finished run's best checkpoint, or its final one if no epoch qualified as best."""
    store = CheckpointFolder(output)
    final = store.load(FINAL_MODEL)
    best = store.load(BEST_MODEL) if final.state and store.has(BEST_MODEL) else None
    # Compare fingerprints: the best checkpoint may be from an earlier or an unfinished later run.
    return best if best and best.state.fingerprint == final.state.fingerprint else final


def fit(
    data: TrainingData,
    output: Location,
    settings: TrainingSettings = TrainingSettings(),
) -> Checkpoint:
    """Fit a head on the train split only, save it and return the reloaded checkpoint.

    The learning rate decays linearly, as there is no validation accuracy to drive a scheduler.
    """
    train_only = replace(
        data, split_rows=data.split_rows.filter(col("split_name") == TRAIN)
    )
    with train_only.shard(settings.rows_per_shard) as examples:
        head = settings.head.untrained(data.width, examples.classes, settings.seed)
        optimizer = Adam.at_rest(head.flatten())
        for epoch_idx in range(settings.epochs):
            config = settings.plan(
                epoch_idx + 1,
                settings.learning_rate * (1 - epoch_idx / settings.epochs),
            )
            head, optimizer, score = fitting.train_epoch(
                examples, head, optimizer, config
            )
            log.info("Epoch %d of %d: train %s", config.epoch, settings.epochs, score)
    store = CheckpointFolder(output)
    store.save(FINAL_MODEL, Checkpoint(head, data.backbone, settings.epochs))
    return store.load(FINAL_MODEL)


def refit(
    checkpoint: Checkpoint,
    data: TrainingData,
    output: Location,
    epochs: int = REFIT_EPOCHS,
    learning_rate: float = LEARNING_RATE,
) -> list[tuple[fitting.Score, fitting.Score]]:
    """Fine-tune a saved head's output layer on new examples, one full-batch Adam step per epoch.

    Saves the result and returns the train and validation scores before and after every step.
    """
    weights = checkpoint.head.in_double_precision().flatten()
    head = checkpoint.head.viewing(weights)
    trainable_mask = head.flags(["out_weight", "out_bias"])
    optimizer, scores = Adam.at_rest(weights), []
    with data.shard(classes=head.categories) as examples:
        for epoch in range(epochs + 1):
            gradient, train_score, val_score = fitting.compute_full_gradient(
                examples, head
            )
            scores.append((train_score, val_score))
            if epoch < epochs:
                optimizer.update(weights, gradient * trainable_mask, learning_rate)
    refitted = Checkpoint(
        head,
        checkpoint.backbone,
        checkpoint.epoch + epochs,
        val_score.accuracy,
        run_id=checkpoint.run_id,
    )
    CheckpointFolder(output).save(REFITTED_MODEL, refitted)
    return scores


def _get_initial_checkpoint(
    store: CheckpointFolder,
    examples: ShardedExamples,
    backbone: str,
    settings: TrainingSettings,
) -> Checkpoint:
    # Exclude the epoch count from the fingerprint so that a finished run can be extended.
    hyperparams = astuple(replace(settings, head=settings.head.__name__, epochs=None))
    payload = json.dumps(
        [backbone, examples.classes, fitting.checksum(examples), hyperparams]
    )
    fingerprint = hashlib.sha256(payload.encode()).hexdigest()
    if store.has(LAST_MODEL):
        saved = store.load(LAST_MODEL)
        if saved.state.fingerprint == fingerprint and saved.epoch <= settings.epochs:
            log.info("Resuming after epoch %d", saved.epoch)
            return saved
        log.warning(
            "%s holds a run with other examples or settings; starting anew", store.root
        )
    head = settings.head.untrained(examples.width, examples.classes, settings.seed)
    optimizer = Adam.at_rest(head.flatten())
    scheduler = Plateau(settings.learning_rate)
    state = TrainingState(fingerprint, optimizer, scheduler)
    return Checkpoint(
        head,
        backbone,
        run_id=derive_deterministic_id(fingerprint.encode()),
        state=state,
    )


def _train_epoch(
    checkpoint: Checkpoint,
    examples: ShardedExamples,
    settings: TrainingSettings,
    logs: RunLogs | None,
) -> Checkpoint:
    state = checkpoint.state
    config = settings.plan(checkpoint.epoch + 1, state.schedule.rate)
    record_train, record_val = (
        logs and partial(logs.add_outputs, checkpoint.run_id, config.epoch, split)
        for split in SPLITS
    )
    head, optimizer, train_score = fitting.train_epoch(
        examples, checkpoint.head, state.optimizer, config, record=record_train
    )
    val_score = fitting.validate(examples, head, settings.batch_size, record=record_val)
    log.info(
        "Epoch %d of %d: train %s; val %s",
        config.epoch,
        settings.epochs,
        train_score,
        val_score,
    )

    is_tuning = config.epoch > settings.warmup_epochs
    result = EpochResult(
        epoch=config.epoch,
        phase=TUNING_PHASE if is_tuning else WARMUP_PHASE,
        train_rows=train_score.rows,
        val_rows=val_score.rows,
        train_loss=train_score.loss,
        val_loss=val_score.loss,
        train_acc=train_score.accuracy,
        val_acc=val_score.accuracy,
        learning_rate=config.rate,
        is_best=is_tuning and (val_score.accuracy or 0) > _best_accuracy(state.history),
    )
    if logs:
        logs.add_epoch(
            checkpoint.run_id,
            config.epoch,
            result.phase,
            phase_epoch=config.epoch - 1 - (settings.warmup_epochs if is_tuning else 0),
            train_loss=train_score.batch_loss,
            val_loss=val_score.batch_loss,
            train_acc=train_score.accuracy,
            val_acc=val_score.accuracy,
        )
    state = replace(
        state,
        optimizer=optimizer,
        schedule=(
            state.schedule.after(val_score.accuracy) if is_tuning else state.schedule
        ),
        history=(*state.history, result),
    )
    return replace(
        checkpoint,
        head=head,
        epoch=config.epoch,
        val_acc=val_score.accuracy,
        state=state,
    )


def _best_accuracy(history: tuple[EpochResult, ...]) -> float:
    return max((result.val_acc for result in history if result.is_best), default=0.0)


def _write_history(history: tuple[EpochResult, ...], output: Location) -> None:
    metrics = {
        key: [getattr(r, metric) for r in history]
        for metric, key in METRIC_TO_JSON_KEY.items()
    }
    document = json.dumps(
        {**metrics, "best_val_acc": _best_accuracy(history)}, indent=2
    )
    with VersionedFolder(output / "history").publish() as version:
        (version / HISTORY_FILE).write_bytes(document.encode())
