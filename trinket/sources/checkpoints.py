"""Read and write classifier head checkpoints as rows of a checkpoints table."""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from trinket.functions.vectors import to_vectors
from trinket.models.heads import GridNetwork, Head, NormHead, TwoLayerHead
from trinket.models.optimizers import Adam, Plateau
from trinket.sources.tables import SCHEMAS
from trinket.storage.location import Location
from trinket.storage.versions import VersionedFolder

_FILE_NAME = "checkpoint.parquet"
_SAVED_SCHEMA = f"""
    {SCHEMAS["checkpoints"]}, backbone_weight array<array<float>>,
    adam_mean array<float>, adam_square array<float>, progress string"""


class EpochResult(NamedTuple):
    """Metrics for one training epoch."""

    epoch: int
    phase: int
    train_rows: int
    val_rows: int
    train_loss: float | None
    val_loss: float | None
    train_acc: float | None
    val_acc: float | None
    learning_rate: float
    is_best: bool


EPOCH_RESULT_SCHEMA = """
    epoch int, phase int, train_rows bigint, val_rows bigint, train_loss double, val_loss double,
    train_acc double, val_acc double, learning_rate double, is_best boolean"""


@dataclass(frozen=True)
class TrainingState:
    """The state needed, in addition to the weights, to resume training exactly.

    ``fingerprint`` identifies the examples and settings, so that only the same run is resumed.
    """

    fingerprint: str
    optimizer: Adam
    schedule: Plateau = Plateau()
    history: tuple[EpochResult, ...] = ()


@dataclass(frozen=True)
class Checkpoint:
    """A classifier head with its class names and training metadata."""

    head: Head
    backbone: str
    epoch: int = 0
    val_acc: float | None = None
    checkpoint_name: str | None = None
    checkpoint_id: int | None = None
    run_id: int | None = None
    state: TrainingState | None = None


def best_checkpoint(checkpoints: DataFrame, backbone: str) -> Checkpoint:
    """Return the backbone's checkpoint with the highest ``val_acc``, breaking ties by lowest ID."""
    candidates = checkpoints.filter(col("backbone") == backbone)
    matches = fetch_checkpoints(
        candidates.orderBy(desc("val_acc"), "checkpoint_id").limit(1)
    )
    if not matches:
        raise LookupError(f"there is no checkpoint for the backbone {backbone!r}")
    return matches[0]


def fetch_checkpoints(checkpoints: DataFrame) -> list[Checkpoint]:
    """Collect a small checkpoints DataFrame to the driver as ``Checkpoint`` objects."""
    table = checkpoints.toArrow()
    rows = (
        dict(zip(table.column_names, map(_from_arrow_scalar, cells)))
        for cells in zip(*table.columns)
    )
    return [_checkpoint_from_row(row) for row in rows]


def derive_deterministic_id(content: bytes) -> int:
    """Hash ``content`` to a non-negative 64-bit ID that is stable across reruns."""
    return int.from_bytes(hashlib.sha256(content).digest()[:8]) >> 1


class CheckpointFolder:
    """A directory of named checkpoints. Saving atomically replaces the one with the same name."""

    def __init__(self, root: Location):
        self.root = root
        self._folders: dict[str, VersionedFolder] = {}

    def save(self, name: str, checkpoint: Checkpoint) -> None:
        """Save with a deterministic checkpoint ID, deriving a missing run ID from the weights."""
        run_id = checkpoint.run_id
        if run_id is None:
            run_id = derive_deterministic_id(checkpoint.head.flatten().tobytes())
        checkpoint_id = derive_deterministic_id(
            f"{run_id} {name} {checkpoint.epoch}".encode()
        )
        named_checkpoint = replace(
            checkpoint, checkpoint_name=name, checkpoint_id=checkpoint_id, run_id=run_id
        )
        # A head is a few megabytes and already in memory, so write it without a Spark job.
        buffer = pa.BufferOutputStream()
        pq.write_table(_to_arrow_table(named_checkpoint), buffer, use_dictionary=False)
        with self._folder(name).publish() as version:
            (version / _FILE_NAME).write_bytes(buffer.getvalue().to_pybytes())

    def has(self, name: str) -> bool:
        return self._folder(name).find_current() is not None

    def table(self, name: str) -> DataFrame:
        """Read a checkpoint as one row with the checkpoints schema plus its training state."""
        path = self._folder(name).current() / _FILE_NAME
        return self.root.spark.read.schema(_SAVED_SCHEMA).parquet(path.path)

    def load(self, name: str) -> Checkpoint:
        return fetch_checkpoints(self.table(name))[0]

    def _folder(self, name: str) -> VersionedFolder:
        return self._folders.setdefault(name, VersionedFolder(self.root / name))


def _from_arrow_scalar(cell: pa.Scalar):
    """Convert an Arrow scalar to Python, using NumPy for weights to avoid per-element objects."""
    if (
        not cell.is_valid
        or not pa.types.is_list(cell.type)
        or cell.values.type == pa.string()
    ):
        return cell.as_py()
    values = cell.values.to_numpy(zero_copy_only=False)
    return np.stack(values) if values.dtype == object else values


def _checkpoint_from_row(row: dict) -> Checkpoint:
    head_classes = (GridNetwork, TwoLayerHead, NormHead)
    head_class = next(
        cls
        for cls in head_classes
        if all(row.get(name) is not None for name in cls.WEIGHT_NAMES)
    )
    weights = {
        name: np.array(row[name], np.float32) for name in head_class.WEIGHT_NAMES
    }
    return Checkpoint(
        head=head_class(tuple(row["categories"]), weights),
        backbone=row["backbone"],
        epoch=row["epoch"],
        val_acc=row["val_acc"],
        checkpoint_name=row["checkpoint_name"],
        checkpoint_id=row["checkpoint_id"],
        run_id=row["run_id"],
        state=_state_from_row(row) if row.get("progress") else None,
    )


def _state_from_row(row: dict) -> TrainingState:
    progress = json.loads(row["progress"])
    first_moment, second_moment = (
        np.array(row[name], np.float32) for name in ("adam_mean", "adam_square")
    )
    return TrainingState(
        fingerprint=progress["fingerprint"],
        optimizer=Adam(first_moment, second_moment, progress["adam_steps"]),
        schedule=Plateau(**progress["schedule"]),
        history=tuple(EpochResult(**result) for result in progress["history"]),
    )


def _to_arrow_table(checkpoint: Checkpoint) -> pa.Table:
    head, state = checkpoint.head, checkpoint.state
    columns = {
        "checkpoint_id": pa.array([checkpoint.checkpoint_id], pa.int64()),
        "run_id": pa.array([checkpoint.run_id], pa.int64()),
        "checkpoint_name": pa.array([checkpoint.checkpoint_name]),
        "backbone": pa.array([checkpoint.backbone]),
        "epoch": pa.array([checkpoint.epoch], pa.int32()),
        "val_acc": pa.array([checkpoint.val_acc], pa.float64()),
        "num_classes": pa.array([len(head.categories)], pa.int32()),
        "categories": pa.array([head.categories], pa.list_(pa.string())),
        **{name: _to_single_row_array(weight) for name, weight in head.weights.items()},
    }
    if state:
        progress = {
            "fingerprint": state.fingerprint,
            "adam_steps": state.optimizer.steps,
            "schedule": state.schedule._asdict(),
            "history": [result._asdict() for result in state.history],
        }
        columns["adam_mean"] = _to_single_row_array(state.optimizer.mean)
        columns["adam_square"] = _to_single_row_array(state.optimizer.square)
        columns["progress"] = pa.array([json.dumps(progress)])
    return pa.table(columns)


def _to_single_row_array(values: np.ndarray) -> pa.Array:
    """Wrap a vector or matrix in a single-row Arrow array."""
    values = values.astype(np.float32)
    items = pa.array(values) if values.ndim == 1 else to_vectors(values)
    return pa.ListArray.from_arrays([0, len(values)], items)
