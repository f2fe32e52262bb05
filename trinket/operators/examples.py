"""Training examples, partitioned into shards and cached on the executors across epochs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, posexplode, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trinket.functions.common import seeded_hash, integer_divide
from trinket.functions.vectors import to_matrix, to_vectors
from trinket.operators.split import split_count_aggregates
from trinket.scaling.ordering import with_positions
from trinket.storage.scratch import checkpoint
from trinket.vocabulary import SPLITS, TRAIN, VAL

# Launching a task costs about as much as training on a shard, so each task processes several
# shards and sums their results locally. Tasks run in waves of one per core, with at least
# MIN_TASKS per wave in case the cluster scales up. A task is full once it reaches both
# FULL_TASK_SHARDS shards and FULL_TASK_BYTES bytes of input.
MIN_TASKS = 8
FULL_TASK_SHARDS = 32
FULL_TASK_BYTES = 32 << 20

# Maximum number of partial results merged at each node of the tree aggregation.
FAN_IN = 32
_MAX_FETCHED_BYTES = 1 << 20

_PACKED = "split_name string, shard bigint, inputs binary, labels binary, products array<string>"
_PARTIAL = "part bigint, values binary"
_RESULT = f"""
    {_PARTIAL}, first_sample bigint,
    product_id array<string>, label_idx array<int>, logits array<array<float>>"""


class Shard(NamedTuple):
    """A subset of one split, stored as a feature matrix and class indexes."""

    number: int
    is_train: bool
    inputs: np.ndarray
    labels: np.ndarray


class ShardResult(NamedTuple):
    """Values to sum across shards, with an optional row ``order`` and ``logits`` in that order."""

    values: np.ndarray
    order: np.ndarray | None = None
    logits: np.ndarray | None = None


# Callback for the outputs of a pass: ``sample_no``, ``product_id``, ``label_idx`` and ``logits``.
Recorder = Callable[[DataFrame], None]


def get_training_classes(split_rows: DataFrame) -> list[str]:
    """Return the distinct article types in the training split, sorted by code point.

    A classification head has one row per class.
    """
    types = (
        split_rows.where(col("split_name") == TRAIN).select("article_type").distinct()
    )
    return sorted(row.article_type for row in types.collect())


class ShardedExamples:
    """Examples packed as matrices of ``rows_per_shard`` rows. Use as a context manager.

    ``split_rows`` must have a unique ``row_no``, plus ``split_name`` and ``article_type``; rows
    whose type is not in ``classes`` are excluded. ``examples`` must also have ``product_id`` and
    valid ``features``. Training rows are shuffled deterministically and validation rows are ordered
    by ``row_no``, then consecutive rows are grouped into shards. This makes results reproducible on
    any cluster and allows a lost shard to be recomputed exactly.
    """

    def __init__(
        self,
        split_rows: DataFrame,
        examples: DataFrame,
        classes: Sequence[str],
        width: int,
        rows_per_shard: int,
    ):
        self.classes = tuple(classes)
        self.width = width
        self._rows_per_shard = rows_per_shard
        is_train = col("split_name") == TRAIN
        included = split_rows.where(col("article_type").isin(*classes)).select(
            "row_no", "split_name"
        )
        sort_keys = [when(is_train, seeded_hash(0, "row_no")), "row_no"]
        positions = with_positions(included, ["split_name"], sort_keys).select(
            "row_no", "position"
        )

        split_sizes = included.agg(*split_count_aggregates()).first()
        self.shards = {
            name: math.ceil(size / rows_per_shard)
            for name, size in zip(SPLITS, split_sizes)
        }
        max_shards = max(*self.shards.values(), 1)
        parallelism = max(
            examples.sparkSession.sparkContext.defaultParallelism, MIN_TASKS
        )
        shard_bytes = rows_per_shard * max(width, 1) * np.float32().nbytes
        shards_per_task = max(FULL_TASK_SHARDS, FULL_TASK_BYTES // shard_bytes)
        self._tasks = min(
            max_shards,
            parallelism * math.ceil(max_shards / (parallelism * shards_per_task)),
        )
        # Packing streams rows in and shards out at the same time, so its tasks are kept short.
        num_partitions = self._tasks * math.ceil(
            max_shards / (self._tasks * FULL_TASK_SHARDS)
        )
        # Spark estimates an array's size as one element, so without the merge hint it would
        # broadcast all the feature vectors.
        self._packed = (
            examples.select(
                "row_no", "split_name", "product_id", "article_type", "features"
            )
            .join(positions.hint("merge"), "row_no")
            .withColumn("shard", integer_divide("position", rows_per_shard))
            .repartitionById(
                num_partitions, (col("shard") % num_partitions).cast("int")
            )
            .sortWithinPartitions("split_name", "position")
            .mapInArrow(_make_shard_packer(self.classes, width), _PACKED)
        )

    def __enter__(self) -> ShardedExamples:
        self._packed = checkpoint(self._packed).coalesce(self._tasks).persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._packed.unpersist()

    def total(
        self,
        shard_fn: Callable[[Shard], ShardResult],
        split: str | None = None,
        record: Recorder | None = None,
    ) -> np.ndarray:
        """Apply ``shard_fn`` to each shard of ``split`` (default: both) and sum the values.

        ``shard_fn`` must return zeros for an empty shard. Values are summed on the executors, first
        within each task and then by tree aggregation in a fixed order, until the partial sums are
        small enough to collect.
        """
        empty_shard = Shard(
            0, True, np.zeros((0, self.width), np.float32), np.zeros(0, np.int32)
        )
        zeros = shard_fn(empty_shard).values
        shards = (
            self._packed.where(col("split_name") == split) if split else self._packed
        )
        runner = _make_shard_runner(
            shard_fn, self.width, self._rows_per_shard, shows=record is not None
        )
        if record is None:
            return self._add_up(
                shards.drop("products").mapInArrow(runner, _RESULT), zeros
            )

        results = shards.mapInArrow(runner, _RESULT).persist()
        try:
            exploded = posexplode(arrays_zip("product_id", "label_idx", "logits"))
            outputs = results.select("first_sample", exploded)
            record(outputs.select(expr("first_sample + pos AS sample_no"), "col.*"))
            return self._add_up(results, zeros)
        finally:
            results.unpersist()

    def _add_up(self, results: DataFrame, zeros: np.ndarray) -> np.ndarray:
        collect_limit = min(max(_MAX_FETCHED_BYTES // zeros.nbytes, 1), FAN_IN)
        partials = results.where("part is not null").select("part", "values")
        num_partitions = self._tasks
        while num_partitions > collect_limit:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            grouped = partials.repartitionById(
                num_partitions, integer_divide("part", FAN_IN).cast("int")
            )
            partials = grouped.sortWithinPartitions("part").mapInArrow(
                _merge_partial_sums, _PARTIAL
            )
        return zeros + _sum_partials(partials.toArrow().to_batches()).rounded()


class _CompensatedSum:
    """A running vector sum that tracks its rounding error (Knuth's two-sum).

    Accumulating at twice the result's precision keeps the result independent of how shards are
    assigned to tasks.
    """

    def __init__(self):
        self._total = self._error = np.float64(0)

    def add(self, values: np.ndarray) -> None:
        total = self._total + values
        with np.errstate(invalid="ignore"):
            delta = total - self._total
            self._error += (self._total - (total - delta)) + (values - delta)
        self._total = total

    def terms(self) -> list[np.ndarray]:
        """Return the total and its error term, or an empty list if nothing was added."""
        if not self._total.ndim:
            return []
        return [self._total, np.where(np.isfinite(self._total), self._error, 0)]

    def rounded(self) -> np.ndarray | int:
        return sum(self.terms())


def _make_shard_packer(classes: tuple[str, ...], width: int) -> Callable:
    def slice_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            is_val = pc.equal(batch["split_name"], VAL).to_numpy(zero_copy_only=False)
            keys = 2 * batch["shard"].to_numpy() + is_val
            bounds = [0, *np.flatnonzero(np.diff(keys)) + 1, len(keys)]
            for start, stop in zip(bounds, bounds[1:]):
                yield keys[start], batch[start:stop]

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class_names = pa.array(classes, pa.string())
        for _, chunks in groupby(slice_by_shard(batches), lambda item: item[0]):
            rows = pa.concat_batches(chunk for _, chunk in chunks)
            packed = {
                "split_name": rows["split_name"][:1],
                "shard": rows["shard"][:1],
                "inputs": [to_matrix(rows["features"], width).tobytes()],
                "labels": [
                    pc.index_in(rows["article_type"], class_names).to_numpy().tobytes()
                ],
                "products": _to_single_list_array(rows["product_id"]),
            }
            yield pa.record_batch(packed)

    return pack_shards


def _make_shard_runner(
    shard_fn: Callable[[Shard], ShardResult],
    width: int,
    rows_per_shard: int,
    shows: bool,
) -> Callable:
    """Build a ``mapInArrow`` function that applies ``shard_fn`` and yields the task's partial sum.

    If ``shows`` is true, it also yields one row of per-sample outputs for each shard.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RESULT))

    def make_row(**fields) -> pa.RecordBatch:
        return pa.record_batch(
            [fields.get(name, [None]) for name in schema.names], schema=schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = _CompensatedSum()
        for row in _iter_rows(batches):
            shard_no = row["shard"].as_py()
            inputs = np.frombuffer(row["inputs"].as_py(), np.float32).reshape(-1, width)
            labels = np.frombuffer(row["labels"].as_py(), np.int32)
            result = shard_fn(
                Shard(shard_no, row["split_name"].as_py() == TRAIN, inputs, labels)
            )
            total.add(result.values)
            if shows:
                yield make_row(
                    first_sample=[shard_no * rows_per_shard],
                    product_id=_to_single_list_array(
                        row["products"].values.take(result.order)
                    ),
                    label_idx=[labels[result.order]],
                    logits=_to_single_list_array(
                        to_vectors(result.logits.astype(np.float32))
                    ),
                )
        for term in total.terms():
            yield make_row(**_serialize_partial_sum(term))

    return process_partition


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        yield from (dict(zip(batch.column_names, row)) for row in zip(*batch.columns))


def _to_single_list_array(items: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(items)], items)


def _serialize_partial_sum(values: np.ndarray) -> dict[str, list]:
    partition_id = TaskContext.get().partitionId()
    return {"part": [partition_id], "values": [values.tobytes()]}


def _sum_partials(batches: Iterable[pa.RecordBatch]) -> _CompensatedSum:
    total = _CompensatedSum()
    for partial in (value for batch in batches for value in batch["values"]):
        total.add(np.frombuffer(partial.as_buffer()))
    return total


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for term in _sum_partials(batches).terms():
        yield pa.record_batch(_serialize_partial_sum(term))
