"""Partition a key space into ranges using splitters from a size-weighted sample.

Unlike Spark's built-in range partitioning, the splitters depend only on the data and a seed. They
are reproducible after executor loss or on another cluster, and can be reused for a second table.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    get,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, StructType

from trinket.functions.common import seeded_hash
from trinket.llm.columns import nested_literal, let

SAMPLES_PER_SPLIT = 64
MIN_SAMPLES_PER_RANGE = 512
_SAMPLING_RESOLUTION = 1 << 52


@dataclass(frozen=True)
class SplitRequest:
    """A request to split a range of total ``size`` at the quantiles in ``shares``."""

    size: float
    shares: Sequence[float]

    @classmethod
    def even(cls, size: float, num_parts: int) -> SplitRequest:
        return cls(size, [i / num_parts for i in range(1, num_parts)])

    @property
    def size_per_sample(self) -> float:
        return self.size / max(
            MIN_SAMPLES_PER_RANGE, SAMPLES_PER_SPLIT * len(self.shares)
        )


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous, zero-indexed ranges over keys composed of strings and integers.

    Each splitter has a ``key`` and an ``after`` flag that places the boundary after the key when
    true and before it otherwise.
    """

    key_type: DataType
    splitters: tuple[dict, ...] = ()

    def __len__(self) -> int:
        return len(self.splitters) + 1

    def index(self, key: Column) -> Column:
        """Return the index of the range containing ``key``."""
        search_key = struct(key.alias("key"), lit(False).alias("after"))
        return let(
            search_key,
            lambda target: self.count_splitters(lambda splitter: splitter <= target),
        )

    def count_splitters(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the splitters that satisfy ``predicate`` using binary search.

        The predicate must hold for a prefix of the splitters and for none of the rest.
        """
        splitter_type = (
            StructType().add("key", self.key_type).add("after", BooleanType())
        )
        splitters = nested_literal(list(self.splitters), ArrayType(splitter_type))
        strides = [1 << power for power in reversed(range(len(self).bit_length()))]

        def advance(count: Column, stride: Column) -> Column:
            return count + when(
                predicate(get(splitters, count + stride - 1)), stride
            ).otherwise(0)

        return aggregate(lit(strides), lit(0), advance)

    def subdivide(
        self, keys_df: DataFrame, requests: Mapping[int, SplitRequest], seed: int
    ) -> KeyRanges:
        """Split the requested ranges. ``keys_df`` must have one row per ``key``, with its ``size``.

        Keys are sampled with probability proportional to size. The sample size scales with the
        number of splits, not the data volume.
        """
        sampling_intervals = [
            requests[i].size_per_sample if i in requests else None
            for i in range(len(self))
        ]
        uniform_draw = (
            pmod(seeded_hash(seed, "key"), lit(_SAMPLING_RESOLUTION))
            / _SAMPLING_RESOLUTION
        )
        sample = struct(
            "key",
            greatest("size", "step").alias("weight"),
            expr("size >= step as is_heavy"),
        )
        samples_df = (
            keys_df.withColumn("range", self.index(col("key")))
            .withColumn(
                "step",
                nested_literal(sampling_intervals, ArrayType(DoubleType()))[
                    col("range")
                ],
            )
            .filter(uniform_draw * col("step") < col("size"))
            .groupBy("range")
            .agg(to_json(sort_array(collect_list(sample))).alias("sample"))
        )
        splitters = list(self.splitters)
        for row in sorted(samples_df.collect(), reverse=True):
            splitters[row.range : row.range] = _find_quantile_splitters(
                row, requests[row.range].shares
            )
        return KeyRanges(self.key_type, tuple(splitters))


def _find_quantile_splitters(row: Row, quantiles: Sequence[float]) -> list[dict]:
    """Return splitters placed before the sampled keys at the given weighted quantiles.

    If a selected key is heavy, it is isolated in its own range.
    """
    sample = json.loads(row.sample)
    cumulative_weights = list(accumulate(entry["weight"] for entry in sample))
    split_indices = {
        bisect_right(cumulative_weights, q * cumulative_weights[-1])
        for q in quantiles
        if 0 <= q < 1
    }
    return [
        {"key": sample[i].get("key"), "after": after}
        for i in sorted(split_indices)
        for after in ((False, True) if sample[i]["is_heavy"] else (False,))
    ]
