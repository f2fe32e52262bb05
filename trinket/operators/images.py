"""Decode photos and convert them to input tensors and feature vectors without a shuffle.

Decoding runs in the JVM, and the remaining steps run in NumPy within the same task. Each tensor is
600 KB, so backbones reduce it inside the Python worker unless the caller requests the full tensor.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, spark_partition_id

from trinket.functions.common import evaluate_once
from trinket.functions.decode import decode_photo
from trinket.functions.vectors import elements, to_struct, to_vectors
from trinket.models.backbones import (
    NUM_PROBES,
    Backbone,
    Network,
    summary_backbone,
    identity_backbone,
)
from trinket.models.preprocessing import PhotoBatch, Preprocessing, ImagePreprocessor

CHANNEL_MEANS = ("mean_r", "mean_g", "mean_b")
GEOMETRY = ("resized_width", "resized_height", "crop_left", "crop_top")

_RESULT_BATCH_VALUES = 1 << 22
# Small photos are batched together, up to this many pixel or tensor values per batch.
_MAX_STACK_VALUES = 1 << 18


def repartition_if_skewed(files: DataFrame) -> DataFrame:
    """Repartition the input if it is skewed or has no more partitions than there are cores.

    Use on rows read directly from files, before per-photo processing. Spark packs the largest files
    into the same partitions, so one can hold most of the photos even when there are many partitions.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() > cores:
        partition_counts = (
            files.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        max_rows, total_rows = partition_counts.agg(
            F.max("count"), F.sum("count")
        ).first()
        if not total_rows or max_rows * cores <= total_rows:
            return files
    return files.repartition(cores, "file_path")


def describe_photos(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``is_readable``, the photo's dimensions and colour statistics."""
    photo = evaluate_once(decode_photo(files.sparkSession, "file_bytes"))
    decoded = files.withColumn("_photo", photo)
    return decoded.select(
        *files.drop("file_bytes").columns,
        isnotnull("_photo.width").alias("is_readable"),
        "_photo.width",
        "_photo.height",
        *elements("_photo.means", CHANNEL_MEANS),
        "_photo.centre_rgb",
    )


def encode_photos(
    files: DataFrame, backbone: Backbone, fallback: bool = True
) -> DataFrame:
    """Replace ``file_bytes`` with the backbone's ``features`` and the crop ``geometry``.

    If the bytes are null or cannot be fully decoded, ``is_fallback`` is set and a black placeholder
    image is used. With ``fallback=False``, those rows skip the backbone and get null results.
    """

    @arrow_udf("is_fallback boolean, geometry array<int>, features array<float>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = backbone.load()
        chunk_size = max(_RESULT_BATCH_VALUES // backbone.width, backbone.batch_size)
        for photos in batches:
            for start in range(0, len(photos), chunk_size):
                yield _encode_batch(
                    photos.slice(start, chunk_size), backbone, network, fallback
                )

    encoded = evaluate_once(encode(decode_photo(files.sparkSession, "file_bytes")))
    other_cols = files.drop("file_bytes").columns
    return files.select(*other_cols, encoded.alias("_encoded")).select(
        *other_cols, "_encoded.*"
    )


def with_tensors(files: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    """Like ``encode_photos``, but return each full 3 x 224 x 224 ``tensor`` as a flat array."""
    return encode_photos(files, identity_backbone(preprocessing)).withColumnRenamed(
        "features", "tensor"
    )


def summarize_tensors(files: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    """Like ``with_tensors``, but return only each tensor's geometry, channel means and ``probes``."""
    return encode_photos(files, summary_backbone(preprocessing)).select(
        *files.drop("file_bytes").columns,
        "is_fallback",
        *elements("geometry", GEOMETRY),
        *elements(col("features").cast("array<double>"), CHANNEL_MEANS),
        F.slice("features", -NUM_PROBES, NUM_PROBES).alias("probes"),
    )


def _encode_batch(
    photos: pa.StructArray, backbone: Backbone, network: Network, fallback: bool
) -> pa.StructArray:
    should_encode = photos.is_valid().to_numpy(zero_copy_only=False) | fallback
    preprocessor = ImagePreprocessor(backbone.preprocessing, backbone.side)
    shape = (3, backbone.side, backbone.side)
    batches_per_chunk = max(
        _MAX_STACK_VALUES // (backbone.batch_size * math.prod(shape)), 1
    )
    geometry = [np.empty((0, 4), np.int32)]
    vectors = [np.empty((0, backbone.width), np.float32)]
    for rows in batched(
        np.flatnonzero(should_encode).tolist(), batches_per_chunk * backbone.batch_size
    ):
        tensors = np.empty((len(rows), *shape), np.float32)
        geometry.append(np.empty((len(rows), 4), np.int32))
        for indices, photo_batch in _stack_by_size(photos, np.array(rows)):
            tensors[indices], geometry[-1][indices] = preprocessor.make(photo_batch)
        for start in range(0, len(rows), backbone.batch_size):
            vectors.append(
                _run_backbone(
                    backbone, network, tensors[start : start + backbone.batch_size]
                )
            )
    indices = pa.array(np.cumsum(should_encode) - 1, mask=~should_encode)
    return to_struct(
        is_fallback=photos.is_null(),
        geometry=to_vectors(np.concatenate(geometry)).take(indices),
        features=to_vectors(np.concatenate(vectors)).take(indices),
    )


def _run_backbone(
    backbone: Backbone, network: Network, tensors: np.ndarray
) -> np.ndarray:
    vectors = np.array(network(tensors), np.float32)
    if vectors.shape != (len(tensors), backbone.width):
        raise ValueError(
            f"backbone {backbone.name!r} should give {len(tensors)} vectors of width "
            f"{backbone.width}, but gave the shape {vectors.shape}"
        )
    return vectors


def _stack_by_size(
    photos: pa.StructArray, rows: np.ndarray
) -> Iterator[tuple[list[int], PhotoBatch]]:
    """Yield same-size photo batches with their indices into ``rows``. Nulls become a black image."""
    widths, heights, *_, boxes, pixel_data = photos.flatten()
    sizes = (
        field.take(rows).fill_null(0).to_numpy().tolist()
        for field in (widths, heights, boxes)
    )
    indices_by_size = defaultdict(list)
    for index, size in enumerate(zip(*sizes)):
        indices_by_size[size].append(index)

    for (width, height, box), indices in indices_by_size.items():
        if not width:
            yield indices, PhotoBatch(2, 2, 1, np.zeros((1, 2, 2, 3), np.uint8))
            continue
        for chunk in map(
            list, batched(indices, max(_MAX_STACK_VALUES // (3 * width * height), 1))
        ):
            buffers = [pixel_data[row].as_buffer() for row in rows[chunk].tolist()]
            # A large photo gets its own batch, so its buffer is used without copying.
            rgb = b"".join(buffers) if len(chunk) > 1 else buffers[0]
            pixels = np.frombuffer(rgb, np.uint8).reshape(
                len(chunk), -1, -(-width // box), 3
            )
            yield chunk, PhotoBatch(width, height, box, pixels)
