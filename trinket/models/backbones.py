"""Backbones: pluggable networks that turn input tensors into feature vectors."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles, TaskContext
from pyspark.sql import SparkSession

from trinket.models.preprocessing import CROP_SIZE, RESNET_PREPROCESSING, Preprocessing

Network = Callable[[np.ndarray], np.ndarray]

# Sample each tensor at 25%, 50% and 75% of its height and width.
_PROBE_SLICE = slice(CROP_SIZE // 4, None, CROP_SIZE // 4)
NUM_PROBES = 27


@dataclass(frozen=True)
class Backbone:
    """A network that maps float32 tensors (n, 3, side, side) to vectors (n, width).

    ``load`` runs once per task and returns the network, so large weights need not be pickled.
    Set ``side`` to a divisor of 224 to average-pool the input down to that size.
    """

    name: str
    width: int
    load: Callable[[], Network]
    preprocessing: Preprocessing = RESNET_PREPROCESSING
    batch_size: int = 32
    side: int = CROP_SIZE


def _flatten(tensors: np.ndarray) -> np.ndarray:
    return tensors.reshape(len(tensors), -1)


def _summarize(tensors: np.ndarray) -> np.ndarray:
    pooling_weights = np.full(CROP_SIZE, 1 / CROP_SIZE, np.float32)
    return np.hstack(
        [
            tensors @ pooling_weights @ pooling_weights,
            _flatten(tensors[:, :, _PROBE_SLICE, _PROBE_SLICE]),
        ]
    )


# Average pooling to a 4 x 4 grid, flattened in (channel, row, column) order. Needs no weights.
GRID = Backbone("grid", 48, lambda: _flatten, side=4)

# The 8 x 8 variant, used as input to ``GridNetwork``, which learns how to combine the cells.
FINE_GRID = Backbone("fine_grid", 192, lambda: _flatten, side=8)


def identity_backbone(preprocessing: Preprocessing) -> Backbone:
    """Create a backbone that flattens the 3 x 224 x 224 input in (channel, row, column) order."""
    return Backbone(
        "tensor",
        3 * CROP_SIZE * CROP_SIZE,
        lambda: _flatten,
        preprocessing,
        batch_size=1,
    )


def summary_backbone(preprocessing: Preprocessing) -> Backbone:
    """Create a backbone that builds the full input tensor and returns a summary of it.

    The output is the three channel means followed by ``NUM_PROBES`` sampled values.
    """
    return Backbone(
        "summary", 3 + NUM_PROBES, lambda: _summarize, preprocessing, batch_size=1
    )


def onnx_backbone(
    spark: SparkSession,
    model_path: str,
    name: str,
    output_dim: int,
    preprocessing: Preprocessing = RESNET_PREPROCESSING,
) -> Backbone:
    """Create a backbone from an ONNX file, such as a headless export of ResNet-152 or ViT-Base.

    The model must accept any batch size and return the feature vectors as its first output. Spark
    sends the file to each executor once. Executors need the ``onnxruntime`` package.
    """
    spark.sparkContext.addFile(model_path)
    file_name = model_path.rpartition("/")[2]

    def load() -> Network:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = TaskContext.get().cpus()
        available = onnxruntime.get_available_providers()
        providers = [
            p
            for p in ("CUDAExecutionProvider", "CPUExecutionProvider")
            if p in available
        ]
        session = onnxruntime.InferenceSession(
            SparkFiles.get(file_name), options, providers
        )
        input_name = session.get_inputs()[0].name
        return lambda tensors: _flatten(session.run(None, {input_name: tensors})[0])

    return Backbone(name, output_dim, load, preprocessing)
