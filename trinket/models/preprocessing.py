"""Convert decoded photos into model input tensors."""

from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np

CROP_SIZE = 224

_RESIZE_CACHE_SIZE = 32


class PhotoBatch(NamedTuple):
    """A batch of equal-sized photos.

    ``pixels`` has shape (n, rows, columns, 3), downsampled by averaging ``box`` x ``box`` blocks.
    """

    width: int
    height: int
    box: int
    pixels: np.ndarray


@dataclass(frozen=True)
class Preprocessing:
    """Resize the shorter side, crop the centre, scale to 0..1 and standardise each channel."""

    shorter_side: int
    mean: tuple[float, float, float]
    deviation: tuple[float, float, float]

    def geometry(self, width: int, height: int) -> tuple[int, int, int, int]:
        """Return the resized width and height, and the left and top offsets of the crop."""
        resized = [
            side * self.shorter_side // min(width, height) for side in (width, height)
        ]
        return (*resized, *(round((side - CROP_SIZE) / 2) for side in resized))


class ImagePreprocessor:
    """Applies a ``Preprocessing`` to batches of photos, caching resampling weights by size.

    Each axis is resized and cropped in one matrix multiplication, so only pixels inside the crop
    are computed. With a ``side`` below 224, the output is average-pooled to that size. Pooling is
    fused into the same matrices, which avoids building the full tensor.
    """

    def __init__(self, preprocessing: Preprocessing, side: int = CROP_SIZE):
        self._preprocessing = preprocessing
        self._resampling = lru_cache(_RESIZE_CACHE_SIZE)(
            partial(_resampling, side=side)
        )
        self._mean, self._deviation = (
            255 * np.float32(values).reshape(3, 1, 1)
            for values in (preprocessing.mean, preprocessing.deviation)
        )

    def make(self, photos: PhotoBatch) -> tuple[np.ndarray, tuple[int, int, int, int]]:
        """Return the input tensors (n, 3, side, side) and their shared resize and crop geometry.

        Each photo is multiplied separately, so its tensor does not depend on the rest of the batch.
        """
        width, height, box, pixels = photos
        geometry = new_width, new_height, left, top = self._preprocessing.geometry(
            width, height
        )
        row_slice, row_weights = self._resampling(height, new_height, top, box)
        column_slice, column_weights = self._resampling(width, new_width, left, box)
        channels = (
            pixels[:, row_slice, column_slice]
            .transpose(0, 3, 1, 2)
            .astype(np.float32, order="C")
        )
        # The weights sum to one, so it is safe to standardise between the two multiplications.
        standardised = (channels @ column_weights.T - self._mean) / self._deviation
        return row_weights @ standardised, geometry


def _resampling(
    size: int, resized: int, start: int, box: int, side: int
) -> tuple[slice, np.ndarray]:
    """Return the source pixel slice and bilinear weights for the crop along one axis.

    Each target pixel is a weighted mean under a triangle filter centred on it. When downsampling,
    the filter's support grows with the scale to prevent aliasing.
    """
    scale = size / box / resized
    stored_size = -(-size // box)
    support = max(scale, 1.0)
    centres = (np.arange(start, start + CROP_SIZE) + 0.5) * scale - 0.5
    src_start = max(int(centres[0] - support), 0)
    src_stop = min(int(centres[-1] + support) + 1, stored_size)
    offsets = (centres - src_start).astype(np.float32)[:, None]
    weights = np.maximum(
        support - np.abs(np.arange(src_stop - src_start, dtype=np.float32) - offsets), 0
    )
    weights /= weights.sum(axis=1, keepdims=True)
    return slice(src_start, src_stop), weights.reshape(
        side, CROP_SIZE // side, -1
    ).mean(axis=1)


# Preprocessing expected by the pretrained networks; ResNet uses the ImageNet channel statistics.
RESNET_PREPROCESSING = Preprocessing(
    256, mean=(0.485, 0.456, 0.406), deviation=(0.229, 0.224, 0.225)
)
VIT_PREPROCESSING = Preprocessing(224, mean=(0.5, 0.5, 0.5), deviation=(0.5, 0.5, 0.5))
