"""Encoders for small synthetic images and an unoptimized reference implementation of resizing."""

import struct
import zlib

import numpy as np

GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGBA = 6


def random_pixels(
    height: int, width: int, seed: int = 0, channels: int = 3
) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def encode_png(
    samples: np.ndarray, colour_type: int = RGB, chunks: dict | None = None
) -> bytes:
    """Encode 8-bit or 16-bit samples as a PNG, inserting any extra chunks before IDAT."""
    height, width = samples.shape[:2]
    header = struct.pack(
        ">IIBBBBB", width, height, 8 * samples.itemsize, colour_type, 0, 0, 0
    )
    scanlines = b"".join(
        b"\0" + row.astype(f">u{samples.itemsize}").tobytes() for row in samples
    )
    all_chunks = {
        b"IHDR": header,
        **(chunks or {}),
        b"IDAT": zlib.compress(scanlines),
        b"IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body))
        + name
        + body
        + struct.pack(">I", zlib.crc32(name + body))
        for name, body in all_chunks.items()
    )


def jpeg(spark, png_bytes: bytes, progressive: bool = False) -> bytes:
    """Re-encode a PNG as a maximum-quality JPEG using the JVM's ImageIO encoder."""
    jvm = spark._jvm
    image_io = jvm.javax.imageio.ImageIO
    writer = next(image_io.getImageWritersByFormatName("jpeg"))
    options = writer.getDefaultWriteParam()
    modes = jvm.javax.imageio.ImageWriteParam
    options.setCompressionMode(modes.MODE_EXPLICIT)
    options.setCompressionQuality(1.0)
    options.setProgressiveMode(
        modes.MODE_DEFAULT if progressive else modes.MODE_DISABLED
    )
    buffer = jvm.java.io.ByteArrayOutputStream()
    stream = jvm.javax.imageio.stream.MemoryCacheImageOutputStream(buffer)
    writer.setOutput(stream)
    image = image_io.read(jvm.java.io.ByteArrayInputStream(png_bytes))
    writer.write(None, jvm.javax.imageio.IIOImage(image, None, None), options)
    stream.close()
    return bytes(buffer.toByteArray())


def tensor(pixels: np.ndarray, preprocessing) -> np.ndarray:
    """Resize the full image in double precision, then center-crop and normalize it."""
    shorter_side = min(pixels.shape[:2])
    result = pixels.astype(float)
    for axis in (0, 1):
        size = pixels.shape[axis] * preprocessing.shorter_side // shorter_side
        start = round((size - 224) / 2)
        cropped = _resize(np.moveaxis(result, axis, 0), size)[start : start + 224]
        result = np.moveaxis(cropped, 0, axis)
    return ((result / 255 - preprocessing.mean) / preprocessing.deviation).transpose(
        2, 0, 1
    )


def reference_grid_vector(image_tensor: np.ndarray) -> list[float]:
    offsets = range(0, 224, 56)
    return [
        float(channel[top : top + 56, left : left + 56].mean())
        for channel in image_tensor
        for top in offsets
        for left in offsets
    ]


def _resize(pixels: np.ndarray, size: int) -> np.ndarray:
    scale = len(pixels) / size
    resized = []
    for target in range(size):
        distances = np.abs(np.arange(len(pixels)) + 0.5 - (target + 0.5) * scale) / max(
            scale, 1
        )
        in_kernel = distances < 1
        resized.append(
            np.average(pixels[in_kernel], axis=0, weights=1 - distances[in_kernel])
        )
    return np.array(resized)
