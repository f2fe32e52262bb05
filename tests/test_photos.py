"""Tests for photo decoding, tensor preprocessing and feature extraction."""

import re
import struct
from functools import cache

import numpy as np
import pytest

from tests.support import pictures, plain
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import build_photo_pixels
from tests.support.tiny_network import build_channel_means_model
from trinket.functions.decode import decode_photo
from trinket.models.backbones import FINE_GRID, GRID, Backbone, onnx_backbone
from trinket.models.heads import GridNetwork
from trinket.models.preprocessing import RESNET_PREPROCESSING, VIT_PREPROCESSING
from trinket.operators.images import describe_photos, encode_photos, with_tensors
from trinket.operators.training_set import attach_photo_features, build_training_tensors
from trinket.queries import features, photos, predictions
from trinket.sources.tables import read_tables

PIXELS = build_photo_pixels()
BLACK = np.zeros((224, 224, 3))
TOLERANCE = 1e-3


@cache
def tensor_of(content: bytes | None, preprocessing=RESNET_PREPROCESSING) -> np.ndarray:
    return pictures.tensor(PIXELS.get(content, BLACK), preprocessing)


def create_files_df(spark, *contents):
    rows = [(str(i), content) for i, content in enumerate(contents)]
    return spark.createDataFrame(rows, "file_path string, file_bytes binary").coalesce(
        1
    )


def decode(spark, *contents) -> list[np.ndarray | None]:
    rows = (
        create_files_df(spark, *contents)
        .select(decode_photo(spark, "file_bytes"))
        .collect()
    )
    return [
        p and np.frombuffer(p.rgb, np.uint8).reshape(p.height, p.width, 3)
        for (p,) in rows
    ]


def read_file_contents(data_dir, table) -> dict[str, bytes]:
    return dict(
        plain.select_columns(plain.table(data_dir, table), "file_path", "file_bytes")
    )


def resolve_photo_path(row, stored_files) -> str | None:
    relative_path = f"{row['article_type'].replace('/', '_')}/{row['product_id']}.jpg"
    return next(
        (
            path
            for path in (f"train/{relative_path}", f"val/{relative_path}")
            if path in stored_files
        ),
        None,
    )


def test_all_png_color_types_decode_to_exact_rgb(spark):
    rgba = pictures.random_pixels(5, 7, channels=4)
    palette = pictures.random_pixels(1, 256)[0]
    rgb, grey = rgba[..., :3], rgba[..., :1]
    palette_chunks = {b"PLTE": palette.tobytes(), b"tRNS": bytes(200)}
    cases = [
        (pictures.encode_png(rgb, chunks={b"gAMA": struct.pack(">I", 100_000)}), rgb),
        (pictures.encode_png(rgb.astype(np.uint16) * 257), rgb),
        (pictures.encode_png(rgba, pictures.RGBA), rgb),
        (pictures.encode_png(grey, pictures.GREY), grey.repeat(3, axis=2)),
        (
            pictures.encode_png(rgba[..., :2], pictures.GREY_ALPHA),
            grey.repeat(3, axis=2),
        ),
        (
            pictures.encode_png(grey, pictures.PALETTE, palette_chunks),
            palette[grey[..., 0]],
        ),
        (pictures.encode_png(rgb) + b"trailing bytes", rgb),
    ]
    for actual, (_, expected) in zip(
        decode(spark, *(case[0] for case in cases)), cases
    ):
        np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("progressive", [False, True])
def test_rgb_and_greyscale_jpegs_decode_within_tolerance(spark, progressive):
    rows, columns = np.mgrid[:37, :50]
    rgb = np.dstack([200 - columns, 40 + rows, 90 + rows + columns]).astype(np.uint8)
    sources = [
        pictures.encode_png(rgb),
        pictures.encode_png(rgb[..., :1], pictures.GREY),
    ]
    decoded = decode(
        spark, *(pictures.jpeg(spark, source, progressive) for source in sources)
    )
    np.testing.assert_allclose(decoded[0].astype(int), rgb, atol=3)
    np.testing.assert_allclose(decoded[1].astype(int), rgb[..., [0, 0, 0]], atol=1)


def test_truncated_files_are_unreadable_and_icc_profiles_are_ignored(spark):
    def insert_segment(content, marker, payload):
        return (
            content[:20]
            + marker
            + struct.pack(">H", len(payload) + 2)
            + payload
            + content[20:]
        )

    png = pictures.encode_png(pictures.random_pixels(16, 16))
    jpeg = pictures.jpeg(spark, png)
    with_thumbnail = insert_segment(jpeg, b"\xff\xe1", jpeg)
    awt_color = spark._jvm.java.awt.color
    linear_profile = bytes(
        awt_color.ICC_Profile.getInstance(awt_color.ColorSpace.CS_LINEAR_RGB).getData()
    )
    with_profile = insert_segment(
        jpeg, b"\xff\xe2", b"ICC_PROFILE\0\1\1" + linear_profile
    )

    # The corrupt files are synthetic.
    truncated = [
        content[:end]
        for content in (png, jpeg, with_thumbnail)
        for end in (3, 30, -200, -2, -1)
    ]
    corrupt = [None, b"", b"GIF89a", png[:45] + bytes(40) + png[85:], *truncated]
    *corrupt_results, baseline_pixels, pixels_with_thumbnail, pixels_with_profile = (
        decode(spark, *corrupt, jpeg, with_thumbnail, with_profile)
    )
    assert corrupt_results == [None] * len(corrupt)
    assert baseline_pixels.shape == (16, 16, 3)
    np.testing.assert_array_equal(pixels_with_thumbnail, baseline_pixels)
    np.testing.assert_array_equal(pixels_with_profile, baseline_pixels)


def test_image_decode(spark, odd_dir):
    expected = []
    for path, content in read_file_contents(odd_dir, "image_files").items():
        if path.endswith(".jpg") and content in PIXELS:
            height, width, _ = PIXELS[content].shape
            means = PIXELS[content].mean(axis=(0, 1))
            center_pixel = PIXELS[content][height // 2, width // 2]
            expected.append(
                (path, True, width, height, *means.tolist(), center_pixel.tolist())
            )
        elif path.endswith(".jpg"):
            expected.append((path, False, *[None] * 6))
    assert_same_rows(photos.image_decode(spark, odd_dir), expected)


def test_sample_photo_readability_matches_end_marker_presence(spark, sample_dir):
    expected = [
        (path, content.endswith((b"\xff\xd9", b"IEND\xaeB`\x82")))
        for path, content in read_file_contents(sample_dir, "image_files").items()
        if path.endswith(".jpg")
    ]
    assert_same_rows(
        photos.image_decode(spark, sample_dir)["file_path", "is_readable"], expected
    )


@pytest.mark.parametrize(
    ("size", "expected"),
    [
        ((18, 24), (256, 341, 16, 58)),
        ((259, 256), (259, 256, 18, 16)),
        ((1, 1), (256, 256, 16, 16)),
    ],
)
def test_crop_offsets_round_half_to_even(size, expected):
    assert RESNET_PREPROCESSING.geometry(*size) == expected


@pytest.mark.parametrize(
    ("query", "preprocessing"),
    [
        (photos.image_preprocess_resnet, RESNET_PREPROCESSING),
        (photos.image_preprocess_vit, VIT_PREPROCESSING),
    ],
)
def test_tensors_and_summaries_match_reference(spark, odd_dir, query, preprocessing):
    tensor_rows = with_tensors(create_files_df(spark, *PIXELS), preprocessing).collect()
    for row, content in zip(tensor_rows, PIXELS, strict=True):
        expected_tensor = tensor_of(content, preprocessing).ravel()
        np.testing.assert_allclose(row.tensor, expected_tensor, atol=TOLERANCE)

    expected = []
    for path, content in read_file_contents(odd_dir, "image_files").items():
        if path.endswith(".jpg") and content in PIXELS:
            geometry = preprocessing.geometry(*PIXELS[content].shape[1::-1])
            tensor = tensor_of(content, preprocessing)
            sampled_values = (
                tensor[np.ix_(range(3), [56, 112, 168], [56, 112, 168])]
                .ravel()
                .tolist()
            )
            expected.append(
                (path, *geometry, *tensor.mean(axis=(1, 2)).tolist(), sampled_values)
            )
    assert_same_rows(query(spark, odd_dir), expected, TOLERANCE)


def test_extract_features_and_photo_forward(spark, odd_dir):
    head = plain.ReferenceHead(plain.get_best_checkpoint(odd_dir, "grid"))
    expected = []
    for path, content in read_file_contents(odd_dir, "image_files").items():
        if match := re.fullmatch(r"images/([^/]+)\.jpg", path):
            vector = pictures.reference_grid_vector(tensor_of(content))
            expected.append(
                (match[1], content not in PIXELS, vector, head.logits(vector).tolist())
            )
    assert_same_rows(predictions.photo_forward(spark, odd_dir), expected, TOLERANCE)
    without_logits = [row[:3] for row in expected]
    assert_same_rows(
        features.extract_features(spark, odd_dir), without_logits, TOLERANCE
    )


def test_identical_bytes_produce_identical_features(spark):
    rows = encode_photos(
        create_files_df(spark, *PIXELS, *reversed(PIXELS)), GRID
    ).collect()
    assert [row.features for row in rows] == [row.features for row in reversed(rows)]


def test_untrained_grid_network_matches_grid_backbone(spark):
    network = GridNetwork.untrained(FINE_GRID.width, ["only"], seed=0)
    fine_features = [
        row.features
        for row in encode_photos(create_files_df(spark, *PIXELS), FINE_GRID).collect()
    ]
    expected = [
        pictures.reference_grid_vector(tensor_of(content)) for content in PIXELS
    ]
    actual = fine_features @ network.weights["backbone_weight"].T
    np.testing.assert_allclose(actual, expected, atol=TOLERANCE)


def test_encode_photos_supports_onnx_backbone(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "means.onnx").write_bytes(build_channel_means_model())
    backbone = onnx_backbone(
        spark, str(tmp_path / "means.onnx"), "means", 3, VIT_PREPROCESSING
    )
    contents = [*PIXELS, None] * 5
    actual = [
        row.features
        for row in encode_photos(create_files_df(spark, *contents), backbone).collect()
    ]
    expected = [
        tensor_of(content, VIT_PREPROCESSING).mean(axis=(1, 2)) for content in contents
    ]
    np.testing.assert_allclose(actual, expected, atol=TOLERANCE)


def test_backbone_width_mismatch_raises(spark):
    narrow_backbone = Backbone("narrow", 2048, GRID.load)
    with pytest.raises(Exception, match="vectors of width 2048"):
        encode_photos(create_files_df(spark, b""), narrow_backbone).collect()


def test_load_training_set(spark, odd_dir, beyond_the_limits):
    rows = plain.table(odd_dir, "split_rows")
    stored_files = read_file_contents(odd_dir, "processed_files")
    classes = sorted(
        {row["article_type"] for row in rows if row["split_name"] == "train"}
    )
    expected = []
    for row in rows:
        label = (
            classes.index(row["article_type"])
            if row["article_type"] in classes
            else None
        )
        path = resolve_photo_path(row, stored_files)
        means = tensor_of(stored_files.get(path)).mean(axis=(1, 2)).tolist()
        is_fallback = stored_files.get(path) not in PIXELS
        expected.append(
            (row["row_no"], row["split_name"], label, path, is_fallback, *means)
        )
    assert_same_rows(photos.load_training_set(spark, odd_dir), expected, TOLERANCE)


def test_training_features_and_tensors_use_first_matching_path(spark, odd_dir):
    split_df, files_df = read_tables(spark, odd_dir, "split_rows", "processed_files")
    stored_files = read_file_contents(odd_dir, "processed_files")
    feature_rows = attach_photo_features(split_df, files_df, GRID).collect()
    assert len(feature_rows) == split_df.count()
    for row in feature_rows:
        content = stored_files.get(resolve_photo_path(row, stored_files))
        assert row.is_fallback == (content not in PIXELS)
        vector = pictures.reference_grid_vector(tensor_of(content))
        assert row.features == pytest.approx(vector, abs=TOLERANCE)
    tensor_rows = build_training_tensors(
        split_df.filter("row_no < 0"), files_df
    ).collect()
    assert len(tensor_rows) == 9
    for row in tensor_rows:
        expected_tensor = tensor_of(
            stored_files.get(resolve_photo_path(row, stored_files))
        ).ravel()
        np.testing.assert_allclose(row.tensor, expected_tensor, atol=TOLERANCE)


def test_predict_from_images(spark, odd_dir):
    head = plain.ReferenceHead(plain.get_best_checkpoint(odd_dir, "grid"))
    expected = []
    for path, content in read_file_contents(odd_dir, "processed_files").items():
        if match := re.fullmatch(r"val/([^/]+)/[^/]+\.jpg", path):
            result = head.predict(pictures.reference_grid_vector(tensor_of(content)))
            is_readable = content in PIXELS
            expected.append(
                (path, match[1], is_readable, *(result if is_readable else [None] * 2))
            )
    assert_same_rows(
        predictions.predict_from_images(spark, odd_dir), expected, TOLERANCE
    )


@pytest.mark.parametrize(
    "query",
    [
        photos.image_decode,
        photos.image_preprocess_vit,
        photos.load_training_set,
        features.extract_features,
        predictions.predict_from_images,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("progressive", [False, True])
def test_truncated_jpeg_with_eoi_marker_is_unreadable(spark, progressive):
    jpeg = pictures.jpeg(
        spark, pictures.encode_png(pictures.random_pixels(64, 64)), progressive
    )
    # The corrupt file is synthetic.
    truncated, intact = decode(spark, jpeg[: len(jpeg) // 4] + b"\xff\xd9", jpeg)
    assert truncated is None and intact.shape == (64, 64, 3)


def test_large_image_is_readable_unless_header_dimensions_are_forged(spark):
    def build_quadrant_image(side):
        return (
            np.uint8([[10, 60], [120, 250]])
            .repeat(side // 2, 0)
            .repeat(side // 2, 1)[..., None]
        )

    large_png = pictures.encode_png(build_quadrant_image(13_500), pictures.GREY)
    # Synthetic size mismatch: the large image's header followed by the data of a 2x2 image.
    forged_png = (
        large_png[:33]
        + pictures.encode_png(build_quadrant_image(2), pictures.GREY)[33:]
    )
    files_df = create_files_df(spark, large_png, forged_png)
    assert [row[1:] for row in describe_photos(files_df).collect()] == [
        (True, 13_500, 13_500, 110, 110, 110, [250] * 3),
        (False, *[None] * 6),
    ]
    expected = pictures.reference_grid_vector(
        pictures.tensor(build_quadrant_image(1024).repeat(3, 2), RESNET_PREPROCESSING)
    )
    vector = encode_photos(files_df, GRID).first().features
    np.testing.assert_allclose(vector, expected, atol=TOLERANCE)
