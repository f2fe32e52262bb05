"""Incrementally updated stores for photos, feature vectors and training histories."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from trinket.models.backbones import Backbone
from trinket.operators import layout
from trinket.operators.features import (
    get_latest_vectors,
    extract_raw_photo_features,
    vector_validation_status,
    expected_vector_width,
)
from trinket.operators.history import merge_sources
from trinket.operators.images import encode_photos
from trinket.reporting import log, report
from trinket.scaling.joins import SmallTable
from trinket.sources.history_json import parse_histories
from trinket.sources.keyed_table import KeyedTable
from trinket.sources.tables import FILE_SCHEMA, SCHEMAS, publish_table
from trinket.storage.location import Location
from trinket.storage.scratch import checkpoint, materialize
from trinket.vocabulary import FEATURE_DIMS

_FILE_COLUMNS = ("file_path", "modified_at", "size_bytes", "file_bytes")


class PhotoStore:
    """A file table of processed photos, kept in sync with a split and its raw photos."""

    def __init__(self, folder: Location):
        self._table = KeyedTable(folder, ["file_path"])

    def put(self, files: DataFrame) -> None:
        """Upsert files unchanged, for example from an existing processed folder."""
        self._table.upsert(files.select(*_FILE_COLUMNS))

    def sync(self, split_df: DataFrame, raw_files: DataFrame) -> DataFrame:
        """Sync the store to match the split exactly, and return each path's ``sync_action``.

        Unchanged files are not rewritten. Changes are committed atomically, so a retry after an
        interruption detects and applies the same changes.
        """
        plan = materialize(layout.plan_sync(split_df, raw_files, self.read()), "sync")
        action = col("sync_action")
        if not plan.filter(action != "keep").isEmpty():
            updates = layout.copy_photos(
                plan.filter(action.isin("add", "replace")), raw_files
            )
            self._table.upsert(
                updates.select(*_FILE_COLUMNS), deleted=plan.filter(action == "delete")
            )
        return plan.select("file_path", "sync_action")

    def read(self) -> DataFrame:
        return self._table.read(empty_schema=FILE_SCHEMA)


class FeatureStore:
    """A store of the latest valid feature vector per product and backbone.

    Vectors are validated against their row's ``width`` if present, as in ``publish_features``
    output, and otherwise against the backbone's entry in ``widths``.
    """

    def __init__(self, folder: Location, widths: Mapping[str, int] = FEATURE_DIMS):
        self._table = KeyedTable(folder, ["product_id", "backbone"])
        self._widths = widths

    def merge(self, features: DataFrame) -> None:
        """Upsert a batch of feature vectors, ignoring invalid, stale and duplicate records.

        Vectors from fallback images count as invalid. Rejection counts are logged by reason.
        """
        width = expected_vector_width(self._widths)
        if "width" in features.columns:
            width = coalesce("width", width)
        status = vector_validation_status(width)
        if "is_fallback" in features.columns:
            status = when(col("is_fallback"), "unreadable_photo").otherwise(status)
        self._table.upsert_newer(
            get_latest_vectors(features.filter(status == "sound")), "extracted_at"
        )
        rejection_counts = (
            features.filter(status != "sound").groupBy("backbone", status).count()
        )
        for backbone, reason, count in sorted(rejection_counts.collect()):
            log.warning(
                "Rejected %d vectors of the backbone %r: %s", count, backbone, reason
            )

    def read(self) -> DataFrame:
        return self._table.read(empty_schema=SCHEMAS["image_features"])


class PhotoFeatureStore:
    """A store of each product's feature vector and source photo digest for a single backbone."""

    _SCHEMA = "product_id string, features array<float>, image_sha256 string"

    def __init__(self, folder: Location, backbone: Backbone):
        self._table = KeyedTable(folder / backbone.name, ["product_id"])
        self._backbone = backbone

    def refresh(self, photos: DataFrame) -> DataFrame:
        """Upsert vectors for new or changed photos, and return each product's ``outcome``.

        Expects one ``file_path`` and ``file_bytes`` per ``product_id``. The outcome is failed,
        added, unchanged or replaced. Changes are detected by digest, and only readable photos with
        a new digest are encoded. Unreadable photos are reported. Stored vectors are retained when
        a photo is unreadable or missing.
        """
        stored = self.read().select(
            "product_id", col("image_sha256").alias("stored_sha256")
        )
        digests = checkpoint(
            layout.with_digests(photos).join(stored, "product_id", "left")
        )
        is_unchanged = col("image_sha256").eqNullSafe(col("stored_sha256"))
        changed = SmallTable(digests.filter(~is_unchanged))
        contents = changed.match(photos.select("file_path", "file_bytes"), "file_path")
        encoded = materialize(
            encode_photos(contents, self._backbone, fallback=False), "vectors"
        )

        is_unreadable = col("is_fallback")
        report(
            encoded.filter(is_unreadable).select("product_id", "file_path"),
            "Unreadable photos",
        )
        updates = encoded.filter(~is_unreadable).select(
            "product_id", "features", "image_sha256"
        )
        if not updates.isEmpty():
            self._table.upsert(updates)
        outcome = when(is_unreadable, "failed").when(isnull("stored_sha256"), "added")
        return encoded.select(
            "product_id", outcome.otherwise("replaced").alias("outcome")
        ).union(digests.filter(is_unchanged).select("product_id", lit("unchanged")))

    def read(self) -> DataFrame:
        return self._table.read(empty_schema=self._SCHEMA)


class HistoryStore:
    """Training history with one row per run and epoch, from archives and the live epoch log."""

    def __init__(self, folder: Location):
        self._table = KeyedTable(folder, ["run_id"], repeated_keys=True)

    def merge(self, history_files: DataFrame, epoch_log: DataFrame) -> None:
        """Overwrite all rows of each run found in the sources, leaving other runs unchanged."""
        self._table.upsert(merge_sources(parse_histories(history_files), epoch_log))

    def read(self) -> DataFrame:
        return self._table.read()


def publish_features(
    raw_files: DataFrame, backbone: Backbone, output: Location
) -> None:
    """Extract features from every raw photo and publish a table that ``FeatureStore`` can merge."""
    metadata_columns = {
        "backbone": lit(backbone.name),
        "width": lit(backbone.width),
        "extracted_at": lit(datetime.now(UTC)),
    }
    publish_table(
        extract_raw_photo_features(raw_files, backbone).withColumns(metadata_columns),
        output,
    )
