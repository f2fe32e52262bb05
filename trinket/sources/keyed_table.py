"""Upserts into plain Parquet, for clusters without a table format that supports MERGE."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from trinket.scaling.joins import join_lookup
from trinket.sources.tables import create_small_df
from trinket.storage.location import Location
from trinket.storage.versions import VersionedFolder

MAX_LAYERS = 8
READER_GRACE_SECONDS = 1800

_MANIFEST = "table.json"
_DELETED = "_deleted"


class KeyedTable:
    """A merge-on-read table in which new rows replace all existing rows with the same key.

    An upsert writes only its own rows as a delta layer, so its cost scales with the size of the
    change. Upserts are atomic and idempotent. Keys must not be null. Set ``repeated_keys`` if a key
    can have many rows.
    """

    def __init__(
        self, root: Location, keys: Sequence[str], repeated_keys: bool = False
    ):
        self._folder = VersionedFolder(root, READER_GRACE_SECONDS)
        self._keys = list(keys)
        self._repeated_keys = repeated_keys

    def exists(self) -> bool:
        return self._folder.find_current() is not None

    def read(self, empty_schema: str | None = None) -> DataFrame:
        """Read the current snapshot. If ``empty_schema`` is set, a missing table reads as empty."""
        if empty_schema and not self.exists():
            return create_small_df(self._folder.root.spark, [], empty_schema)
        return self._flatten(*self._layers()).filter(~col(_DELETED)).drop(_DELETED)

    def upsert(self, rows: DataFrame, deleted: DataFrame | None = None) -> None:
        """Insert or replace ``rows`` by key, and delete the keys in ``deleted``."""
        changes = rows.withColumn(_DELETED, lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self._keys, lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        parent_layers = self._layers()[0] if self.exists() else []
        self._write_layer(changes, parent_layers)
        if len(parent_layers) >= MAX_LAYERS:
            self._compact()

    def upsert_newer(
        self, rows: DataFrame, version_column: str, within: Column | str = "true"
    ) -> None:
        """Upsert rows with a new key or a ``version_column`` value greater than the stored one.

        ``rows`` must be unique by key. ``within`` is a predicate on the keys that all ``rows`` must
        satisfy; it limits the scan of the existing table.
        """
        if self.exists():
            stored_versions = (
                self.read()
                .filter(within)
                .select(*self._keys, col(version_column).alias("_stored"))
            )
            is_newer = col("_stored").isNull() | (col(version_column) > col("_stored"))
            rows = (
                rows.join(stored_versions, self._keys, "left")
                .filter(is_newer)
                .select(rows.columns)
            )
        self.upsert(rows)

    def _layers(self) -> tuple[list[str], StructType]:
        manifest = json.loads((self._folder.current() / _MANIFEST).read_bytes())
        return manifest["layers"], StructType.fromJson(manifest["schema"])

    def _write_layer(self, rows: DataFrame, parent_layers: list[str]) -> None:
        with self._folder.publish(builds_on=parent_layers) as version:
            rows.write.parquet((version / "rows").path)
            manifest = {
                "layers": [*parent_layers, version.name],
                "schema": rows.schema.jsonValue(),
            }
            (version / _MANIFEST).write_bytes(json.dumps(manifest).encode())

    def _flatten(self, layers: list[str], schema: StructType) -> DataFrame:
        """Return each key's rows or tombstone from the latest layer that contains the key."""
        root = self._folder.root
        reader = root.spark.read.schema(schema)
        layer_dfs = [
            reader.parquet((root / name / "rows").path).withColumn("_layer", lit(index))
            for index, name in enumerate(layers)
        ]
        latest_df = layer_dfs[-1].select(schema.names)
        if len(layer_dfs) == 1:
            return latest_df
        older_df = reduce(DataFrame.unionByName, layer_dfs[:-1])
        deltas_df = reduce(DataFrame.unionByName, layer_dfs[1:])
        latest_layer_by_key = deltas_df.groupBy(self._keys).agg(
            F.max("_layer").alias("_highest")
        )
        if self._repeated_keys:
            older_df = join_lookup(older_df, latest_layer_by_key, self._keys)
        else:
            older_df = older_df.join(latest_layer_by_key, self._keys, "left")
        visible_df = older_df.filter(col("_layer") >= coalesce("_highest", lit(0)))
        return visible_df.select(schema.names).unionByName(latest_df)

    def _compact(self) -> None:
        """Merge the deltas into one layer, including the base only once they reach its size."""
        layers, schema = self._layers()
        base_size, *delta_sizes = ((self._folder.root / name).size() for name in layers)
        if sum(delta_sizes) < base_size:
            merged_df = self._flatten(layers[1:], schema)
            parent_layers = layers[:1]
        else:
            merged_df = self._flatten(layers, schema).filter(~col(_DELETED))
            parent_layers = []
        # Sort by key so that key range scans can skip most files.
        self._write_layer(merged_df.orderBy(self._keys), parent_layers)
