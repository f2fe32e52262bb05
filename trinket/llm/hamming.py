"""A multi-index Hamming self-join that finds connected components of matching signatures.

Signatures are split into chunks. By the pigeonhole principle, two signatures within the radius have
a chunk with at most ``chunk_errors`` differences. Each signature is indexed under every chunk with
every combination of that many symbols masked out, so two such signatures always share a bucket.

Buckets are never expanded into all their pairs. Each member is first compared with its bucket's
smallest id, which resolves typical duplicate clusters in linear time. Bucket members that are still
unconnected have their signatures compared in tiles of bounded size. A cluster of near misses has
quadratically many pairs within the radius, so a tile only reports which ids must be compared with
which verification block, a bounded set of similar ids (the ``party`` column). Each pair of
verification blocks is then processed by one task, which verifies its candidate pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from trinket.functions.common import seeded_hash
from trinket.llm import batches
from trinket.llm.components import connected_components
from trinket.scaling import joins
from trinket.storage.scratch import checkpoint, materialize

SYMBOL = np.uint16
TILE_ROWS = 2048
PARCEL_ROWS = 20_000
PAIRS_AT_ONCE = 1 << 14
PARTY_ROWS, PARTY_WEIGHT = 256, 1 << 20

_PAIRS = "left bigint, right bigint"

# Takes an array of contents in a task and returns a predicate for whether two indices match.
Tester = Callable[[pa.Array], Callable[[int, int], bool]]


@dataclass(frozen=True)
class MultiIndex:
    """The chunk layout of a signature of 16-bit symbols, which determines the join radius."""

    chunks: int = 32
    chunk_symbols: int = 5
    chunk_errors: int = 1

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, that guarantees a shared bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def probes(self) -> np.ndarray:
        """The symbol positions that make up each of a signature's bucket keys."""
        unmasked = list(
            combinations(
                range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
            )
        )
        chunk_starts = range(0, self.symbols, self.chunk_symbols)
        return np.concatenate([start + np.array(unmasked) for start in chunk_starts])

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Unpack binary signatures into a matrix with one row per signature."""
        return (
            batches.to_flat_bytes(signatures)[0].view(SYMBOL).reshape(-1, self.symbols)
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return the bucket keys of each signature, one per probe."""
        probes = self.probes
        symbols = [signatures[:, positions] for positions in probes.T]
        probe_ids = np.arange(len(probes), dtype=np.uint64)
        return (
            batches.mix64(batches.polynomial_hash([*symbols, probe_ids])).view(np.int64)
            >> 1
        )


def find_linked_components(
    signatures: DataFrame,
    index: MultiIndex,
    load_contents: Callable[[DataFrame], DataFrame],
    make_verifier: Tester,
) -> DataFrame:
    """Return the ``connected_components`` of all pairs within the radius that pass verification.

    ``signatures`` is a materialized table of ``id``, ``signature`` and ``weight``, the size of the
    content to verify. ``load_contents`` returns ``id`` and ``content`` for a DataFrame of ids.
    """
    members = materialize(_find_bucket_members(signatures, index), "buckets")
    non_hub_members = members.filter(col("id") != col("hub"))
    hub_pairs = non_hub_members.select("hub", "id").toDF("left", "right").distinct()
    near_pairs = checkpoint(_filter_within_radius(hub_pairs, signatures, index))
    contents = materialize(
        load_contents(members.select("id").union(near_pairs.select("left"))), "contents"
    )
    components = connected_components(
        _verify_pairs(near_pairs, contents, make_verifier)
    )

    nodes = _assign_blocks(signatures, members, near_pairs, components)
    assignments = _plan_block_pairs(members, nodes, index)
    if assignments is None:
        return components
    block_pairs = (
        assignments.join(nodes, "id").join(contents, "id").groupBy("host", "guest")
    )
    edges = block_pairs.applyInArrow(
        lambda rows: _link_block_pair(rows, index, make_verifier), _PAIRS
    )
    return connected_components(edges.union(components))


def _join_both_sides(pairs: DataFrame, lookup_df: DataFrame, value: str) -> DataFrame:
    """Add ``left_<value>`` and ``right_<value>`` from a materialized lookup table keyed by ``id``.

    Both sides of each join come directly from a shuffle, so Spark can split skewed partitions.
    """
    for side in ("left", "right"):
        pairs = pairs.join(
            lookup_df.select("id", value).toDF(side, f"{side}_{value}"), side
        )
    return pairs


def _find_bucket_members(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return ``key``, ``id`` and ``hub`` (the smallest id) for members of non-singleton buckets.

    A hub is compared with its whole bucket, so its own row is dropped. Hot buckets are detected by
    sampling and salted, with one hub per salt. Those hubs keep their rows, because they still have
    to be compared with members that have a different salt.
    """

    def emit_bucket_keys(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for start in range(0, len(batch), TILE_ROWS):
                batch_slice = batch[start : start + TILE_ROWS]
                keys = index.keys(index.unpack(batch_slice["signature"]))
                ids = np.repeat(batch_slice["id"].to_numpy(), keys.shape[1])
                yield pa.record_batch({"key": keys.ravel(), "id": ids})

    def build_entries(rows: DataFrame) -> DataFrame:
        return rows.select("id", "signature").mapInArrow(
            emit_bucket_keys, "key bigint, id bigint"
        )

    is_sampled = pmod(seeded_hash(0, "id"), round(1 / joins.SAMPLE_FRACTION)) == 0
    num_salts = ceil(count("*") / (joins.HOT_KEY_ROWS * joins.SAMPLE_FRACTION)).alias(
        "cells"
    )
    hot_keys = (
        build_entries(signatures.filter(is_sampled))
        .groupBy("key")
        .agg(num_salts)
        .filter("cells > 1")
    )
    salt = pmod(seeded_hash(0, "key", "id"), col("cells"))
    salted = (
        joins.SmallTable(hot_keys)
        .add_to(build_entries(signatures), ["key"])
        .select(
            (col("key") + zeroifnull(salt)).alias("salted"), "id", salt.alias("cell")
        )
    )
    return (
        salted.withColumn("hub", F.min("id").over(Window.partitionBy("salted")))
        .filter((col("id") != col("hub")) | isnotnull("cell"))
        .select((col("salted") - zeroifnull("cell")).alias("key"), "id", "hub")
    )


def _filter_within_radius(
    pairs: DataFrame, signatures: DataFrame, index: MultiIndex
) -> DataFrame:
    def filter_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            left, right = (
                index.unpack(batch[f"{side}_signature"]) for side in ("left", "right")
            )
            yield batch.select(["left", "right"]).filter(
                (left != right).sum(1) <= index.radius
            )

    return _join_both_sides(pairs, signatures, "signature").mapInArrow(
        filter_batches, _PAIRS
    )


def _verify_pairs(
    pairs: DataFrame, contents: DataFrame, make_verifier: Tester
) -> DataFrame:
    def verify_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sides = batch["left_content"], batch["right_content"]
            sizes = sum(pc.binary_length(side).to_numpy() for side in sides)
            for start, stop in batches.slice_bounds(sizes, 8 * batches.SLICE_BYTES):
                encoded = pa.concat_arrays(
                    [side[start:stop] for side in sides]
                ).dictionary_encode()
                pair_indices = encoded.indices.to_numpy().reshape(2, -1).tolist()
                match_mask = list(map(make_verifier(encoded.dictionary), *pair_indices))
                yield batch[start:stop].select(["left", "right"]).filter(match_mask)

    return _join_both_sides(pairs, contents, "content").mapInArrow(
        verify_batches, _PAIRS
    )


def _assign_blocks(
    signatures: DataFrame,
    members: DataFrame,
    near_pairs: DataFrame,
    components: DataFrame,
) -> DataFrame:
    """Return each member's signature, current ``component`` and verification block (``party``).

    Ids are grouped by their smallest known neighbour, and large groups are hashed into blocks.
    """
    anchors = (
        members.select("id", "id", "id")
        .toDF("id", "anchor", "component")
        .union(near_pairs.select("right", "left", "right"))
        .union(components.select("node", "component", "component"))
        .groupBy("id")
        .agg(F.min("anchor").alias("anchor"), F.min("component").alias("component"))
    )
    nodes = materialize(anchors.join(signatures, "id"), "nodes")
    weight = F.sum(greatest("weight", lit(PARTY_WEIGHT // PARTY_ROWS)))
    block_counts = nodes.groupBy("anchor").agg(
        ceil(weight / PARTY_WEIGHT).alias("parties")
    )
    joined = joins.SmallTable(block_counts.filter("parties > 1")).add_to(
        nodes, ["anchor"]
    )
    block_id = seeded_hash(
        0, "anchor", pmod(seeded_hash(0, "id"), col("parties"))
    ).alias("party")
    return joined.select("id", "signature", "component", block_id)


def _plan_block_pairs(
    members: DataFrame, nodes: DataFrame, index: MultiIndex
) -> DataFrame | None:
    """Assign each ``id`` to the verification block pairs (``host``, ``guest``) that need it.

    Returns None if no bucket spans multiple components. A large bucket is hashed into sub-buckets
    (the ``block`` column), and a tile is a pair of sub-buckets. The bucket's largest component gets
    its own ``closed`` sub-buckets, which are never compared with each other, so the cost is only
    linear in its size.
    """
    components = nodes.filter("id != component").select("id", "component")
    labelled = members.join(components, "id", "left").select(
        "key", "id", coalesce("component", "id").alias("component")
    )
    size = col("size")
    major_size = col("major.count")
    is_small = size <= TILE_ROWS
    open_blocks = when(is_small, 1).otherwise(ceil((size - major_size) / TILE_ROWS))
    closed_blocks = when(is_small, 0).otherwise(ceil(major_size / TILE_ROWS))
    buckets = checkpoint(
        labelled.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "component")).alias("major"),
        )
        .filter(size > major_size)
        .withColumns({"open": open_blocks, "closed": closed_blocks})
    )
    num_open = col("open")
    num_closed = col("closed")
    total_tile_rows = buckets.agg(
        F.sum(size * num_open + (size - major_size) * num_closed)
    ).first()[0]
    if not total_tile_rows:
        return None

    is_closed = (num_closed > 0) & (col("component") == col("major.component"))
    id_hash = seeded_hash(0, "id")
    sub_bucket = when(is_closed, num_open + pmod(id_hash, num_closed)).otherwise(
        pmod(id_hash, num_open)
    )
    last_partner = when(is_closed, num_open).otherwise(num_open + num_closed) - 1
    tile = seeded_hash(
        0, "key", least("block", "partner"), greatest("block", "partner")
    )
    # Within a tile, only rows with different side values are compared.
    side = when(col("block") == col("partner"), col("component")).otherwise(
        col("block")
    )
    tiles = (
        labelled.join(buckets, "key")
        .select("key", "id", sub_bucket.alias("block"), last_partner.alias("last"))
        .join(nodes, "id")
        .withColumn("partner", explode(sequence(lit(0), "last")))
        .select(*nodes.columns, tile.alias("tile"), side.alias("side"))
        .withColumn("parcel", pmod("tile", lit(1 + total_tile_rows // PARCEL_ROWS)))
    )
    id_lists = tiles.groupBy("parcel").applyInArrow(
        lambda rows: _compare_tiles(rows, index),
        "host bigint, guest bigint, ids array<bigint>",
    )
    ids = array_distinct(flatten(collect_list("ids"))).alias("ids")
    merged = id_lists.groupBy("host", "guest").agg(ids)
    return merged.select("host", "guest", explode("ids").alias("id"))


def _compare_tiles(rows: pa.Table, index: MultiIndex) -> pa.Table:
    """For each verification block pair, list the ids in its candidate pairs within these tiles."""
    rows = rows.sort_by([("tile", "ascending"), ("side", "ascending")])
    block_ids, block_indices = np.unique(rows["party"].to_numpy(), return_inverse=True)
    tile = rows["tile"].to_numpy()
    side = rows["side"].to_numpy()
    row_block_keys = [
        np.unique(
            np.r_[left, right] * len(block_ids) + block_indices[np.r_[right, left]]
        )
        for left, right in _iter_near_pairs(rows, tile, side, index)
    ]
    row_indices, other_blocks = np.divmod(
        np.unique(np.concatenate(row_block_keys)), len(block_ids)
    )
    left_blocks, right_blocks = block_ids[
        np.sort([block_indices[row_indices], other_blocks], axis=0)
    ]
    assignments = pa.table(
        {"host": left_blocks, "guest": right_blocks, "id": rows["id"].take(row_indices)}
    )
    id_lists = assignments.group_by(["host", "guest"], use_threads=False).aggregate(
        [("id", "distinct")]
    )
    return id_lists.rename_columns({"id_distinct": "ids"})


def _link_block_pair(
    rows: pa.Table, index: MultiIndex, make_verifier: Tester
) -> pa.Table:
    """Verify two blocks' unconnected candidate pairs and return a spanning forest of matches."""
    side = "component" if rows["host"][0] == rows["guest"][0] else "party"
    rows = rows.sort_by(side)
    is_match = make_verifier(rows["content"].combine_chunks())
    components = rows["component"].to_numpy().copy()
    edges = []
    for lefts, rights in _iter_near_pairs(
        rows, np.zeros(len(rows)), rows[side].to_numpy(), index
    ):
        is_unmerged = components[lefts] != components[rights]
        for left, right in zip(
            lefts[is_unmerged].tolist(), rights[is_unmerged].tolist()
        ):
            if components[left] != components[right] and is_match(left, right):
                edges.append((components[left], components[right]))
                components[components == components[right]] = components[left]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["left", "right"])


def _iter_near_pairs(
    rows: pa.Table, tile: np.ndarray, side: np.ndarray, index: MultiIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for rows within the radius that differ in side and component.

    Rows must be sorted by tile and side. Only rows in the same tile are compared.
    """

    def find_run_ends(*keys: np.ndarray) -> np.ndarray:
        bounds = np.r_[np.flatnonzero(batches.run_starts(*keys)), len(rows)]
        return bounds[1:][batches.offsets_to_segment_ids(bounds)]

    signatures = index.unpack(rows["signature"].combine_chunks())
    components = rows["component"].to_numpy()
    candidate_starts = find_run_ends(tile, side)
    candidate_counts = find_run_ends(tile) - candidate_starts
    for start, stop in batches.slice_bounds(candidate_counts, PAIRS_AT_ONCE):
        offsets = batches.sizes_to_offsets(candidate_counts[start:stop])
        segment_ids = batches.offsets_to_segment_ids(offsets)
        left = start + segment_ids
        right = (
            candidate_starts[left] + np.arange(len(segment_ids)) - offsets[segment_ids]
        )
        mismatch_bits = np.packbits(signatures[left] != signatures[right], axis=1)
        is_near = np.bitwise_count(mismatch_bits).sum(1) <= index.radius
        is_near &= components[left] != components[right]
        yield left[is_near], right[is_near]
