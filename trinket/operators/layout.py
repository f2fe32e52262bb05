"""Match catalogue rows to photo files and organize the photos by split and category.

Files are rows in a file table, so existence checks use a join instead of a filesystem call per row.
Only ``copy_photos``, ``copies_match_source`` and ``plan_sync`` read file contents.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    grouping,
    length,
    lit,
    sequence,
    sha2,
    split,
    split_part,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from trinket.functions import paths
from trinket.functions.common import sum_if
from trinket.functions.text import has_value
from trinket.scaling.joins import SmallTable, join_lookup, get_shuffle_partitions
from trinket.sources.datasets import LAYOUT_PARTITION_COLUMNS
from trinket.vocabulary import TRAIN, VAL

WRITTEN_BYTES_PER_TASK = 128 << 20


def list_photos(files: DataFrame) -> DataFrame:
    """List photos at any depth, with their ``folder`` and the ``product_id`` from the file name."""
    return files.filter(paths.is_photo()).select(
        "file_path",
        paths.parent_folder().alias("folder"),
        paths.photo_id().alias("product_id"),
        "size_bytes",
        "modified_at",
    )


def list_category_photos(files: DataFrame, split_name: str) -> DataFrame:
    """List photos directly under the split's category folders, with their ``category_dir``."""
    photos = files.filter(paths.is_category_photo(split_name))
    return photos.withColumn("category_dir", paths.path_segment(2))


def check_presence(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``source_path``, ``is_present`` and ``size_bytes`` for each row's source file."""
    expected = catalog.withColumn("source_path", paths.raw_path())
    joined = join_lookup(
        expected, _sources(files).select("source_path", "size_bytes"), ["source_path"]
    )
    is_present = col("size_bytes").isNotNull().alias("is_present")
    return joined.select(*expected.columns, is_present, "size_bytes")


def find_orphans(styles: DataFrame, files: DataFrame) -> DataFrame:
    """Return files not referenced by any valid row of the raw catalogue, with the ``reason``."""
    is_valid = has_value("product_id") & has_value("article_type")
    references = styles.groupBy(paths.raw_path().alias("file_path")).agg(
        bool_or(is_valid).alias("is_used")
    )
    reason = (
        when(~paths.is_raw_photo(), "odd_path")
        .when(col("is_used").isNotNull(), "dropped_row")
        .otherwise("no_row")
    )
    return (
        files.join(references, "file_path", "left")
        .filter(~col("is_used").eqNullSafe(True))
        .select("file_path", "size_bytes", reason.alias("reason"))
    )


def find_folder_collisions(styles: DataFrame) -> DataFrame:
    """Return each article type with its folder name and the number of types sharing that folder."""
    type_counts = (
        styles.filter(has_value("article_type")).groupBy("article_type").count()
    )
    type_folders = type_counts.select(
        "article_type",
        paths.category_dir().alias("category_dir"),
        col("count").alias("n_rows"),
    )
    return type_folders.withColumn(
        "types_in_dir", count("*").over(Window.partitionBy("category_dir"))
    )


def build_destination_paths(split_rows: DataFrame) -> DataFrame:
    """Return each distinct destination ``file_path`` with its source path and row count.

    Product rows are deduplicated here, which avoids hot keys when joining on either path.
    """
    return split_rows.groupBy(
        "split_name",
        paths.category_dir().alias("category_dir"),
        paths.processed_path().alias("file_path"),
        paths.raw_path().alias("source_path"),
    ).agg(count("*").alias("n_rows"))


def copy_photos(
    destinations: DataFrame, files: DataFrame, gather: bool = False
) -> DataFrame:
    """Return the file table produced by copying raw ``files`` to ``destinations``.

    Photos are shuffled at most once. If the join needs no shuffle, ``gather`` rebalances by folder
    to write fewer, larger files. Otherwise each join task writes a file to every folder, so
    ``gather`` limits the number of join partitions.
    """
    lookup = SmallTable(destinations)
    sources = _sources(files)
    num_partitions = (
        _estimate_write_partitions(sources) if gather and not lookup.fits else None
    )
    folder = paths.to_partition_value("category_dir", "folder").alias("folder")
    copies = lookup.match(sources, "source_path", num_partitions).select(
        "file_path",
        "modified_at",
        "size_bytes",
        "file_bytes",
        "category_dir",
        "split_name",
        folder,
    )
    return (
        copies.hint("rebalance", *LAYOUT_PARTITION_COLUMNS)
        if gather and lookup.fits
        else copies
    )


def copies_match_source(copies: DataFrame, files: DataFrame) -> bool:
    """Check by content hash whether every photo from ``copy_photos`` still matches its raw file."""
    path_suffix = substr("file_path", length("split_name") + length("category_dir") + 2)
    copy_hashes = copies.select(
        concat(lit(paths.RAW_FOLDER), path_suffix), xxhash64("file_bytes")
    )
    return copy_hashes.subtract(
        files.select("file_path", xxhash64("file_bytes"))
    ).isEmpty()


def count_copies(split_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Count rows with and without a raw photo, and the files and bytes to copy, for each split."""
    sizes = _sources(files).select("source_path", "size_bytes")
    joined = build_destination_paths(split_rows).join(sizes, "source_path", "left")
    copied = sum_if(col("size_bytes").isNotNull(), "n_rows")
    return joined.groupBy("split_name").agg(
        copied.alias("copied"),
        (F.sum("n_rows") - copied).alias("missing"),
        count("size_bytes").alias("n_files"),
        zeroifnull(F.sum("size_bytes")).alias("total_bytes"),
    )


def count_copies_by_folder(split_rows: DataFrame, copies: DataFrame) -> DataFrame:
    """Count the files and bytes from ``copy_photos``, and the missing files, per split and folder.

    A single shuffle of file names both deduplicates the rows and matches them to their copies.
    """
    folder_key = ("split_name", "category_dir")
    is_copy = col("is_copy")
    expected = split_rows.select(
        "split_name",
        paths.category_dir().alias("category_dir"),
        concat("product_id", lit(paths.PHOTO_EXTENSION)).alias("name"),
        lit(False).alias("is_copy"),
    )
    # Split names and IDs may contain slashes, so any inner path segment could be the category.
    num_segments = array_size(split("file_path", "/"))
    pos = col("at")
    stored = copies.withColumn(
        "at", explode(sequence(lit(2), num_segments - 1))
    ).select(
        call_function("substring_index", "file_path", lit("/"), pos - 1).alias(
            "split_name"
        ),
        split_part("file_path", lit("/"), pos).alias("category_dir"),
        call_function(
            "substring_index", "file_path", lit("/"), pos - num_segments
        ).alias("name"),
        lit(True).alias("is_copy"),
        "size_bytes",
    )
    return (
        expected.unionByName(stored, allowMissingColumns=True)
        .groupBy(*folder_key, "name")
        .agg(
            bool_or(~is_copy).alias("is_wanted"),
            greatest(count_if(is_copy), lit(1)).alias("due_files"),
            count("size_bytes").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .filter("is_wanted")
        .groupBy(*folder_key)
        .agg(
            F.sum("n_files").alias("stored_files"),
            zeroifnull(F.sum("total_bytes")).alias("stored_bytes"),
            F.sum(col("due_files") - col("n_files")).alias("awaited_files"),
        )
    )


def resolve_photos(split_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add each row's resolved ``file_path`` and the number of matching split folders (``hits``).

    The train folder takes precedence, regardless of the row's own split.
    """
    stored = (
        files.filter(paths.is_split_photo())
        .groupBy(paths.strip_top_folder().alias("_wanted"))
        .agg(
            count("*").alias("hits"), bool_or(paths.is_train_path()).alias("_in_train")
        )
    )
    joined = join_lookup(
        split_rows.withColumn("_wanted", paths.path_in_split()), stored, ["_wanted"]
    )
    folder = when(col("_in_train"), TRAIN).when(~col("_in_train"), VAL)
    return joined.select(
        *split_rows.columns,
        zeroifnull("hits").cast("int").alias("hits"),
        concat(folder, lit("/"), "_wanted").alias("file_path"),
        coalesce(folder != col("split_name"), lit(False)).alias("from_other_split"),
    )


def count_files(files: DataFrame) -> DataFrame:
    """Count photos and bytes per category folder, per split and overall, as marked by ``grain``."""
    in_subfolder = paths.strip_top_folder().contains("/")
    photos = files.filter(paths.is_split_photo()).select(
        paths.path_segment(1).alias("split_name"),
        when(in_subfolder, paths.path_segment(2)).otherwise("").alias("category_dir"),
        "size_bytes",
    )
    folder_totals = photos.groupBy("split_name", "category_dir").agg(
        count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes")
    )
    # A rollup of empty input has no grand total, so add a zero row that belongs to no split.
    zero_row = files.sparkSession.range(1).select(
        lit(0).alias("n_files"), lit(0).alias("total_bytes")
    )
    grain = (
        when(grouping("split_name") == 1, "total")
        .when(grouping("category_dir") == 1, "split")
        .otherwise("category")
    )
    sums = [F.sum(name).alias(name) for name in ("n_files", "total_bytes")]
    return (
        folder_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup("split_name", "category_dir")
        .agg(grain.alias("grain"), *sums)
        .filter((col("n_files") > 0) | (col("grain") == "total"))
        .select("grain", "split_name", "category_dir", "n_files", "total_bytes")
    )


def with_digests(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``image_sha256`` to compare contents without shuffling them."""
    return files.withColumn("image_sha256", sha2("file_bytes", 256)).drop("file_bytes")


def plan_sync(split_rows: DataFrame, files: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``sync_action`` for each expected or stored path: add, replace, delete or keep."""
    sources = with_digests(_sources(files)).select(
        "source_path", col("image_sha256").alias("_wanted")
    )
    expected = build_destination_paths(split_rows).join(sources, "source_path")
    existing = with_digests(stored).select(
        "file_path", col("image_sha256").alias("_stored")
    )
    action = (
        when(col("_stored").isNull(), "add")
        .when(col("_wanted").isNull(), "delete")
        .when(col("_wanted") == col("_stored"), "keep")
        .otherwise("replace")
    )
    return expected.join(existing, "file_path", "full").select(
        "file_path",
        "source_path",
        "split_name",
        "category_dir",
        action.alias("sync_action"),
    )


def _estimate_write_partitions(photos: DataFrame) -> int:
    """Estimate partitions from data size: at least one per core, capped at the shuffle partitions."""
    total_bytes = photos.agg(F.sum("size_bytes")).first()[0] or 0
    cores = photos.sparkSession.sparkContext.defaultParallelism
    return min(
        max(cores, 1 + total_bytes // WRITTEN_BYTES_PER_TASK),
        get_shuffle_partitions(photos),
    )


def _sources(files: DataFrame) -> DataFrame:
    in_raw_folder = col("file_path").startswith(f"{paths.RAW_FOLDER}/")
    photos = files.filter(in_raw_folder & paths.is_photo())
    return photos.withColumnRenamed("file_path", "source_path")
