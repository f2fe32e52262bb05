"""Read and write processed dataset statistics as a single JSON document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    to_json,
    when,
)

from trinket.storage.location import Location
from trinket.storage.reruns import create_append_writer, write_idempotently

# Statistics document keys: three counts, and three distributions mapped to their source columns.
IMAGES_SECTION = "images"
IMAGE_COUNTS = ("total_images", "train_images", "val_images")
DISTRIBUTIONS = {
    "categories": "article_type",
    "color_distribution": "base_colour",
    "season_distribution": "season",
}

_SCHEMA = ", ".join(
    [f"{name} bigint" for name in IMAGE_COUNTS]
    + [f"{name} map<string, bigint>" for name in DISTRIBUTIONS]
)


def write_statistics(statistics: DataFrame, folder: Location) -> None:
    """Write rows of ``section``, ``item`` and ``n`` as one document, most frequent items first."""
    counts = [_image_count(name).alias(name) for name in IMAGE_COUNTS]
    distributions = [_distribution(name).alias(name) for name in DISTRIBUTIONS]
    write_idempotently(
        statistics.agg(to_json(struct(*counts, *distributions)).alias("value")),
        folder,
        lambda document: create_append_writer(document).text(folder.path),
        lambda: folder.spark.read.text(folder.path),
    )


def read_statistics(folder: Location) -> DataFrame:
    """Read a statistics document as rows of ``section``, ``item`` and ``n``."""
    document = folder.spark.read.schema(_SCHEMA).json(folder.path, mode="FAILFAST")
    image_counts = map_from_arrays(lit(list(IMAGE_COUNTS)), array(*IMAGE_COUNTS))
    sections = document.withColumn(IMAGES_SECTION, image_counts).unpivot(
        [], [IMAGES_SECTION, *DISTRIBUTIONS], "section", "counts"
    )
    return sections.select("section", explode("counts").alias("item", "n"))


def _image_count(item: str) -> Column:
    matches_item = (col("section") == IMAGES_SECTION) & (col("item") == item)
    return F.max(when(matches_item, col("n")))


def _distribution(section: str) -> Column:
    entry = when(col("section") == section, struct(-col("n"), "item", "n"))
    entries = sort_array(collect_list(entry))
    return map_from_arrays(entries["item"], entries["n"])
