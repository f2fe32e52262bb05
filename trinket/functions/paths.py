"""Photo paths: ``images/<id>.jpg`` when raw, ``<split>/<category>/<id>.jpg`` when processed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    replace,
    sha2,
    split_part,
    substr,
    when,
)

from trinket.functions.common import ColumnOrName, column
from trinket.vocabulary import TRAIN, VAL

RAW_FOLDER = "images"
PHOTO_EXTENSION = ".jpg"

_MAX_NAME_BYTES = 255
# Characters that Spark percent-encodes (three bytes each) in partition folder names.
_ESCAPED_CHAR_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def category_dir(article_type: ColumnOrName = "article_type") -> Column:
    """Convert an article type to a folder name by replacing slashes with underscores."""
    return replace(article_type, lit("/"), lit("_"))


def to_partition_value(value: ColumnOrName, partition_column: str) -> Column:
    """Return the value, or its SHA-256 hash if it would make an invalid partition folder name."""
    value = column(value)
    escaped_length = octet_length(value) + 2 * regexp_count(
        value, lit(_ESCAPED_CHAR_PATTERN)
    )
    within_limit = escaped_length + len(f"{partition_column}=") <= _MAX_NAME_BYTES
    return when(within_limit & ~value.contains("\0"), value).otherwise(sha2(value, 256))


def raw_path(product_id: ColumnOrName = "product_id") -> Column:
    """Build the path of a product's photo in the raw folder."""
    return concat(lit(f"{RAW_FOLDER}/"), product_id, lit(PHOTO_EXTENSION))


def path_in_split() -> Column:
    """Build ``<category>/<id>.jpg`` from the ``article_type`` and ``product_id`` columns."""
    return concat(category_dir(), lit("/"), "product_id", lit(PHOTO_EXTENSION))


def processed_path() -> Column:
    """Build ``<split>/<category>/<id>.jpg`` from a row of split metadata."""
    return concat("split_name", lit("/"), path_in_split())


def path_segment(index: int, path: ColumnOrName = "file_path") -> Column:
    """Return the path segment at a 1-based index; negative indices count from the end."""
    return split_part(path, lit("/"), lit(index))


def parent_folder(path: ColumnOrName = "file_path") -> Column:
    """Return the path before its last slash, or an empty string if it has none."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def strip_top_folder(path: ColumnOrName = "file_path") -> Column:
    """Return the path after its first slash."""
    return substr(path, instr(path, "/") + 1)


def photo_id(path: ColumnOrName = "file_path") -> Column:
    """Return a photo's file name without its folder or extension."""
    file_name = path_segment(-1, path)
    return left(file_name, length(file_name) - len(PHOTO_EXTENSION))


def is_photo(path: ColumnOrName = "file_path") -> Column:
    """Check whether the path has the photo extension (case-sensitive)."""
    return column(path).endswith(PHOTO_EXTENSION)


def is_raw_photo(path: ColumnOrName = "file_path") -> Column:
    """Check whether the path exactly matches ``images/<id>.jpg``."""
    return _is_photo_at_depth(column(path), RAW_FOLDER, subfolders=0)


def is_category_photo(split_name: str, path: ColumnOrName = "file_path") -> Column:
    """Check whether the path exactly matches ``<split_name>/<category>/<name>.jpg``."""
    return _is_photo_at_depth(column(path), split_name, subfolders=1)


def is_split_photo(path: ColumnOrName = "file_path") -> Column:
    """Check whether the path is a photo at any depth under the train or validation folder."""
    path = column(path)
    return (path.startswith(f"{TRAIN}/") | path.startswith(f"{VAL}/")) & is_photo(path)


def is_train_path(path: ColumnOrName = "file_path") -> Column:
    """Check whether the path is in the train folder, which takes precedence in photo lookups."""
    return column(path).startswith(f"{TRAIN}/")


def _is_photo_at_depth(path: Column, top_folder: str, subfolders: int) -> Column:
    # The prefix filter can be pushed down to Parquet to skip row groups.
    pattern = rf"\A[^/]+(?:/[^/]+){{{subfolders + 1}}}\Q{PHOTO_EXTENSION}\E\z"
    return path.startswith(f"{top_folder}/") & path.rlike(pattern)
