"""Read CSV files of any size in parallel, including files with multiline fields.

Large files are split into blocks at line breaks. Whether a line break ends a record or falls inside
quotes depends on all preceding content, so each block is scanned with both initial quote states.
Chaining the scan results locates each block's first record boundary, where tasks start reading.
"""

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    last,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from trinket.functions.csv_text import (
    QUOTED_TEXT_PATTERN,
    UNQUOTED_TEXT_PATTERN,
    extract_first_record,
)
from trinket.scaling.joins import SmallTable, get_shuffle_partitions
from trinket.sources.folders import open_file_system
from trinket.storage.location import Location
from trinket.storage.scratch import checkpoint

MAX_PART_BYTES = 16 << 20

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode()
# A record's last quoted field may be unterminated at the block's end; a capture group flags this.
_FIELD = rf'(?:"{QUOTED_TEXT_PATTERN}(?:"|(\Z)))?+{UNQUOTED_TEXT_PATTERN}'
_RECORD = re.compile(rf"(?!\r?\n|\Z){_FIELD}(?:,{_FIELD})*+".encode())

_SCAN_RESULT_DDL = "struct<start: bigint, records: bigint, ends_inside: boolean>"
_SCAN_RESULT_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "records": pa.int64(), "ends_inside": pa.bool_()}
)


def read_csv_parts(
    listing: DataFrame, root: Location, block_bytes: int = MAX_PART_BYTES
) -> DataFrame:
    """Read the listed files as record-aligned parts of up to roughly ``block_bytes`` each.

    Each part has ``file_path``, ``modified_at``, ``csv_text`` and ``records_before`` (the number of
    preceding records). Parts of files larger than ``block_bytes`` also have ``header_text``.
    """
    is_large = col("size_bytes") > block_bytes
    small_files = listing.filter(~is_large).withColumns(
        {"start": lit(0), "stop": col("size_bytes"), "records_before": lit(0)}
    )
    parts = _read_ranges(
        checkpoint(_compute_record_ranges(listing.filter(is_large), root, block_bytes)),
        root,
    )
    headers = (
        parts.filter(col("records_before") == 0)
        .groupBy("file_path")
        .agg(F.max(extract_first_record("csv_text")).alias("header_text"))
    )
    parts = SmallTable(headers).add_to(parts, ["file_path"])
    return parts.unionByName(_read_ranges(small_files, root), allowMissingColumns=True)


def _compute_record_ranges(
    files: DataFrame, root: Location, block_bytes: int
) -> DataFrame:
    """Compute record-aligned byte ranges (``start`` to ``stop``) that cover each file."""
    root_uri = root.uri

    @arrow_udf(f"array<{_SCAN_RESULT_DDL}>")
    def scan_blocks(paths: pa.Array, offsets: pa.Array) -> pa.Array:
        file_system = open_file_system(root_uri)
        scan_results = []
        for path, offset in zip(paths.to_pylist(), offsets.to_pylist()):
            with io.BufferedReader(file_system.open_input_file(path)) as file:
                start, lines = _read_complete_lines(file, offset, block_bytes)
            scan_results.append(
                [_scan_records(start, lines, in_quotes) for in_quotes in (False, True)]
            )
        return pa.array(scan_results, pa.list_(_SCAN_RESULT_ARROW_TYPE))

    offsets = sequence(lit(0), col("size_bytes") - 1, lit(block_bytes))
    blocks = files.withColumn("offset", explode(offsets))
    blocks = blocks.repartition(get_shuffle_partitions(files), "file_path", "offset")
    blocks = blocks.withColumn("findings", scan_blocks("file_path", "offset"))

    # A block resets the quote state to a fixed value, preserves it, or flips it. Its initial state
    # is therefore the value of the most recent reset, toggled once for each flip since then.
    file_window = Window.partitionBy("file_path").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_state_if_unquoted, end_state_if_quoted = (
        col("findings")[state]["ends_inside"] for state in (0, 1)
    )
    blocks = blocks.withColumn(
        "flips",
        count_if(end_state_if_unquoted & ~end_state_if_quoted).over(preceding_window),
    )
    reset_state = when(
        end_state_if_unquoted == end_state_if_quoted,
        end_state_if_quoted.cast("int") + col("flips"),
    )
    starts_in_quotes = (
        zeroifnull(last(reset_state, True).over(preceding_window)) + col("flips")
    ) % 2
    blocks = blocks.withColumn("finding", get("findings", starts_in_quotes.cast("int")))

    is_first = col("offset") == 0
    start = when(is_first, 0).otherwise(col("finding.start"))
    ranges = blocks.filter(is_first | (col("finding.records") > 0)).select(
        "file_path",
        "modified_at",
        # Include the preceding newline so the range is not mistaken for the start of the file.
        greatest(start - 1, lit(0)).alias("start"),
        coalesce(lead(start).over(file_window), "size_bytes").alias("stop"),
        zeroifnull(F.sum("finding.records").over(preceding_window)).alias(
            "records_before"
        ),
    )
    return ranges.repartition(get_shuffle_partitions(files), "file_path", "start")


def _read_complete_lines(
    file: io.BufferedReader, offset: int, length: int
) -> tuple[int, bytes]:
    """Return the start offset and content of the lines that begin within a byte range."""
    file.seek(max(offset - 1, 0))
    start = offset - 1 + len(file.readline()) if offset else 0
    lines = file.read(max(offset + length - start, 0))
    if lines and not lines.endswith(b"\n"):
        lines += file.readline()
    return start, lines if offset else lines.removeprefix(_BYTE_ORDER_MARK)


def _scan_records(
    start: int, lines: bytes, starts_in_quotes: bool
) -> tuple[int, int, bool]:
    """Return the first offset and count of records starting in a block, and its end quote state."""
    quote_prefix = b'"' if starts_in_quotes else b""
    record_count, ends_in_quotes = 0, False
    for record in _RECORD.finditer(quote_prefix + lines):
        ends_in_quotes = record.lastindex is not None
        if record.start() >= len(quote_prefix):
            start += 0 if record_count else record.start() - len(quote_prefix)
            record_count += 1
    return start, record_count, ends_in_quotes


def _read_ranges(ranges: DataFrame, root: Location) -> DataFrame:
    root_uri = root.uri

    @arrow_udf("binary")
    def read_range_bytes(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        file_system = open_file_system(root_uri)
        for batch in batches:
            for path, start, stop in zip(*(values.to_pylist() for values in batch)):
                with file_system.open_input_file(path) as file:
                    yield pa.array([file.read_at(stop - start, start)], pa.binary())

    text = (
        read_range_bytes("file_path", "start", "stop").cast("string").alias("csv_text")
    )
    return ranges.select("file_path", "modified_at", "records_before", text)
