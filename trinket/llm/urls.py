"""Apply URL allowlists and blocklists of any size using a sort-merge range join.

The join key is the host with its labels reversed, followed by the path, so a rule covers the
interval of all keys prefixed by its own. A URL is looked up under each of its domain suffixes that
has as many labels as some rule's host. Rules and lookups are partitioned into the same key ranges
and sorted together. Prefix intervals nest, so a sweep only needs a stack of active rules, with the
longest matching prefix on top.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from trinket.functions.common import ColumnOrName
from trinket.llm.columns import sanitize_text
from trinket.llm.ranges import SplitRequest, KeyRanges
from trinket.scaling.joins import join_lookup, get_shuffle_partitions
from trinket.storage.scratch import checkpoint, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
RANGES_PER_TASK = 4

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters
    lowercased; it includes any port or user name. The path then runs to ``?``, ``#`` or the end.
    Both are empty for a null URL or one without ``://``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path; a null path is treated as empty. Rules without a host, or with a
    verdict other than allow or block, are ignored. The longest matching rule takes precedence, with
    ties going to the longer host and then to block. ``rule`` holds that rule's host and path; if
    none matches, it is null and the verdict is ``default``. All rows of ``pages`` are kept,
    including duplicates. Each distinct address is looked up once. Other columns are preserved
    unless an output column has the same name. Either input may be empty.
    """
    url_parts = struct(
        _ascii_lower(
            regexp_extract(sanitize_text(url_col), _HOST_PATH_PATTERN, 1)
        ).alias("host"),
        regexp_extract(sanitize_text(url_col), _HOST_PATH_PATTERN, 2).alias("path"),
    )
    parsed_df = pages.select(struct("*").alias("page"), url_parts.alias("parts"))
    parsed_df = parsed_df.withColumn("address", concat("parts.host", "parts.path"))

    intervals = checkpoint(_build_rule_intervals(rules))
    lookups = materialize(
        _build_lookup_keys(parsed_df.select("address").distinct(), intervals), "lookups"
    )
    best_matches_df = (
        _match_rules(lookups, intervals)
        .groupBy("address")
        .agg(F.max("rule").alias("rule"))
    )

    joined_df = join_lookup(parsed_df, best_matches_df, ["address"])
    result_cols = {
        "host": col("parts.host"),
        "path": col("parts.path"),
        "rule": col("rule.name"),
        "verdict": coalesce("rule.verdict", lit(default)),
    }
    passthrough_cols = {
        name: col("page")[name]
        for name in pages.columns
        if name.lower() not in result_cols
    }
    return joined_df.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | result_cols).items()
        )
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Return the rows that ``evaluate_urls`` allows, unchanged."""
    packed_df = pages.select(struct("*").alias("row"), col(url_col).alias("url"))
    return (
        evaluate_urls(packed_df, rules, default)
        .filter(col("verdict") == ALLOW)
        .select("row.*")
    )


def _ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reverse_host_labels(host: ColumnOrName) -> Column:
    return reverse(split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    """Build the join key. Hosts contain no slash, so prefixes never match across domains."""
    return concat(array_join(labels, "."), lit("/"), path)


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Deduplicate the valid rules and return each with its key ``prefix`` and host ``depth``."""
    host, path = col("host"), col("path")
    rule = struct(
        (length(host) + length(path)).alias("length"),
        length(host).alias("host_length"),
        when(col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
        concat(host, path).alias("name"),
    )
    return (
        rules.filter(
            col("verdict").isin(ALLOW, BLOCK) & (host != "") & ~host.contains("/")
        )
        .groupBy(
            _ascii_lower(sanitize_text(host)).alias("host"),
            sanitize_text(path).alias("path"),
        )
        .agg(F.max(col("verdict") == BLOCK).alias("blocks"))
        .select(
            _key(_reverse_host_labels(host), path).alias("prefix"),
            size(_reverse_host_labels(host)).alias("depth"),
            rule.alias("rule"),
        )
    )


def _build_lookup_keys(addresses: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build a lookup ``key`` per address and domain suffix, with the address as a tiebreaker."""
    depths = intervals.agg(collect_set("depth")).first()[0]
    host = substring_index("address", "/", 1)
    domain_labels = F.slice(_reverse_host_labels(host), 1, col("depth"))
    join_key = _key(domain_labels, substr("address", length(host) + 1))
    return (
        addresses.withColumn("depth", explode(lit(depths).cast("array<int>")))
        .filter(col("depth") <= size(_reverse_host_labels(host)))
        .select(struct(join_key.alias("start"), "address").alias("key"))
    )


def _match_rules(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Find the ``rule`` with the longest matching prefix for each ``address`` and domain suffix."""
    rule_key = struct(
        col("prefix").alias("start"), lit(None).cast("string").alias("address")
    )
    keys = lookups.union(intervals.select(rule_key)).withColumn("size", lit(1))
    split_request = SplitRequest.even(
        keys.count(), RANGES_PER_TASK * get_shuffle_partitions(keys)
    )
    ranges = KeyRanges(keys.schema["key"].dataType).subdivide(
        keys, {0: split_request}, seed=0
    )

    # Replicate each rule to every range that its interval overlaps.
    last_range = ranges.count_splitters(
        lambda splitter: left(splitter["key"]["start"], length("prefix"))
        <= col("prefix")
    )
    overlapping_range = explode(sequence(ranges.index(rule_key), last_range)).alias(
        "range"
    )
    events = intervals.select(
        overlapping_range, col("prefix").alias("start"), "rule"
    ).unionByName(
        lookups.select(ranges.index(col("key")).alias("range"), "key.*"),
        allowMissingColumns=True,
    )
    sorted_events = events.repartition("range").sortWithinPartitions(
        "range", "start", "address"
    )
    return sorted_events.mapInArrow(
        _sweep_intervals, events.select("address", "rule").schema
    )


def _sweep_intervals(events: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    active_rules: list[tuple[str, dict]] = []
    for batch in events:
        batch_rules = iter(batch["rule"].drop_null().to_pylist())
        is_rule = batch["rule"].is_valid().to_numpy(zero_copy_only=False).tolist()
        matched_indices, matched_rules = [], []
        for index, key in enumerate(batch["start"].to_numpy(zero_copy_only=False)):
            while active_rules and not key.startswith(active_rules[-1][0]):
                active_rules.pop()
            if is_rule[index]:
                active_rules.append((key, next(batch_rules)))
            elif active_rules:
                matched_indices.append(index)
                matched_rules.append(active_rules[-1][1])
        addresses = batch["address"].take(pa.array(matched_indices, pa.int32()))
        rules = pa.array(matched_rules, batch["rule"].type)
        yield pa.record_batch({"address": addresses, "rule": rules})
