"""Read and write training histories as JSON: four per-epoch metric arrays and the best accuracy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_json,
    get,
    greatest,
    inline,
    lit,
    md5,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)

from trinket.functions.common import evaluate_once
from trinket.sources.tables import read_published, write_with_schema
from trinket.storage.location import Location
from trinket.storage.reruns import fingerprint
from trinket.storage.scratch import checkpoint
from trinket.storage.versions import VersionedFolder

# Maps each epoch metric to the JSON key of its array.
METRIC_TO_JSON_KEY = {
    "train_loss": "train_losses",
    "val_loss": "val_losses",
    "train_acc": "train_accs",
    "val_acc": "val_accs",
}
METRICS = tuple(METRIC_TO_JSON_KEY)

_METRIC_ARRAYS_DDL = ", ".join(
    f"{name} array<double>" for name in METRIC_TO_JSON_KEY.values()
)
_HISTORY_SCHEMA = f"{_METRIC_ARRAYS_DDL}, best_val_acc double"

# Spark parses these tokens as numbers, but only unquoted NaN, Infinity and -Infinity are valid.
# Replacing them with a placeholder is harmless inside a string and a parse error anywhere else.
_INVALID_NUMBER_PATTERN = r'(?<=")(?:NaN|-?Infinity)(?=")|\+Infinity|INF'


def parse_histories(files: DataFrame) -> DataFrame:
    """Replace ``json_text`` with a ``history`` struct, which is null for invalid documents.

    A valid document is a single complete JSON object whose five keys, where present, have the
    expected types. Spark's parser ignores trailing content, so the text is parsed as the first
    element of an array whose second element must be a sentinel. The sentinel is the text's own
    hash, so it cannot appear in the text.
    """
    text = col("json_text")
    sentinel = md5(text)
    # Prefilter: few documents contain these letters, and the check is much cheaper than the regex.
    may_have_invalid_number = text.contains("N") | text.contains("I")
    text = when(
        may_have_invalid_number, regexp_replace(text, _INVALID_NUMBER_PATTERN, "word")
    ).otherwise(text)
    wrapped = concat(
        lit('{"items": ['), text, lit(', {"_end": "'), sentinel, lit('"}]}')
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<{_HISTORY_SCHEMA}, _end string>>, _corrupt string",
        {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"},
    )
    items = col("_parsed.items")
    is_valid = (
        col("_parsed._corrupt").isNull()
        & (size(items) == 2)
        & (get(items, 1)["_end"] == sentinel)
    )
    return (
        files.withColumn("_parsed", evaluate_once(parsed))
        .withColumn("history", when(is_valid, get(items, 0)))
        .drop("json_text", "_parsed")
    )


def history_length() -> Column:
    """Return the length of the longest metric array in ``history``, or zero if there are none."""
    sizes = (array_size(f"history.{name}") for name in METRIC_TO_JSON_KEY.values())
    return greatest(lit(0), *sizes)


def write_histories(histories: DataFrame, output: Location) -> None:
    """Publish a table of ``run_id`` and ``json_text``, with exactly the five history keys.

    Storing one row per document avoids a file per run, and ``parse_histories`` can read the result.
    The write is skipped if the published version already contains the same histories.
    """
    history_json = to_json(struct(*METRIC_TO_JSON_KEY.values(), "best_val_acc"))
    # Plotting code typically uses Python's json module, which expects NaN and Infinity unquoted.
    document = regexp_replace(history_json, '"(NaN|-?Infinity)"', "$1")
    files = checkpoint(histories.select("run_id", document.alias("json_text")))
    VersionedFolder(output).publish_once(
        fingerprint(files), lambda version: write_with_schema(files, version / "rows")
    )


def read_histories(output: Location) -> DataFrame:
    """Read the output of ``write_histories`` as ``run_id`` plus one column per history key."""
    history = from_json("json_text", _HISTORY_SCHEMA, {"mode": "FAILFAST"})
    return read_published(output).select("run_id", inline(array(history)))
