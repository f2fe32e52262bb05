"""Plain single-machine versions of the rules, written for clarity, to check the jobs against."""

import json
from collections import Counter
from functools import cache

import numpy as np
import pyarrow.parquet as pq

from trinket.sources.catalog_csv import HEADER_TO_COLUMN
from trinket.sources.history_json import METRIC_TO_JSON_KEY
from trinket.sources.tables import table_path
from trinket.vocabulary import FEATURE_DIMS, MISSING_MARKERS


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def value(text: str | None) -> str | None:
    return None if text in MISSING_MARKERS else text


def parse_csv(text: str) -> list[list[str]]:
    """Walk through the text one character at a time."""
    text = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}") + "\r\n"
    records, fields, field = [], [], ""
    place = 0
    field_start = 0
    record_start = 0
    in_quotes = False
    while place < len(text):
        character = text[place]
        pair = text[place : place + 2]
        step = 1
        if in_quotes and pair == '""':
            field, step = field + '"', 2
        elif character == '"' and (in_quotes or place == field_start):
            in_quotes = not in_quotes
        elif not in_quotes and character == ",":
            fields = [*fields, field]
            field = ""
            field_start = place + 1
        elif not in_quotes and (character == "\n" or pair == "\r\n"):
            if place > record_start:
                records.append([*fields, field])
            step = 2 if pair == "\r\n" else 1
            fields = []
            field = ""
            field_start = place + step
            record_start = place + step
        else:
            field += character
        place += step
    return records


def records(data_dir: str) -> list[dict]:
    """Every record of every export with its catalogue columns and its reason for rejection."""
    result = []
    for file in table(data_dir, "style_files"):
        header, *rest = parse_csv(file["csv_text"]) or [[]]
        for number, fields in enumerate(rest, 1):
            named = dict(zip(header, fields))
            record = {
                name: value(named.get(key)) for key, name in HEADER_TO_COLUMN.items()
            }
            faults = {
                "too_many_fields": len(fields) > len(header),
                "missing_id": record["product_id"] is None,
                "missing_type": record["article_type"] is None,
            }
            reason = next((fault for fault, applies in faults.items() if applies), None)
            origin = {
                **file,
                "record_no": number,
                "field_count": len(fields),
                "reason": reason,
            }
            result.append(origin | record)
    return result


def listed(data_dir: str, rows: list[dict]) -> list[dict]:
    """The usable rows or records of a listed type."""
    types = {row["article_type"] for row in table(data_dir, "accessory_types")}
    return [
        row
        for row in rows
        if row["article_type"] in types
        and value(row["product_id"])
        and not row.get("reason")
    ]


def compute_train_quotas(types: list[str], train_percent: int = 80) -> dict[str, int]:
    sizes, total = Counter(types), len(types)
    places = total * train_percent // 100
    result = {name: size * places // total for name, size in sizes.items()}
    queue = sorted(sizes, key=lambda n: (sizes[n] > 1, -(sizes[n] * places % total), n))
    for name in queue[: places - sum(result.values())]:
        result[name] += 1
    return result


def get_latest_vectors(data_dir: str, backbone: str) -> dict[str, dict]:
    """Each product's latest sound extraction."""
    return {
        row["product_id"]: row
        for row in sorted(
            table(data_dir, "image_features"), key=lambda row: row["extracted_at"]
        )
        if row["backbone"] == backbone
        and len(row["features"] or []) == FEATURE_DIMS[backbone]
        and np.isfinite(np.array(row["features"], float)).all()
    }


def get_best_checkpoint(data_dir: str, backbone: str) -> dict:
    saved = [
        row for row in table(data_dir, "checkpoints") if row["backbone"] == backbone
    ]
    return min(saved, key=lambda row: (-row["val_acc"], row["checkpoint_id"]))


class ReferenceHead:
    """A row of the checkpoints table, applied to one vector at a time."""

    def __init__(self, saved: dict):
        self.categories = saved["categories"]
        self.weights = {
            name: np.array(values)
            for name, values in saved.items()
            if name.endswith(("_weight", "_bias")) and values is not None
        }

    def embed(self, vector) -> np.ndarray:
        x, weights = np.array(vector, float), self.weights
        if "hidden_weight" in weights:
            return np.maximum(0, weights["hidden_weight"] @ x + weights["hidden_bias"])
        standardised = (x - x.mean()) / np.sqrt(x.var() + 0.00001)
        return standardised * weights["norm_weight"] + weights["norm_bias"]

    def logits(self, vector) -> np.ndarray:
        return (
            self.weights["out_weight"] @ self.embed(vector) + self.weights["out_bias"]
        )

    def predict(self, vector) -> tuple[str, float]:
        logits = self.logits(vector)
        return self.categories[logits.argmax()], float(
            100 * np.exp(-loss(logits, logits.argmax()))
        )


def loss(logits: np.ndarray, label: int) -> float:
    return float(np.logaddexp.reduce(logits) - logits[label])


def examples(data_dir: str, backbone: str, split_name: str) -> list[dict]:
    """A split's rows in order, each with its ``vector`` and ``is_fallback``."""
    vectors = get_latest_vectors(data_dir, backbone)
    zeros = {"features": [0.0] * FEATURE_DIMS[backbone]}
    return [
        {
            **row,
            "vector": vectors.get(row["product_id"], zeros)["features"],
            "is_fallback": row["product_id"] not in vectors,
        }
        for row in sorted(table(data_dir, "split_rows"), key=lambda row: row["row_no"])
        if row["split_name"] == split_name
    ]


def predictions(data_dir: str, saved: dict) -> list[dict]:
    """The validation rows with a checkpoint's ``predicted``, ``confidence`` and ``is_correct``."""
    head = ReferenceHead(saved)
    rows = examples(data_dir, saved["backbone"], "val")
    for row in rows:
        row["predicted"], row["confidence"] = head.predict(row["vector"])
        row["is_correct"] = row["predicted"] == row["article_type"]
    return rows


def parse_training_history(json_text: str) -> list[tuple]:
    """(epoch, four metrics, best accuracy) for each epoch of a usable history document."""
    try:
        document = json.loads(json_text, parse_int=float)
    except ValueError:
        return []
    if not isinstance(document, dict):
        return []
    lists = [
        [] if document.get(key) is None else document[key]
        for key in METRIC_TO_JSON_KEY.values()
    ]
    best = document.get("best_val_acc")
    if not all(isinstance(values, list) for values in lists):
        return []
    if not all(isinstance(number, float | None) for number in sum(lists, [best])):
        return []
    return [
        (
            place + 1,
            *(values[place] if place < len(values) else None for values in lists),
            best,
        )
        for place in range(max(map(len, lists)))
    ]


def group_by(rows: list[dict], *names: str) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in names), []).append(row)
    return groups


def select_columns(rows: list[dict], *names: str) -> list[tuple]:
    return [tuple(row[name] for name in names) for row in rows]
