"""Tests for raw dataset validation and for building, profiling and exporting processed datasets."""

import csv
import hashlib
import json
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.odd_tables import CSV_EXPORTS, LISTED_CATEGORIES, random_csv
from trinket.operators.statistics import describe_dataset, profile_columns
from trinket.plans import preprocess
from trinket.plans.export import export_files, export_raw_folder
from trinket.plans.stores import PhotoStore
from trinket.queries import catalog, datasets
from trinket.sources.catalog_csv import (
    EXPORT_COLUMNS,
    parse_catalog_records,
    csv_chunks,
    parse_csv_headers,
)
from trinket.sources.csv_parts import MAX_PART_BYTES, read_csv_parts
from trinket.sources.datasets import PlainDataset, ProcessedDataset, RawDataset
from trinket.sources.folders import list_folder, with_contents, write_files
from trinket.sources.split_csv import publish_split_csv, read_split_csv
from trinket.sources.statistics_json import write_statistics
from trinket.sources.tables import FILE_SCHEMA, create_small_df, read_tables
from trinket.storage.location import Location
from trinket.storage.versions import VersionedFolder


def read_raw_files(data_dir) -> dict[str, dict]:
    return {file["file_path"]: file for file in plain.table(data_dir, "image_files")}


def create_file_folder(spark, folder: Path, contents: dict[str, bytes]) -> Location:
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return Location(spark, folder)


def read_json_document(folder: Location) -> dict:
    (file,) = Path(folder.path).glob("part-*")
    return json.loads(file.read_text())


def test_verify_raw_dataset(spark, data_dir):
    exports = [
        plain.parse_csv(file["csv_text"])
        for file in plain.table(data_dir, "style_files")
    ]
    valid_count = sum(
        bool(records) and {"id", "articleType"} <= set(records[0])
        for records in exports
    )
    files = {
        tuple(path.split("/")): file for path, file in read_raw_files(data_dir).items()
    }
    entries = {path[1] for path in files if path[0] == "images"}
    sizes = [
        file["size_bytes"]
        for path, file in files.items()
        if path[:-1] == ("images",) and path[-1].endswith(".jpg")
    ]
    counts = (
        len(exports),
        len(exports) - valid_count,
        len(entries),
        len(sizes),
        sizes.count(0),
    )
    expected = [(*counts, bool(valid_count and sizes))]
    assert_same_rows(datasets.verify_raw_dataset(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("contents", "expected"),
    [
        ({}, (0, 0, 0, 0, 0, False)),
        ({"styles.csv": b"id,articleType"}, (1, 0, 0, 0, 0, False)),
        (
            {"images/1.jpg": b"", "images/._1.jpg": b"x", "images/a/b": b""},
            (0, 0, 3, 2, 1, False),
        ),
    ],
)
def test_missing_exports_or_photos_fail_structure_check(
    spark, tmp_path, contents, expected
):
    raw = RawDataset.open(create_file_folder(spark, tmp_path / "raw", contents))
    assert tuple(preprocess.inspect_delivery(raw).first()) == expected


def test_preprocess_dataset(spark, data_dir):
    records = plain.listed(data_dir, plain.records(data_dir))
    files = read_raw_files(data_dir)
    quotas = plain.compute_train_quotas([record["article_type"] for record in records])
    expected = []
    for (category,), rows in plain.group_by(records, "article_type").items():
        copied = sum(f"images/{row['product_id']}.jpg" in files for row in rows)
        expected.append(
            (
                category,
                quotas[category],
                len(rows) - quotas[category],
                copied,
                len(rows) - copied,
            )
        )
    assert_same_rows(datasets.preprocess_dataset(spark, data_dir), expected)


def test_organize_images(spark, data_dir):
    accessories = plain.listed(data_dir, plain.table(data_dir, "styles"))
    rows = collect_dicts(datasets.organize_images(spark, data_dir))
    files = read_raw_files(data_dir)
    columns = ("product_id", "article_type")
    assert_same_rows(
        plain.select_columns(rows, *columns),
        plain.select_columns(accessories, *columns),
    )
    train_counts = Counter(
        row["article_type"] for row in rows if row["split_name"] == "train"
    )
    assert train_counts == Counter(
        plain.compute_train_quotas([row["article_type"] for row in accessories])
    )
    for row in rows:
        source = files.get(f"images/{row['product_id']}.jpg")
        assert row["category_dir"] == row["article_type"].replace("/", "_")
        assert row[
            "dest_path"
        ] == "{split_name}/{category_dir}/{product_id}.jpg".format(**row)
        assert row["copied"] == bool(source)
        assert row["modified_at"] == (source and source["modified_at"])
        assert row["image_sha256"] == (
            source and hashlib.sha256(source["file_bytes"]).hexdigest()
        )


def test_preprocess_is_complete_atomic_and_idempotent(
    spark, odd_dir, output, monkeypatch
):
    def read_snapshot():
        dataset = ProcessedDataset.open(output)
        return [
            collect_dicts(dataset.metadata()),
            collect_dicts(dataset.images()),
            collect_dicts(dataset.statistics()),
        ]

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    raw = RawDataset.open(Location(spark, odd_dir))
    files = read_raw_files(odd_dir)
    records = plain.listed(odd_dir, plain.records(odd_dir))
    counts = preprocess.preprocess(raw, output, LISTED_CATEGORIES)
    metadata, images, statistics = baseline = read_snapshot()

    assert (counts.records, counts.accessories) == (
        len(plain.records(odd_dir)),
        len(records),
    )
    assert_same_rows(
        plain.select_columns(metadata, *EXPORT_COLUMNS),
        plain.select_columns(records, *EXPORT_COLUMNS),
    )
    expected_images = {
        f"{split}/{category.replace('/', '_')}/{product_id}.jpg": files[source][
            "file_bytes"
        ]
        for split, category, product_id in plain.select_columns(
            metadata, "split_name", "article_type", "product_id"
        )
        if (source := f"images/{product_id}.jpg") in files
    }
    assert_same_rows(
        plain.select_columns(images, "file_path", "file_bytes"), expected_images.items()
    )
    document = read_json_document(VersionedFolder(output).current() / "statistics")
    assert document["total_images"] == len(expected_images)
    assert sum(document["categories"].values()) == counts.train

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ProcessedDataset, "write_statistics", raise_interrupt)
        preprocess.preprocess(raw, output, ["Cap"])
    after_interrupt = read_snapshot()
    preprocess.preprocess(raw, output, LISTED_CATEGORIES)
    for actual, expected in zip(after_interrupt + read_snapshot(), baseline + baseline):
        assert_same_rows(actual, expected)


def test_missing_columns_produce_empty_distributions(spark, odd_dir, output):
    split_df, files_df = read_tables(spark, odd_dir, "split_rows", "processed_files")
    write_statistics(
        describe_dataset(split_df.drop("base_colour", "season"), files_df), output
    )
    document = read_json_document(output)
    assert document["color_distribution"] == document["season_distribution"] == {}
    assert (
        list(document["categories"].values())
        == sorted(document["categories"].values())[::-1]
    )
    assert profile_columns(split_df, ["material"]).isEmpty()


def test_distributions_can_cover_both_splits(spark, odd_dir):
    split_df, files_df = read_tables(spark, odd_dir, "split_rows", "processed_files")
    statistics = describe_dataset(split_df, files_df, scope=["train", "val"]).collect()
    assert (
        sum(row.n for row in statistics if row.section == "categories")
        == split_df.count()
    )


def test_approx_catalog_distincts(spark, data_dir):
    styles = plain.table(data_dir, "styles")
    rows = catalog.approx_catalog_distincts(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(EXPORT_COLUMNS[:7])
    for name, non_null_count, missing_count, estimate in rows:
        values = [row[name] for row in styles if plain.value(row[name])]
        assert (non_null_count, missing_count) == (
            len(values),
            len(styles) - len(values),
        )
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_preprocess_and_export_round_trip_plain_files(spark, tmp_path, output):
    lines = "".join(f"{i},Belt/Strap,Casual\n" for i in range(5))
    contents = {f"images/{i}.jpg": b"x" * i for i in range(4)}
    contents["styles.csv"] = f"id,articleType,usage\n{lines}".encode()
    raw = create_file_folder(spark, tmp_path / "raw 50% é", contents)
    assert preprocess.preprocess_folder(raw, output, ["Belt/Strap"]) == (
        5,
        5,
        5,
        5,
        4,
        1,
    )

    folder = Path(export_files(ProcessedDataset.open(output), output / "plain").path)
    photos = {
        f"images/{f.name}": f.read_bytes() for f in folder.glob("*/Belt_Strap/*.jpg")
    }
    assert photos == {
        path: content for path, content in contents.items() if path != "styles.csv"
    }
    val_files = folder.glob("val_metadata.csv/*.csv")
    (row,) = (
        row
        for file in val_files
        for row in csv.DictReader(file.read_text().splitlines())
    )
    assert row == {"id": row["id"], "articleType": "Belt/Strap", "usage": "Casual"}


def test_export_processed_folder(spark, data_dir):
    exports = [
        plain.parse_csv(file["csv_text"])
        for file in plain.table(data_dir, "style_files")
    ]
    valid_exports = [
        lines for lines in exports if lines and {"id", "articleType"} <= set(lines[0])
    ]
    columns = sorted({name for lines in valid_exports for name in lines[0]})
    files = read_raw_files(data_dir)
    types = {row["article_type"] for row in plain.table(data_dir, "accessory_types")}
    expected = []
    for header, *lines in valid_exports:
        for line in lines:
            values = dict(zip(header, map(plain.value, line)))
            if (
                len(line) <= len(header)
                and values.get("id")
                and values.get("articleType") in types
            ):
                photo = files.get(f"images/{values['id']}.jpg")
                digest = photo and hashlib.sha256(photo["file_bytes"]).hexdigest()
                fields = [values.get(name) for name in columns]
                expected.append(
                    (values["id"], values["articleType"], columns, fields, digest)
                )

    rows = collect_dicts(datasets.export_processed_folder(spark, data_dir))
    train_counts = Counter(
        row["article_type"] for row in rows if row.pop("split_name") == "train"
    )
    assert Counter(repr(tuple(row.values())) for row in rows) == Counter(
        map(repr, expected)
    )
    assert train_counts == Counter(
        plain.compute_train_quotas([row[1] for row in expected])
    )


def test_export_preserves_column_names(spark, tmp_path, output):
    csv_bytes = (
        b'ID,split_name,,a.`b`,"x,""y""\n",articleType,id\n1,2,3, 4 ,"5\r\n6",Cap,7'
    )
    raw = create_file_folder(
        spark, tmp_path / "raw", {"a.csv": csv_bytes, "b.csv": b"id,unused\n1,2"}
    )
    (record,) = PlainDataset(export_raw_folder(raw, output)).records().collect()
    columns = ["ID", "split_name", "", "a.`b`", 'x,"y"\n', "articleType", "id"]
    assert record["values"] == dict(
        zip(columns, ["1", "2", "3", " 4 ", "5\r\n6", "Cap", "7"])
    )


def test_large_metadata_file_is_read_in_parts(spark, tmp_path, monkeypatch):
    note = "x" * 10_000 + "\r\n,y"
    large_csv = "id,note\n" + "".join(f'{i},"{note}"\n' for i in range(2000))
    contents = {
        "train_metadata.csv": large_csv.encode(),
        "val_metadata.csv": b"note,id\nz,7\n",
    }
    part_lengths = []

    def spy_csv_chunks(parts_df):
        part_lengths.extend(
            length for (length,) in parts_df.selectExpr("length(csv_text)").collect()
        )
        return csv_chunks(parts_df)

    monkeypatch.setattr("trinket.sources.datasets.csv_chunks", spy_csv_chunks)
    records_df = PlainDataset(create_file_folder(spark, tmp_path, contents)).records()
    assert max(part_lengths) < MAX_PART_BYTES + 2 * len(note) < len(large_csv)
    expected = [("val", "7", "z"), *(("train", str(i), note) for i in range(2000))]
    assert_same_rows(
        records_df.select("split_name", "values.id", "values.note"), expected
    )


def test_long_category_names_are_preserved(spark, output):
    categories = ["x" * 81, "\N{HANDBAG}" * 62, "y" * 249, "#" * 82, "?" * 83, "nul\0"]
    rows = [(str(i), category) for i, category in enumerate(categories)]
    files = [(f"images/{product_id}.jpg", None, 1, b"x") for product_id, _ in rows]
    catalog_df = create_small_df(spark, rows, "product_id string, article_type string")
    preprocess.publish_dataset(
        catalog_df, create_small_df(spark, files, FILE_SCHEMA), output
    )
    photos_df = ProcessedDataset.open(output).images()
    actual_df = photos_df.selectExpr("category_dir", "folder = category_dir")
    assert_same_rows(
        actual_df, zip(categories, [True, True, False, True, False, False])
    )


def test_write_files_rejects_path_traversal(spark, output):
    files_df = spark.createDataFrame(
        [("train/../../x.jpg", b"")], ["file_path", "file_bytes"]
    )
    with pytest.raises(Exception, match="outside the output folder"):
        write_files(files_df, output)


@pytest.mark.parametrize("piece_bytes", [1, 7, 64])
def test_read_csv_parts_matches_whole_file_read(spark, tmp_path, piece_bytes):
    texts = CSV_EXPORTS + [
        random_csv(random.Random(seed), most_records=25) for seed in range(40)
    ]
    folder = create_file_folder(
        spark, tmp_path, {f"{n}.csv": t.encode() for n, t in enumerate(texts)}
    )
    listing_df = list_folder(folder)
    whole_files_df = with_contents(listing_df, folder).selectExpr(
        "*", "string(file_bytes) AS csv_text"
    )
    parts_df = read_csv_parts(listing_df, folder, piece_bytes)
    assert parts_df.count() > 2 * len(texts)
    assert_same_rows(parse_csv_headers(parts_df), parse_csv_headers(whole_files_df))
    assert_same_rows(
        parse_catalog_records(csv_chunks(parts_df)),
        parse_catalog_records(csv_chunks(whole_files_df)),
    )


def test_metadata_round_trips_through_csv(spark, output):
    rng, alphabet = (
        random.Random(0),
        " ,\"\\\n\r\t\0#'aé\N{HANDBAG}\N{ZERO WIDTH NO-BREAK SPACE}",
    )
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(4000)]
    texts += ["007", "7.0", "NA", None, "x" * 2_000_000, "y"]
    rows = [
        (a, n, rng.choice(["train", "val"]), b)
        for n, (a, b) in enumerate(pairwise(texts))
    ]
    df = spark.createDataFrame(
        rows, "first string, row_no long, split_name string, last string"
    )
    publish_split_csv(df.limit(3), output)
    publish_split_csv(df, output)
    expected = [(plain.value(a), n, split, plain.value(b)) for a, n, split, b in rows]
    assert_same_rows(read_split_csv(output, df.schema), expected)


def test_sync_writes_only_changes_and_is_idempotent(spark, odd_dir, output):
    stored_df, *inputs = read_tables(
        spark, odd_dir, "processed_files", "split_rows", "image_files"
    )
    store = PhotoStore(output)
    store.put(stored_df)
    action_counts = Counter(row.sync_action for row in store.sync(*inputs).collect())
    assert set(action_counts) == {"add", "replace", "delete", "keep"}
    synced_version = VersionedFolder(output).current()
    assert (
        spark.read.parquet(f"{synced_version}/rows").count()
        == action_counts.total() - action_counts["keep"]
    )
    assert {row.sync_action for row in PhotoStore(output).sync(*inputs).collect()} == {
        "keep"
    }
    assert VersionedFolder(output).current().path == synced_version.path
