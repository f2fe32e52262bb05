"""Tests for parsing catalog CSV exports and upserting them into the catalog store."""

import logging
import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id, transform

from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import BOM, at, random_csv
from trinket.functions.csv_text import split_fields, split_records
from trinket.operators import catalog
from trinket.plans.catalog import CatalogStore, load_exports, quarantine_rejects
from trinket.queries import exports
from trinket.sources.catalog_csv import (
    EXPORT_COLUMNS,
    parse_catalog_records,
    csv_chunks,
)
from trinket.sources.tables import SCHEMAS, read_published, read_table


def build_csv_chunks(spark, *texts, **options):
    files = [(f"{i}.csv", at(i), text) for i, text in enumerate(texts)]
    return csv_chunks(spark.createDataFrame(files, SCHEMAS["style_files"]), **options)


def test_load_catalog(spark, data_dir):
    valid_records = [
        record for record in plain.records(data_dir) if not record["reason"]
    ]
    expected = plain.select_columns(valid_records, "file_path", *EXPORT_COLUMNS)
    assert_same_rows(exports.load_catalog(spark, data_dir), expected)


def test_catalog_rejects(spark, data_dir):
    rejected_records = [
        record for record in plain.records(data_dir) if record["reason"]
    ]
    expected = plain.select_columns(
        rejected_records, "file_path", "record_no", "field_count", "reason"
    )
    assert_same_rows(exports.catalog_rejects(spark, data_dir), expected)


def test_catalog_stage_counts(spark, data_dir):
    records = plain.records(data_dir)
    accessory_count = len(plain.listed(data_dir, records))
    expected = {
        "records": len(records),
        "loaded": sum(record["reason"] != "too_many_fields" for record in records),
        "cleaned": sum(record["reason"] is None for record in records),
        "accessories": accessory_count,
        "val": -(-accessory_count // 5),
        "train": accessory_count * 4 // 5,
    }
    assert dict(exports.catalog_stage_counts(spark, data_dir).collect()) == expected


def infer_narrowest_type(texts):
    texts = [text.strip(" ") for text in texts]
    if not texts:
        return "empty"
    if all(
        re.fullmatch("[+-]?[0-9]+", t) and -(2**63) <= int(t) < 2**63 for t in texts
    ):
        return "bigint"
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        "double"
        if all(re.fullmatch(decimal_pattern, text) for text in texts)
        else "string"
    )


def test_infer_column_types(spark, data_dir):
    expected = []
    for file in plain.table(data_dir, "style_files"):
        header, *records = plain.parse_csv(file["csv_text"]) or [[]]
        for index, name in enumerate(header):
            cells = [
                fields[index]
                for fields in records
                if index < len(fields) <= len(header)
            ]
            texts = [text for text in cells if plain.value(text)]
            expected.append(
                (
                    file["file_path"],
                    index + 1,
                    name,
                    len(texts),
                    infer_narrowest_type(texts),
                )
            )
    assert_same_rows(exports.infer_column_types(spark, data_dir), expected)


def test_catalog_upsert(spark, data_dir):
    columns = EXPORT_COLUMNS[:7]
    stored = [
        {c: plain.value(row[c]) for c in columns}
        for row in plain.table(data_dir, "styles")
    ]
    stored = [row for row in stored if row["product_id"] and row["article_type"]]
    stored_ids = {row["product_id"] for row in stored}
    valid_records = [
        record for record in plain.records(data_dir) if not record["reason"]
    ]
    valid_records.sort(
        key=lambda record: (
            record["modified_at"],
            record["file_path"],
            record["record_no"],
        )
    )
    latest_by_id = {record["product_id"]: record for record in valid_records}
    expected = [
        {**row, "outcome": "kept"}
        for row in stored
        if row["product_id"] not in latest_by_id
    ]
    for product_id, record in latest_by_id.items():
        outcome = "replaced" if product_id in stored_ids else "inserted"
        expected.append({**record, "outcome": outcome})
    actual_df = exports.catalog_upsert(spark, data_dir)
    assert_same_rows(actual_df, plain.select_columns(expected, *columns, "outcome"))


def test_merge_is_idempotent_and_order_independent(spark, odd_dir, output):
    files_df = read_table(spark, odd_dir, "style_files")
    store = CatalogStore(output)
    store.start_from(read_table(spark, odd_dir, "styles"))
    is_recent = files_df.modified_at >= at(2)
    for batch_df in (files_df.filter(is_recent), files_df.filter(~is_recent), files_df):
        store.merge(csv_chunks(batch_df))
    single_batch_df = exports.catalog_upsert(spark, odd_dir)
    assert_same_rows(store.read().drop("outcome"), single_batch_df.drop("outcome"))


def test_csv_splitting_matches_reference_parser_on_random_input(spark):
    texts = [(random_csv(random.Random(seed)),) for seed in range(1500)]
    df = spark.createDataFrame(texts, "text string")
    parsed_col = transform(split_records("text"), split_fields)
    for text, records in df.select("text", parsed_col).collect():
        assert records == plain.parse_csv(text), repr(text)


def test_very_long_fields_and_records(spark):
    name = 'a ""quoted"", broken\nname ' * 40_000
    text = f'id,articleType,name\n1,Ring,"{name}"\n2,Ring{"," * 100_000}\n3,Cap'
    records = (
        parse_catalog_records(build_csv_chunks(spark, text))
        .orderBy("record_no")
        .collect()
    )
    assert [record.field_count for record in records] == [3, 100_002, 2]
    assert records[0].display_name == name.replace('""', '"')


def test_large_file_is_partitioned_and_preserves_record_numbers(spark, like_a_cluster):
    text = "id,articleType\n" + "".join(f"{i},Ring\n" for i in range(1, 501))
    records_df = parse_catalog_records(build_csv_chunks(spark, text, chunk_records=16))
    rows = records_df.select("record_no", "product_id", spark_partition_id()).collect()
    assert sorted((row[0], int(row[1])) for row in rows) == [
        (n, n) for n in range(1, 501)
    ]
    assert len({row[2] for row in rows}) > 3


def test_loading_reports_counts_and_keeps_unknown_columns(spark, output, caplog):
    text = f"{BOM}usage,id,articleType,Season\nCasual,1,Ring,NA\nx,,Ring\nx,2,Ring,y,z"
    with caplog.at_level(logging.INFO, "trinket"):
        assert load_exports(build_csv_chunks(spark, text), output) == (3, 2, 1)
    assert "2 loaded and 1 left" in caplog.text
    row = read_published(output).first()
    assert (row.season, row.other_columns) == (
        None,
        {"Season": None, "usage": "Casual"},
    )


def test_quarantine_preserves_raw_record_text(spark, output):
    quarantine_rejects(
        build_csv_chunks(spark, 'id,articleType\r\n1,"a\nb",c\r\n2,Ring\r\n'), output
    )
    assert [row.record_text for row in read_published(output).collect()] == [
        '1,"a\nb",c'
    ]


@pytest.mark.parametrize("inline_limit", [1000, 2])
def test_filter_by_types_is_independent_of_inline_limit(
    spark, odd_dir, monkeypatch, inline_limit
):
    monkeypatch.setattr(catalog, "MAX_INLINE_TYPES", inline_limit)
    styles_df = catalog.clean_catalog(read_table(spark, odd_dir, "styles"))
    filtered_df = catalog.filter_by_types(
        styles_df, read_table(spark, odd_dir, "accessory_types")
    )
    expected = plain.listed(odd_dir, plain.table(odd_dir, "styles"))
    assert filtered_df.columns == styles_df.columns
    assert_same_rows(
        filtered_df, [[plain.value(text) for text in row.values()] for row in expected]
    )
