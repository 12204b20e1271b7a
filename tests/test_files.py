"""Tests for file ingestion and pinning jobs. All CSV data, including malformed lines, is synthetic."""

from pathlib import Path

import pytest
from coppice.operators.csv_tables import (
    accepted_rows,
    validate_lines,
    summarize_ingestion,
)
from coppice.operators.pins import compare_with_pins
from coppice.plans.files import load_csv_files, pin_files
from coppice.sources import data_folders, schemas
from coppice.sources.data_folders import FileTable, RealFolder
from coppice.sources.frames import read_table
from coppice.sources.tables import Table
from coppice.streaming.loading import ledger_table, start_file_loading
from coppice.tasks import FLOWER
from tests.support import (
    timestamp_at,
    get_executed_plan,
    create_df,
    collect_sorted_tuples,
)

HEADER = (
    "target,sepal length (cm),sepal width (cm),petal length (cm),petal width (cm)\n"
)


def write_files(folder, files):
    for path, content in files.items():
        target = Path(folder, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content.encode())
    return folder


def test_real_folder_matches_equivalent_file_table(spark, odd, folder, monkeypatch):
    files_df = read_table(spark, odd, "data_files")
    root = write_files(
        f"{folder}/my data+1", dict(collect_sorted_tuples(files_df, "path", "content"))
    )
    folder_source = RealFolder(spark, root)
    table_source = FileTable(files_df)
    lines = collect_sorted_tuples(table_source.csv_lines())

    assert collect_sorted_tuples(folder_source.manifest()) == collect_sorted_tuples(
        table_source.manifest()
    )
    assert collect_sorted_tuples(folder_source.csv_lines("flowers/")) == [
        line for line in lines if "flowers/" in line[0]
    ]
    monkeypatch.setattr(data_folders, "LINES_PER_RUN", 3)
    monkeypatch.setattr(data_folders, "BLOCK_BYTES", 23)
    monkeypatch.setattr(data_folders, "BLOCKS_PER_TASK", 10_000)
    assert (
        collect_sorted_tuples(table_source.csv_lines())
        == collect_sorted_tuples(folder_source.csv_lines())
        == lines
    )


def test_ingestion_includes_hidden_and_empty_files(spark, folder):
    file_names = ["a.csv", "_b.csv", ".c.csv", "_may/d.csv", "x=1/50% [of] é*.csv"]
    files = {name: f"{HEADER}1,{n},1,1,1\n" for n, name in enumerate(file_names)}
    files |= {"empty.csv": "", ".blank.csv": "\n\r\n"}
    root = write_files(f"{folder}/_in 100%", files)
    folder_source = RealFolder(spark, root)
    table_source = FileTable(
        create_df(spark, "path string, content string", files.items())
    )
    validated_df = validate_lines(table_source.csv_lines(), FLOWER.csv_columns)

    assert collect_sorted_tuples(folder_source.manifest()) == collect_sorted_tuples(
        table_source.manifest()
    )
    assert collect_sorted_tuples(
        load_csv_files(folder_source, FLOWER, f"{folder}/batch")
    ) == collect_sorted_tuples(accepted_rows(validated_df))
    start_file_loading(spark, root, FLOWER, f"{folder}/live").awaitTermination()
    ledger_rows = collect_sorted_tuples(ledger_table(spark, f"{folder}/live").read())
    assert (
        ledger_rows
        == collect_sorted_tuples(summarize_ingestion(validated_df, FLOWER.label))
        and len(ledger_rows) == 7
    )


def test_file_table_is_scanned_once(spark, tiny):
    lines_df = FileTable(read_table(spark, tiny, "data_files")).csv_lines()
    assert get_executed_plan(lines_df).count("FileScan") == 1


def test_pin_files_supersedes_old_pins_and_is_idempotent(spark, folder):
    source = RealFolder(
        spark, write_files(f"{folder}/in", {"changed.txt": "é", "empty.txt": ""})
    )
    pins_table = Table(spark, f"{folder}/pins", schemas.FILE_PINS)
    existing_pins = [
        (7, "changed.txt", "0" * 32, 2, timestamp_at(10**8)),
        (9, "gone.txt", "0" * 32, None, timestamp_at(0)),
    ]
    pins_table.replace(create_df(spark, schemas.FILE_PINS, existing_pins))

    new_pins = collect_sorted_tuples(
        pin_files(source, pins_table), "pin_id", "path", "size", "replaces_pin_id"
    )
    assert new_pins == [(10, "changed.txt", 2, 7), (11, "empty.txt", 0, None)]
    assert pin_files(source, pins_table).isEmpty()
    assert collect_sorted_tuples(pins_table.read())[:2] == existing_pins
    statuses = collect_sorted_tuples(
        compare_with_pins(source.manifest(), pins_table.read()), "path", "status"
    )
    assert statuses == [
        ("changed.txt", "ok"),
        ("empty.txt", "ok"),
        ("gone.txt", "missing"),
    ]
