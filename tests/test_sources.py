"""Tests for CSV reads and writes, table publishing and shared storage."""

import csv
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from marketlens.plans import business, master, raw
from marketlens.sources import csv_files, storage
from marketlens.sources.csv_files import (
    export_master,
    load_raw_tables,
    read_csv,
    read_master_export,
    write_csv,
)
from marketlens.sources.schemas import RAW_TABLES, ddl
from marketlens.sources.tables import create_small_table
from tests.compare import assert_matches_reference_query, assert_same_rows
from tests.conftest import session_settings


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    # Synthetic edge cases that expose incorrect CSV quoting, escaping or trimming options.
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        " x ",
        'q"q',
        '""',
        '"',
        "\\",
        '\\"',
        "#x",
        "a,b\\",
        "\t",
        "😀é",
        "x" * 50_000,
    ]
    rows = [
        (text, 0.1 + n / 3e7, datetime(2024, 3, 10, 2, 30), text)
        for n, text in enumerate(texts)
    ]
    schema = {
        "first": "string",
        "number": "double",
        "time": "timestamp_ntz",
        "last": "string",
    }
    write_csv(
        create_small_table(spark, [*rows, ("", None, None, None)], ddl(schema)),
        f"{tmp_path}/rows",
    )
    actual = read_csv(spark, f"{tmp_path}/rows", schema).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        [*rows, (None,) * 4], key=repr
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_is_read_losslessly(spark, tmp_path, line_end):
    # Generate random strings from characters that are significant to a CSV parser.
    rng = random.Random(8)
    rows = [
        tuple("".join(rng.choices('ab ,"\\\r\n', k=rng.randint(1, 60))) for _ in "xy")
        for _ in range(40_000)
    ]
    with open(tmp_path / "rows.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows(
            [("x", "y"), *rows]
        )
    assert (
        list(
            map(
                tuple,
                read_csv(spark, file.name, {"x": "string", "y": "string"}).collect(),
            )
        )
        == rows
    )


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(b'extra,amount,name\r\nx,1.5,"two\r\nlines"\r\ny,oops,b\r\n')
    schema = {"name": "string", "amount": "double", "weight": "double"}
    rows = read_csv(spark, str(path), schema, optional=["weight"]).collect()
    assert [tuple(row) for row in rows] == [("two\r\nlines", 1.5), ("b", None)]
    with pytest.raises(ValueError, match="lacks the columns weight"):
        read_csv(spark, str(path), schema)


@pytest.mark.parametrize(
    ("note", "declared", "is_split"),
    [(' #a\r"b", c\\ ', None, True), ("a", False, True), ("a\nb", None, False)],
)
def test_large_csv_is_parsed_once_and_split_when_safe(
    spark, tmp_path, monkeypatch, note, declared, is_split
):
    rows = [(number, note) for number in range(20_000)]
    partition_counts = []
    with open(tmp_path / "rows.csv", "w", newline="") as file:
        csv.writer(file).writerows([("number", "note"), *rows])

    def materialize_spy(parsed_df):
        partition_counts.append(parsed_df.rdd.getNumPartitions())
        return storage.materialize(parsed_df)

    monkeypatch.setattr(csv_files, "materialize", materialize_spy)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32KB"}):
        df = read_csv(
            spark, file.name, {"number": "int", "note": "string"}, line_breaks=declared
        )
    assert sorted(df.collect()) == rows and [
        count > 3 for count in partition_counts
    ] == [is_split]
    assert not any(name.endswith(".csv") for name in df.inputFiles())


def test_malformed_values_are_counted(spark, tmp_path, caplog):
    path = tmp_path / "export.csv"
    path.write_text('name,amount,pieces\na,"1,5",2\n"b\nc",oops,many\nd,,3\ne,2.5,\n')
    df = read_csv(
        spark, str(path), {"name": "string", "amount": "double", "pieces": "int"}
    )
    assert df.collect() == [
        ("a", None, 2),
        ("b\nc", None, None),
        ("d", None, 3),
        ("e", 2.5, None),
    ]
    assert (
        "2 malformed rows; values read as null: {'amount': 2, 'pieces': 1}"
        in caplog.text
    )


def test_missing_source_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_reviews"):
        load_raw_tables(spark, str(tmp_path))


def test_master_builds_from_external_csv_without_optional_column(
    spark, tiny_dir, tmp_path
):
    for name in RAW_TABLES:
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        selected_columns = [
            column
            for column in table.column_names
            if column != "product_description_length"
        ]
        pyarrow.csv.write_csv(table.select(selected_columns), tmp_path / f"{name}.csv")
    out_dir = f"{tmp_path}/out"
    master_df = master.master_orders_from_csv(spark, str(tmp_path), out_dir)
    assert (
        len(master_df.columns) == 46
        and "product_description_length" not in master_df.columns
    )
    assert_matches_reference_query(
        business.monthly_kpis(spark, out_dir), "monthly_kpis", tiny_dir
    )

    data_dir = f"{tmp_path}/data"
    assert raw.raw_csv_to_parquet(spark, str(tmp_path), data_dir).count() == 48
    assert_same_rows(
        master.master_orders_build(spark, data_dir).collect(), master_df.collect()
    )


def test_export_overwrites_previous_export(spark, tiny_dir, tmp_path):
    master_df = master.master_orders_build(spark, tiny_dir)
    export_master(master_df, str(tmp_path))
    export_master(master_df.limit(3), str(tmp_path))
    assert read_master_export(spark, str(tmp_path)).count() == 3


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    location = str(tmp_path)
    Path(location, "notes.txt").write_text("someone else's file")
    with pytest.raises(FileNotFoundError):
        storage.read_published(spark, location)
    storage.publish(spark.range(3), location)
    with pytest.raises(InterruptedError), storage.new_version(
        spark, location
    ) as version_dir:
        spark.range(4).write.parquet(version_dir)
        raise InterruptedError
    assert storage.read_published(spark, location).count() == 3
    storage.publish(spark.range(5), location)
    assert storage.read_published(spark, location).count() == 5
    assert Path(location, "notes.txt").exists()


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    shared_dir = storage.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in storage.materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
