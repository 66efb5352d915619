"""Test round trips and failure recovery for stored tables, CSV files, the database and the run log."""

import csv
import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from lapledger.errors import InputError
from lapledger.plans.drivers.tables import driver_form_features
from lapledger.plans.exchange.archive import (
    ARCHIVE_LAYOUT,
    archive_header,
    csv_archive_import,
)
from lapledger.plans.exchange.ingest import races_csv_ingest, results_csv_ingest
from lapledger.plans.exchange.listings import results_csv_export
from lapledger.plans.exchange.upsert import results_upsert
from lapledger.session import run_concurrently
from lapledger.sources.csv_files import read_csv, read_numbered_lines, write_csv
from lapledger.sources.folders import (
    fingerprint_files,
    resolve_output_folder,
    get_shared_folder,
)
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.raw import RawTables
from lapledger.sources.schemas import RAW_COLUMNS
from lapledger.sources.tables import replace_table, create_small_dataframe
from tests.comparing import assert_same_rows
from tests.records import (
    EDGE_CASE_TEXTS,
    LARGE_ID,
    RACE_HEADER,
    RESULT_HEADER,
    make_dirty_records,
    write_tables,
)
from tests.sessions import with_cluster_settings

PAIR_SCHEMA = "id bigint, text string"
EDGE_CASE_PAIRS = [
    (LARGE_ID + i, text) for i, text in enumerate([*EDGE_CASE_TEXTS, None])
]


def cluster_stub(conf):
    """Return a minimal stub of a cluster SparkSession for testing folder resolution."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def write_archive(folder, tables, without=("series_id", "recorded_at", "stopped_at")):
    folder.mkdir()
    for table, (file_name, _) in ARCHIVE_LAYOUT.items():
        columns = [
            column for column in reversed(RAW_COLUMNS[table]) if column not in without
        ]
        with open(folder / file_name, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file)
            writer.writerow(
                ["surplus", *(archive_header(table, column) for column in columns)]
            )
            writer.writerows(
                [0, *(row.get(column, "\\N") for column in columns)]
                for row in tables.get(table, [])
            )
    return str(folder)


def test_cluster_requires_configured_shared_folder():
    assert resolve_output_folder(
        cluster_stub({"spark.checkpoint.dir": "hdfs://shared"}), None
    ).startswith("hdfs://shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_stub({}))


def test_fingerprint_detects_file_changes_and_ignores_folder_mtime(spark, tmp_path):
    (tmp_path / "part").write_text("one")
    initial_fingerprint = fingerprint_files(spark, [tmp_path])
    os.utime(tmp_path, (1e9, 1e9))
    assert fingerprint_files(spark, [tmp_path]) == initial_fingerprint
    (tmp_path / "part").write_text("two")
    assert fingerprint_files(spark, [tmp_path]) != initial_fingerprint


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_replace_table_overwrites_existing_table(spark, tmp_path):
    replace_table(spark.range(5), str(tmp_path), "table")
    assert replace_table(spark.range(1), str(tmp_path), "table").collect() == [(0,)]


def test_failed_write_leaves_existing_table_readable(spark, tmp_path):
    replace_table(spark.range(5), str(tmp_path), "table")
    with pytest.raises(PySparkException, match="stopped by the test"):
        replace_table(
            spark.range(5).filter("assert_true(id < 3, 'stopped by the test') IS NULL"),
            tmp_path,
            "table",
        )
    assert spark.read.parquet(str(tmp_path / "table")).count() == 5


def test_missing_column_raises_instead_of_reading_as_null(spark, tmp_path):
    path = Path(
        write_tables(tmp_path / "odd name", make_dirty_records()),
        "results.parquet",
        "part-0.parquet",
    )
    pq.write_table(pq.read_table(path).drop_columns("finish_position"), path)
    with pytest.raises(InputError, match="table results lacks column finish_position"):
        driver_form_features(spark, str(tmp_path / "odd name"))


def test_small_batch_reads_one_bucket_and_compaction_preserves_full_snapshot(
    spark, tmp_path
):
    session = with_cluster_settings(spark, {"spark.sql.shuffle.partitions": 64})
    table = KeyedTable(session, tmp_path, ["id"], max_open_changes=2)
    table.replace(create_small_dataframe(session, [], PAIR_SCHEMA))
    assert KeyedTable(spark, tmp_path, ["id"]).read().columns == ["id", "text"]
    table.replace(session.range(1000).selectExpr("id", "'old' AS text"))
    for row_id in (1, 2, 3):
        table.upsert(create_small_dataframe(session, [(row_id, "new")], PAIR_SCHEMA))
    assert (
        len(list(tmp_path.glob("*-full*")))
        == len(list(tmp_path.glob("*-merged*")))
        == 2
    )
    assert dict(table.read().groupBy("text").count().collect()) == {
        "old": 997,
        "new": 3,
    }

    # Corrupt every file that the lookup should skip, so reading any of them fails the test.
    pruned_files = [
        file
        for folder in table.superseded_folders(4)
        for file in Path(folder).rglob("*.parquet")
    ]
    pruned_files += [
        file
        for file in tmp_path.glob("*1-full-4/*/*.parquet")
        if 2 not in pq.read_table(file)[0].to_pylist()
    ]
    for file in pruned_files:
        file.write_bytes(b"spoilt")
    assert (
        len(table.superseded_folders(4)) == 4
        and sum("1-full" in str(file) for file in pruned_files) == 3
    )
    assert table.read(matching=session.range(2, 3)).collect() == [(2, "new")]


def test_upserts_overwrite_by_key_and_earlier_versions_stay_readable(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "a [odd] name", ["id"], max_open_changes=3)
    expected = [{}]
    for changes in (
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {3: "d"},
        {},
        {1: "e", 4: "f"},
    ):
        table.upsert(create_small_dataframe(spark, changes.items(), PAIR_SCHEMA))
        expected.append(expected[-1] | changes)
    reopened_table = KeyedTable(spark, table.path, ["id"])
    for version, rows in enumerate(expected[1:]):
        assert_same_rows(reopened_table.read(version).collect(), rows.items())
    assert_same_rows(
        reopened_table.read(matching=spark.range(3, 9)).collect(), [(3, "d"), (4, "f")]
    )


def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, tmp_path, ["id"])
    with pytest.raises(InputError, match="no finished table"):
        table.read()
    table.replace(create_small_dataframe(spark, [(1, "old")], PAIR_SCHEMA))
    with monkeypatch.context() as commit_patch:
        commit_patch.setattr(
            "lapledger.sources.keyed_table.create_marker", lambda *_: None
        )
        table.upsert(
            create_small_dataframe(spark, [(1, "lost"), (2, "lost")], PAIR_SCHEMA)
        )
    assert table.read().collect() == [(1, "old")]
    table.upsert(create_small_dataframe(spark, [(1, "new")], PAIR_SCHEMA))
    assert table.read().collect() == [(1, "new")]


def test_upsert_ignores_replayed_batch_and_rejects_out_of_sequence_version(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.upsert(create_small_dataframe(spark, [(1, "first")], PAIR_SCHEMA), version=0)
    assert table.upsert(
        create_small_dataframe(spark, [(1, "again")], PAIR_SCHEMA), version=0
    ).collect() == [(1, "first")]
    with pytest.raises(InputError, match="another history"):
        table.upsert(create_small_dataframe(spark, [], PAIR_SCHEMA), version=5)


def test_csv_round_trip_handles_edge_case_strings(spark, tmp_path):
    write_csv(
        create_small_dataframe(spark, EDGE_CASE_PAIRS, PAIR_SCHEMA),
        str(tmp_path / "out"),
    )
    actual = read_csv(spark, str(tmp_path / "out"), PAIR_SCHEMA).collect()
    assert_same_rows(
        actual, [(row_id, text or None) for row_id, text in EDGE_CASE_PAIRS]
    )


def test_exported_files_have_headers_and_consecutive_indexes_in_file_name_order(
    cluster, odd_dir, tmp_path
):
    results_csv_export(cluster, odd_dir, str(tmp_path))
    files = sorted(tmp_path.glob("results_export/*.csv"))
    indexes = []
    for path in files:
        with open(path, newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
        assert header[:2] == ["row_index", "result_id"]
        indexes += [int(line[0]) for line in lines]
    assert len(files) > 1 and indexes == list(
        range(len(make_dirty_records()["results"]))
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "b.csv": [f"line {line_no}" * (line_no % 4) for line_no in range(1, 400)],
        "a.csv": ["header", "", "last"],
        "c.csv": [],
    }
    files |= {
        "day=1/a.csv": ["one"],
        "day=2/a.csv": ["two", "more"],
        "é 100%+/deep/a.csv": ["nested"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\r\n".join(lines))
    session = with_cluster_settings(spark, {"spark.sql.files.maxPartitionBytes": 700})
    expected_lines = [
        (name, line_no, text)
        for name in sorted(files)
        for line_no, text in enumerate(files[name], start=1)
    ]
    numbered_lines = sorted(read_numbered_lines(session, str(tmp_path)).collect())
    assert numbered_lines == [
        (line_id, *line) for line_id, line in enumerate(expected_lines, start=1)
    ]


def test_later_batches_take_precedence_regardless_of_file_path(
    spark, empty_dir, tmp_path
):
    def upsert_and_get_points(folder, points_by_file):
        for name, points in points_by_file.items():
            (tmp_path / folder / name).parent.mkdir(parents=True, exist_ok=True)
            # Synthetic amendment to result 5.
            (tmp_path / folder / name).write_text(
                f"{RESULT_HEADER}\n5,1,2,3,4,1,1,{points},7,,,,,1"
            )
        (row,) = results_upsert(
            spark, empty_dir, str(tmp_path / "out"), str(tmp_path / folder)
        ).collect()
        return row.points

    assert upsert_and_get_points("first", {"r.csv": 1}) == 1
    assert upsert_and_get_points("second", {"r.csv": 2}) == 2
    assert upsert_and_get_points("first again", {"r.csv": 1}) == 2
    assert upsert_and_get_points("second", {"a.csv": 3}) == 3
    assert upsert_and_get_points("third", {"day=1/r.csv": 4, "day=2/r.csv": 5}) == 5
    assert upsert_and_get_points("third", {"deep/down/r.csv": 6}) == 6


def test_results_ingest_loads_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    # Synthetic lines: valid, empty, truncated, and one with text in a numeric field.
    lines = [
        "5,1,2,3,4,\\N,20,0.5,7,,\\N,\\N,\\N,5",
        "",
        "6,1,2",
        "7,1,2,3,pole,1,1,25,50,1,1,1,1,1",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "day.csv").write_text("\n".join([RESULT_HEADER, *lines]))
    results_csv_ingest(spark, "unused", str(tmp_path), csv_dir=str(tmp_path / "in"))
    (valid_row,) = spark.read.parquet(str(tmp_path / "delivered_results")).collect()
    assert (
        valid_row.result_id,
        valid_row.finish_position,
        valid_row.points,
        valid_row.millis,
    ) == (5, None, 0.5, None)
    quarantined_rows = (
        spark.read.parquet(str(tmp_path / "delivered_results_quarantine"))
        .drop("line_id")
        .collect()
    )
    assert sorted(quarantined_rows) == [
        ("day.csv", 4, lines[2], "field_count"),
        ("day.csv", 5, lines[3], "bad_value"),
    ]


def test_races_ingest_loads_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    # Synthetic lines; the second has an invalid date.
    lines = [
        '1,2,2022,3,4,"Coast, ""Long"" Run",2022-03-01',
        "2,2,2022,4,4,Hill,2022-02-30",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "draft.csv").write_text("\n".join([RACE_HEADER, *lines]))
    races_csv_ingest(spark, "unused", str(tmp_path), csv_dir=str(tmp_path / "in"))
    (valid_row,) = spark.read.parquet(str(tmp_path / "delivered_races")).collect()
    (quarantined_row,) = spark.read.parquet(
        str(tmp_path / "delivered_races_quarantine")
    ).collect()
    assert (valid_row.race_name, valid_row.race_date) == (
        'Coast, "Long" Run',
        date(2022, 3, 1),
    )
    assert (
        quarantined_row.file_name,
        quarantined_row.line_no,
        quarantined_row.line_text,
    ) == ("draft.csv", 3, lines[1])


def test_archive_import_creates_raw_tables_and_refuses_to_overwrite(spark, tmp_path):
    race = {
        "race_id": LARGE_ID,
        "race_year": 2009,
        "race_round": 1,
        "circuit_id": 7,
        "race_name": 'Ω, "x"',
        "page_url": "",
    }
    standing = {
        "race_id": LARGE_ID,
        "driver_id": 4,
        "points": 4.5,
        "position_text": "D",
        "wins": 0,
    }
    tables = {
        "races": [{**race, "race_date": "2009-03-29"}],
        "driver_standings": [standing],
    }
    csv_dir = write_archive(tmp_path / "csv", tables)
    raw = RawTables(spark, tmp_path / "raw")

    counts = dict(
        csv_archive_import(spark, raw.data_dir, csv_dir, series_id=3).collect()
    )
    assert counts == dict.fromkeys(ARCHIVE_LAYOUT, 0) | {
        "races": 1,
        "driver_standings": 1,
    }
    assert raw.races.collect() == [
        (LARGE_ID, 3, 2009, 1, 7, 'Ω, "x"', date(2009, 3, 29), "\\N", "")
    ]
    assert raw.driver_standings.collect() == [(LARGE_ID, 4, 4.5, None, "D", 0)]
    with pytest.raises(InputError, match="already holds"):
        csv_archive_import(spark, raw.data_dir, csv_dir)


def test_invalid_archive_is_rejected_with_descriptive_error(spark, tmp_path):
    with pytest.raises(InputError, match="races.csv lacks column year"):
        csv_archive_import(
            spark,
            str(tmp_path / "raw"),
            write_archive(tmp_path / "short", {}, without=["race_year"]),
        )
    invalid_type_dir = write_archive(
        tmp_path / "wordy", {"statuses": [{"status_id": "five"}]}
    )
    with pytest.raises(PySparkException, match="statusId is no bigint: five"):
        csv_archive_import(spark, str(tmp_path / "raw"), invalid_type_dir)
    assert not (tmp_path / "raw").exists()
