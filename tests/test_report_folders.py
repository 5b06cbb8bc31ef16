"""Tests for writing report folders and reading them back."""

import errno
import os
import random
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit, raise_error

from tallybook.jobs.run_table import execute_runs
from tallybook.operators.editions import compare_report_versions
from tallybook.operators.ordering import with_line_numbers
from tallybook.plans.reports.queries import (
    csv_fanout_sink,
    report_order,
    report_rerun_late_rows,
    report_resume_after_stop,
)
from tallybook.plans.workspace import read_ledger_table, read_table
from tallybook.sinks import report_folders
from tallybook.sinks.report_folders import (
    SUCCESS_MARKER,
    REPORT_FILE,
    WriteStopped,
    write_report,
    write_reports,
)
from tallybook.sources.published import list_published_reports, read_report_lines
from tallybook.storage.files import (
    ARROW_SCHEMES,
    ArrowStorage,
    HadoopStorage,
    MountedStorage,
)
from tests.awkward_tables import COUNTRIES
from tests.support import (
    REPORT_HEADER,
    to_multiset,
    read_csv_rows,
    read_report_files,
    session_settings,
    read_visible_files,
    write_files,
)

REPORT_LINE_SCHEMA = (
    "trx_iso_cntry_cd string, dist_id bigint, bal_type_id bigint, total string"
)


def check_multipart_reports(spark, tmp_path, output_dir: str) -> None:
    sizes = {"big": 6000, "small": 3, "medium": 900}
    rows = [
        (key, ["US", "JP"][n % 2], n, n % 3, "1.00")
        for key, size in sizes.items()
        for n in range(size)
    ]
    random.Random(1).shuffle(rows)
    folders = [
        ("big", "a/big"),
        ("big", "b/again"),
        ("big", "b/again"),
        ("small", "s"),
        ("medium", "m"),
        ("none", "e"),
    ]

    lines_df = spark.createDataFrame(rows, f"name string, {REPORT_LINE_SCHEMA}")
    write_reports(
        lines_df,
        spark.createDataFrame(folders, "name string, folder string"),
        output_dir,
        "name",
    )

    sorted_rows = sorted(rows, key=lambda row: (row[1], row[3], row[2]))
    assert read_report_files(tmp_path) == {
        folder: [",".join(map(str, row[1:])) for row in sorted_rows if row[0] == key]
        for key, folder in folders
    }
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "b", "e", "m", "s"]


def test_multipart_reports_are_complete_and_sorted(
    spark, tmp_path, address, many_small_partitions, monkeypatch
):
    monkeypatch.setattr(report_folders, "_LINES_PER_PIECE", 200)
    check_multipart_reports(spark, tmp_path, address(tmp_path))


def test_mounted_storage_concatenates_natively_with_copy_fallback(
    spark, tmp_path, monkeypatch
):
    part_files = [f"file:{tmp_path}/{name}" for name in "abc"]
    write_files(tmp_path, {"a": "1\n", "b": "", "c": "2\n" * 100_000})
    with monkeypatch.context() as patch:
        patch.setattr(
            ArrowStorage, "join", lambda *_: pytest.fail("the bytes were copied")
        )
        MountedStorage("file").join(part_files, f"file:{tmp_path}/joined")

    def raise_cross_device_error(*_):
        raise OSError(errno.EXDEV, "made up")

    monkeypatch.setattr(os, "copy_file_range", raise_cross_device_error)
    MountedStorage("file").join(part_files, f"file:{tmp_path}/copied")
    assert (
        (tmp_path / "joined").read_text()
        == (tmp_path / "copied").read_text()
        == "1\n" + "2\n" * 100_000
    )


def test_hadoop_storage_uses_concat_unless_reports_share_part_files(
    spark, tmp_path, many_small_partitions, monkeypatch
):
    part_counts = {}
    original_join = HadoopStorage.join

    def spy_join(storage, part_files, target):
        part_counts[target.split("key=")[1].split("/")[0]] = len(part_files)
        original_join(storage, part_files, target)

    monkeypatch.setattr(HadoopStorage, "join", spy_join)
    # RawLocalFileSystem has no checksum layer, so it supports concat like HDFS.
    raw_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    with session_settings(spark, raw_fs_conf | {ARROW_SCHEMES: ""}):
        check_multipart_reports(spark, tmp_path, str(tmp_path))
    assert (
        part_counts.keys() == {"small", "medium", "none"} and part_counts["medium"] > 2
    )


@pytest.mark.parametrize("planned_write", ["true", "false"])
def test_writer_preserves_order_when_sort_spills(spark, tmp_path, planned_write):
    lines_df = spark.range(30_000).selectExpr(
        "'US' trx_iso_cntry_cd", "-id dist_id", "1 bal_type_id", "'0.00' total"
    )
    with session_settings(
        spark, {"spark.sql.optimizer.plannedWrite.enabled": planned_write}
    ):
        write_report(lines_df, str(tmp_path))
    assert [int(row[1]) for row in read_csv_rows(tmp_path / REPORT_FILE)] == list(
        range(-29_999, 1)
    )


def test_string_ids_sort_numerically_with_nulls_first_and_non_numeric_last(
    spark, tmp_path
):
    ids = [
        None,
        "-3",
        "007",
        "7",
        "20",
        "100",
        "122.0",
        "7000000079461",
        "T-122",
        "UNKNOWN",
    ]
    sorted_rows = [
        ("US", dist_id, bal_type_id, "0.00") for bal_type_id in ids for dist_id in ids
    ]
    lines_df = spark.createDataFrame(
        random.Random(2).sample(sorted_rows, len(sorted_rows)),
        REPORT_LINE_SCHEMA.replace("bigint", "string"),
    )
    write_reports(
        lines_df.withColumn("name", explode(lit(["a", "b"]))),
        spark.createDataFrame([("a", "a"), ("b", "b")], "name string, folder string"),
        str(tmp_path),
        "name",
    )
    for folder in "ab":
        assert [
            tuple(v or None for v in row)
            for row in read_csv_rows(tmp_path / folder / REPORT_FILE)
        ] == sorted_rows
    assert [
        line[:4] for line in with_line_numbers(lines_df).orderBy("line_no").collect()
    ] == sorted_rows


@pytest.mark.parametrize("line_breaks", [True, False])
def test_keys_round_trip_and_second_write_overwrites_report(
    spark, tmp_path, address, line_breaks
):
    countries = [
        country for country in COUNTRIES if line_breaks or (country or "").isprintable()
    ]
    folder = address(tmp_path)
    write_report(
        spark.createDataFrame([("old", 1, 1, "1.00")], REPORT_LINE_SCHEMA), folder
    )
    write_report(
        spark.createDataFrame(
            [(country, None, 1, "-0.50") for country in countries], REPORT_LINE_SCHEMA
        ),
        folder,
    )
    actual_df = read_report_lines(spark, folder).drop("report")
    assert to_multiset(actual_df) == to_multiset(
        (country, None, 1, Decimal("-0.50")) for country in countries
    )
    assert sorted(read_visible_files(tmp_path)) == ["_SUCCESS", REPORT_FILE]


def test_line_numbers_match_file_positions(
    spark, awkward_dir, tmp_path, many_small_partitions
):
    numbered_lines = (
        report_order(spark, awkward_dir, str(tmp_path)).orderBy("line_no").collect()
    )
    assert [line.line_no for line in numbered_lines] == list(
        range(1, len(numbered_lines) + 1)
    )
    assert read_csv_rows(tmp_path / REPORT_FILE) == [
        ["" if v is None else str(v) for v in line[1:]] for line in numbered_lines
    ]


def test_rerun_writes_both_versions_matching_returned_rows(
    spark, awkward_dir, tmp_path
):
    returned_df = report_rerun_late_rows(spark, awkward_dir, str(tmp_path))
    written_df = read_report_lines(spark, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 2
    assert to_multiset(
        written_df.withColumn("total", col("total").cast("string"))
    ) == to_multiset(returned_df)


def test_restart_output_is_independent_of_interruption_point(
    spark, sample_dir, tmp_path
):
    for stop_at in (0, 1):
        report_resume_after_stop(
            spark, sample_dir, str(tmp_path / str(stop_at)), stop_at=stop_at
        )
    csv_fanout_sink(spark, sample_dir, str(tmp_path / "unbroken"))
    assert (
        read_report_files(tmp_path / "0")
        == read_report_files(tmp_path / "1")
        == read_report_files(tmp_path / "unbroken")
    )


def create_twelve_reports(spark):
    names = [f"r{number:02d}" for number in range(12)]
    lines_df = spark.createDataFrame(
        [(name, "US", 1, 1, "1.00") for name in names],
        f"name string, {REPORT_LINE_SCHEMA}",
    )
    return lines_df, spark.createDataFrame(
        zip(names, names), "name string, folder string"
    )


def test_interrupted_write_omits_success_marker_and_resume_skips_completed_folders(
    spark, tmp_path, address
):
    lines_df, folders_df = create_twelve_reports(spark)
    with pytest.raises(WriteStopped):
        write_reports(
            lines_df,
            folders_df,
            address(tmp_path),
            "name",
            stop=lambda folder: folder == "r05",
        )
    completed_folders = {
        marker.parent.name for marker in tmp_path.glob(f"*/{SUCCESS_MARKER}")
    }
    assert (
        completed_folders
        and "r05" not in completed_folders
        and (tmp_path / "r05" / REPORT_FILE).exists()
    )

    write_reports(
        lines_df.withColumn("total", lit("2.00")),
        folders_df,
        address(tmp_path),
        "name",
        resume=True,
    )
    assert read_report_files(tmp_path) == {
        row.folder: [
            "US,1,1,1.00" if row.folder in completed_folders else "US,1,1,2.00"
        ]
        for row in folders_df.collect()
    }


def test_zombie_task_does_not_publish_report_with_missing_part_files(tmp_path):
    (tmp_path / "staging").mkdir()
    root = f"file:{tmp_path}"
    report_batches = [pa.record_batch({"key": ["a"], "folder": ["a"]})]
    with pytest.raises(FileNotFoundError, match="were removed"):
        list(
            report_folders._publish(
                MountedStorage("file"),
                root,
                f"{root}/staging",
                None,
                iter(report_batches),
            )
        )
    assert not (tmp_path / "a").exists()


def test_failed_write_leaves_no_output_or_staging_files(spark, tmp_path):
    lines_df = spark.createDataFrame([("US", 1, 1, "1.00")], REPORT_LINE_SCHEMA)
    with pytest.raises(Exception, match="lost"):
        write_report(
            lines_df.withColumn("total", raise_error("lost").cast("string")),
            str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


def test_run_table_output_matches_log_and_stays_under_root(
    spark, awkward_dir, tmp_path
):
    root = tmp_path / "deep" / "root"
    write_files(root, {"finance/earlier/notes.txt": "keep"})
    runs_df = read_table(spark, awkward_dir, "report_runs")
    run_log = execute_runs(
        runs_df, read_ledger_table(spark, awkward_dir), str(root)
    ).collect()

    files = list(tmp_path.rglob(REPORT_FILE))
    assert all(file.is_relative_to(root) for file in files)
    totals_by_report = {
        file.parent.name: [Decimal(row[3] or 0) for row in read_csv_rows(file)]
        for file in files
    }
    assert {
        name: (len(totals), sum(totals)) for name, totals in totals_by_report.items()
    } == {
        entry.report.rpartition("/")[2]: (entry.line_count, entry.sum_of_totals)
        for entry in run_log
    }
    assert (
        root / "early" / "_x_last_MONTH-1998M12_01.01.1999-000000.000" / REPORT_FILE
    ).read_text() == REPORT_HEADER + "\n"
    assert (root / "finance/earlier/notes.txt").read_text() == "keep"


def test_version_comparison_orders_by_run_time_and_ignores_incomplete_versions(
    spark, tmp_path
):
    def build_version_files(
        period: str, run_date: str, *lines: str, complete: bool = True
    ) -> dict[str, str]:
        folder = f"a+b c_all_QUARTER-{period}_{run_date}-060000.000"
        marker = {f"{folder}/_SUCCESS": ""} if complete else {}
        return {
            f"{folder}/{REPORT_FILE}": "\n".join([REPORT_HEADER, *lines, ""]),
            **marker,
        }

    output_dir = write_files(
        tmp_path,
        build_version_files("2016Q1", "12.31.2016", "US,1,1,0.10")
        | build_version_files(
            "2016Q1", "12.15.2017", "US,1,1,1.00", "US,2,1,", "US,3,1,3.00"
        )
        | build_version_files(
            "2016Q1", "01.15.2018", "US,1,1,1.50", "US,2,1,2.00", "US,4,1,4.00"
        )
        | build_version_files("2016Q1", "02.15.2018", "US,1,1,9.00", complete=False)
        | build_version_files("2016Q2", "12.15.2017", "US,1,1,1.00")
        | build_version_files("2016Q2", "01.15.2018"),
    )
    comparison_df = compare_report_versions(
        list_published_reports(spark, output_dir), read_report_lines(spark, output_dir)
    )
    assert set(to_multiset(comparison_df.select("prefix", "period", "run_at"))) == {
        ("a+b c", "2016Q1", datetime(2018, 1, 15, 6))
    }
    assert to_multiset(
        comparison_df.select("dist_id", "total", "previous_total", "is_new")
    ) == to_multiset(
        [(1, Decimal("1.5"), 1, False), (2, 2, None, False), (4, 4, None, True)]
    )
