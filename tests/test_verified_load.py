"""Tests for trailer record validation and verified loads, using deliberately malformed synthetic files."""

import pytest

from tallybook.cli import main
from tallybook.jobs import verified_load
from tallybook.jobs.report_run import ReportOptions
from tallybook.jobs.verified_load import load_verified, run_verified_report
from tallybook.plans.cross_check import load_cross_check_sql
from tallybook.plans.landing.queries import (
    branch_completeness,
    branch_quarantine,
    branch_verified_reports,
)
from tallybook.plans.workspace import restore_landing
from tests.support import (
    NEW_YEAR,
    to_multiset,
    read_csv_rows,
    connect_duckdb,
    remote,
    read_report_files,
    session_settings,
    write_files,
    write_tables,
)

HEADER = "TRX_DT,TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT,MEMO"


def line(amount: int) -> str:
    return f"1/1/2018,US,1,1,{amount},"


FILE_LINES = {
    "padded.csv": [
        HEADER,
        line(1),
        " \t",
        "undated,US,1,1,2,",
        "000002 rows exported",
        " ",
        "",
    ],
    "two exports.csv": [
        HEADER,
        line(4),
        "1 rows exported",
        HEADER,
        line(8),
        line(8),
        "2 rows exported",
    ],
    "second short.csv": [
        HEADER,
        line(32),
        "1 rows exported",
        HEADER,
        line(64),
        "2 rows exported",
        "",
    ],
    "offsetting.csv": [
        "",
        HEADER,
        line(128),
        line(128),
        "1 rows exported",
        line(256),
        "2 rows exported",
    ],
    "cut in quotes.csv": [HEADER, line(512), line(1024) + '"a, ""b""'],
    "cut in trailer.csv": [HEADER, line(2048), "1 rows exp"],
    "cut at line end.csv": [HEADER, line(4096) + '"a"', ""],
    "nothing.csv": [HEADER, "0 rows exported"],
}
DELIVERIES = {name: "\r\n".join(lines) for name, lines in FILE_LINES.items()} | {
    "short.csv": "TRX_DT\n0 rows exported"
}
LANDING_FILES = (
    DELIVERIES
    | {f"{name}.done": "" for name in DELIVERIES}
    | {"unmarked.csv": DELIVERIES["padded.csv"]}
)


def test_reports_only_exports_matching_trailer_row_count(spark, tmp_path):
    landing_dir = write_files(tmp_path / "in", LANDING_FILES)
    output_dir = tmp_path / "out"
    cli_args = ["--mode", "all", "--freq", "quarter", "--verified-only", "--run-time"]
    for run_date in ("2018-11-14", "2018-11-15"):
        main(
            [
                "report",
                "--input",
                landing_dir,
                "--output",
                str(output_dir),
                *cli_args,
                run_date,
            ]
        )

    assert read_report_files(output_dir / "reports") == {
        f"BAL_all_QUARTER-2018Q1_11.{day}.2018-000000.000": ["US,1,1,53.00"]
        for day in (14, 15)
    }
    assert to_multiset(
        spark.read.parquet(str(output_dir / "ledger")).select("bal_amt")
    ) == to_multiset(zip("1 2 4 8 8 32".split()))
    assert to_multiset(
        spark.read.parquet(str(output_dir / "quarantine"))
    ) == to_multiset(
        [
            ("second short.csv", 5, line(64), 2, 1, "lines_missing"),
            ("offsetting.csv", 3, line(128), 1, 2, "lines_surplus"),
            ("offsetting.csv", 4, line(128), 1, 2, "lines_surplus"),
            ("offsetting.csv", 6, line(256), 2, 1, "lines_missing"),
            ("cut in quotes.csv", 2, line(512), None, 2, "no_trailer"),
            ("cut in quotes.csv", 3, line(1024) + '"a, ""b""', None, 2, "no_trailer"),
            ("cut in trailer.csv", 2, line(2048), None, 2, "no_trailer"),
            ("cut in trailer.csv", 3, "1 rows exp", None, 2, "no_trailer"),
            ("cut at line end.csv", 2, line(4096) + '"a"', None, 1, "no_trailer"),
        ]
    )
    ignored_files = {
        tuple(row)
        for file in (output_dir / "ignored_files").rglob("part-*.csv")
        for row in read_csv_rows(file)
    }
    assert ignored_files == {
        ("short.csv", "missing_column"),
        ("unmarked.csv", "no_marker"),
    }


def test_classifies_each_file_by_completeness_status(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        {"branch_files": [(name, NEW_YEAR, text) for name, text in DELIVERIES.items()]},
    )
    assert to_multiset(branch_completeness(spark, tables_dir)) == to_multiset(
        [
            ("padded.csv", 2, 2, "confirmed"),
            ("two exports.csv", 3, 3, "confirmed"),
            ("second short.csv", 2, 3, "miscounted"),
            ("offsetting.csv", 3, 3, "confirmed"),
            ("cut in quotes.csv", 2, None, "cut_off"),
            ("cut in trailer.csv", 2, None, "cut_off"),
            ("cut at line end.csv", 1, None, "unconfirmed"),
            ("nothing.csv", 0, 0, "confirmed"),
        ]
    )


def test_quarantine_reasons_and_line_numbers_are_independent_of_input_splits(
    spark, awkward_dir, tmp_path, address
):
    landing_dir = restore_landing(spark, awkward_dir, str(tmp_path), "branch_files")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "50",
        "spark.sql.files.maxPartitionNum": "3",
    }
    with session_settings(spark, small_split_conf):
        load_result = load_verified(
            spark, address(landing_dir), str(tmp_path), block_bytes=20
        )
    expected = (
        connect_duckdb(awkward_dir)
        .execute(load_cross_check_sql(branch_quarantine))
        .fetchall()
    )
    assert {row[-1] for row in expected} == {
        "no_trailer",
        "lines_missing",
        "lines_surplus",
    }
    assert to_multiset(load_result.quarantine) == to_multiset(expected)


def test_job_runs_end_to_end_on_remote_storage(spark, sample_dir, tmp_path):
    report_rows = branch_verified_reports(
        spark, remote(sample_dir), remote(tmp_path)
    ).collect()
    assert to_multiset(report_rows) == to_multiset(
        connect_duckdb(sample_dir)
        .execute(load_cross_check_sql(branch_verified_reports))
        .fetchall()
    )
    assert (
        sum(map(len, read_report_files(tmp_path / "reports").values()))
        == len(report_rows)
        > 0
    )


def test_publishes_no_reports_when_row_count_reconciliation_fails(
    spark, tmp_path, monkeypatch
):
    original_fn = verified_load.judged_postings
    monkeypatch.setattr(
        verified_load,
        "judged_postings",
        lambda blocks: original_fn(blocks).filter("line_no <> 4"),
    )
    landing_dir = write_files(tmp_path / "in", LANDING_FILES)
    with pytest.raises(
        RuntimeError,
        match="15 postings were read, but 5 were accepted and 8 quarantined",
    ):
        run_verified_report(
            spark, landing_dir, str(tmp_path / "out"), ReportOptions("all", "quarter")
        )
    assert not (tmp_path / "out" / "reports").exists()
