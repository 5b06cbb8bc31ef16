"""End-to-end tests for the report job, from input files to report file contents."""

import gzip
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tallybook.cli import main
from tallybook.functions.periods import MONTH, QUARTER, Period
from tallybook.jobs.report_run import ReportOptions, run_report
from tallybook.operators.postings import dated_postings, undated_rows
from tallybook.operators.totals import account_totals, period_totals
from tallybook.plans.balances.queries import balance_roll_forward
from tallybook.plans.workspace import read_ledger_table
from tallybook.sinks.report_folders import REPORT_FILE
from tallybook.sources.ledger import read_ledger, read_uniform_csv
from tests.support import to_multiset, read_report_files, write_files

LEDGER_CSV = """\
TRX_ID,TRX_DT,TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT
1,12/31/2017 23:59:59,US,100,1,10.00
2,1/1/2018 0:00:00,US,100,1,20.50
3,01/15/2018,US,100,1,-5.25
4,2/28/2018 1:05:00 PM,US,20,1,1234567.89
5,3/31/2018,US,20,2,7.00
5,3/31/2018,US,20,2,7.00
6,3/1/2018,CA,300,1,100.00
7,4/1/2018,CA,300,1,-100.00
8,4/30/2018,US,100,2,
9,6/30/2018,,400,1,3.00
10,10/5/2018,US,100,1,1000.00
11,2/30/2018,US,100,1,99.00
"""
RUN_TIME = datetime(2018, 5, 15, 14, 3, 9, 7000)
RUN_TIMESTAMP = "05.15.2018-140309.007"
EXPECTED_Q1_LINES = [
    "CA,300,1,100.00",
    "US,20,1,1234567.89",
    "US,100,1,15.25",
    "US,20,2,14.00",
]
EXPECTED_THROUGH_APRIL_LINES = [
    "CA,300,1,0.00",
    "US,20,1,1234567.89",
    "US,100,1,25.25",
    "US,20,2,14.00",
    "US,100,2,",
]
EXPECTED_Q2_LINES = [",400,1,3.00", "CA,300,1,-100.00", "US,100,2,"]


@pytest.fixture
def ledger_file(tmp_path) -> str:
    return write_files(tmp_path / "in", {"ledger.csv": LEDGER_CSV}) + "/ledger.csv"


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            {"mode": "last", "freq": "month"},
            {"last_MONTH-2018M04": ["CA,300,1,-100.00", "US,100,2,"]},
        ),
        (
            {"mode": "LAST", "freq": "Quarter"},
            {"last_QUARTER-2018Q1": EXPECTED_Q1_LINES},
        ),
        (
            {"mode": "last", "freq": "month", "as_of": date(2001, 1, 31)},
            {"last_MONTH-2000M12": []},
        ),
        (
            {"mode": "upto", "freq": "month"},
            {"upto_MONTH-2018M04": EXPECTED_THROUGH_APRIL_LINES},
        ),
        (
            {"mode": "all", "freq": "quarter"},
            {
                "all_QUARTER-2017Q4": ["US,100,1,10.00"],
                "all_QUARTER-2018Q1": EXPECTED_Q1_LINES,
                "all_QUARTER-2018Q2": EXPECTED_Q2_LINES,
                "all_QUARTER-2018Q4": ["US,100,1,1000.00"],
            },
        ),
        (
            {
                "mode": "all",
                "range_expr": "2018Q2, 2017M12-2018M01, 2017M12..2018M1, 2018Q3, 2018Q02, 2018M13",
            },
            {
                "Range_QUARTER-2018Q2": EXPECTED_Q2_LINES,
                "Range_MONTH-2017M12": ["US,100,1,10.00"],
                "Range_MONTH-2018M01": ["US,100,1,15.25"],
                "Range_MONTH-2017M12..2018M01": ["US,100,1,25.25"],
                "Range_QUARTER-2018Q3": [],
            },
        ),
    ],
)
def test_writes_expected_reports(spark, ledger_file, tmp_path, options, expected):
    run_report(
        spark,
        ledger_file,
        str(tmp_path / "out"),
        ReportOptions(**options, run_time=RUN_TIME),
    )
    assert read_report_files(tmp_path / "out") == {
        f"BAL_{name}_{RUN_TIMESTAMP}": lines for name, lines in expected.items()
    }
    assert len(list((tmp_path / "out").iterdir())) == len(expected)


def test_as_of_defaults_to_today():
    options = ReportOptions("last", "month")
    assert options.reporting_day == options.run_time.date()
    assert abs(datetime.now() - options.run_time).total_seconds() < 60


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"mode": "last"},
        {"mode": "ytd", "freq": "month"},
        {"freq": "week", "range_expr": "2018Q1"},
    ],
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError, match="must be one of"):
        ReportOptions(**options)


def test_rejects_invalid_input_before_writing(spark, ledger_file, tmp_path):
    output_dir = str(tmp_path / "out")
    options = ReportOptions("all", "month")
    spark.range(1).write.parquet(str(tmp_path / "other"))
    write_files(tmp_path, {"short.csv": "TRX_DT,DIST_ID\n1/1/2018,1\n"})
    for error_type, message, args in [
        (ValueError, "required", (None, output_dir, options)),
        (ValueError, "required", (ledger_file, "", options)),
        (
            ValueError,
            "no valid item",
            (ledger_file, output_dir, ReportOptions(range_expr="2018M13,")),
        ),
        (ValueError, "lacks", (str(tmp_path / "other"), output_dir, options)),
        (ValueError, "lacks", (str(tmp_path / "short.csv"), output_dir, options)),
        (
            FileNotFoundError,
            "no input",
            (str(tmp_path / "nothing.parquet"), output_dir, options),
        ),
        (FileNotFoundError, "no input", (str(tmp_path / "*.txt"), output_dir, options)),
    ]:
        with pytest.raises(error_type, match=message):
            run_report(spark, *args)
    assert not (tmp_path / "out").exists()


def test_rerun_preserves_existing_folders(spark, ledger_file, tmp_path):
    options = ReportOptions("last", "quarter", prefix="year end", run_time=RUN_TIME)
    run_report(spark, ledger_file, str(tmp_path / "out"), options)
    write_files(tmp_path / "in", {"ledger.csv": LEDGER_CSV + "12,1/2/2018,AU,1,1,1\n"})
    run_report(
        spark,
        ledger_file,
        str(tmp_path / "out"),
        replace(options, run_time=datetime(2018, 5, 16)),
    )
    assert read_report_files(tmp_path / "out") == {
        f"year end_last_QUARTER-2018Q1_{RUN_TIMESTAMP}": EXPECTED_Q1_LINES,
        "year end_last_QUARTER-2018Q1_05.16.2018-000000.000": [
            "AU,1,1,1.00",
            *EXPECTED_Q1_LINES,
        ],
    }


def test_resume_overwrites_incomplete_folders_and_skips_completed_ones(
    spark, ledger_file, tmp_path
):
    output_dir = tmp_path / "out"
    options = ReportOptions("all", "quarter", run_time=RUN_TIME)
    run_report(spark, ledger_file, str(tmp_path / "unbroken"), options)
    completed_folder, partial_folder = (
        f"BAL_all_QUARTER-{period}_{RUN_TIMESTAMP}" for period in ("2017Q4", "2018Q1")
    )
    report_text = (tmp_path / "unbroken" / completed_folder / REPORT_FILE).read_text()
    write_files(
        output_dir / completed_folder, {REPORT_FILE: report_text, "_SUCCESS": ""}
    )
    write_files(output_dir / partial_folder, {REPORT_FILE: "TRX_ISO"})
    stat_before = (output_dir / completed_folder / REPORT_FILE).stat()

    run_report(spark, ledger_file, str(output_dir), options, resume=True)

    assert read_report_files(output_dir) == read_report_files(tmp_path / "unbroken")
    stat_after = (output_dir / completed_folder / REPORT_FILE).stat()
    assert (stat_after.st_ino, stat_after.st_mtime_ns) == (
        stat_before.st_ino,
        stat_before.st_mtime_ns,
    )


def test_typed_tables_and_compressed_files_produce_same_report(
    spark, ledger_file, tmp_path
):
    (tmp_path / "ledger.csv.gz").write_bytes(gzip.compress(LEDGER_CSV.encode()))
    typed_df = dated_postings(read_ledger(spark, ledger_file)).select(
        col("trx_date").cast("timestamp_ntz").alias("Trx_Dt"),
        "trx_iso_cntry_cd",
        col("dist_id").cast("int").alias("DIST_ID"),
        "bal_type_id",
        col("amount").cast("double").alias("BAL_AMT"),
    )
    typed_df.write.partitionBy("bal_type_id").parquet(str(tmp_path / "typed"))
    typed_df.createOrReplaceTempView("typed_ledger")
    sources = [(str(tmp_path / "ledger.csv.gz"), None), (ledger_file, "inferred-csv")]
    sources += [(str(tmp_path / "typed"), None), ("typed_ledger", "table")]
    for index, (source, input_format) in enumerate(sources):
        output_dir = tmp_path / f"out{index}"
        run_report(
            spark,
            source,
            str(output_dir),
            ReportOptions("last", "quarter", run_time=RUN_TIME),
            input_format,
        )
        assert list(read_report_files(output_dir).values()) == [EXPECTED_Q1_LINES]


def test_ids_remain_strings_unless_schema_is_inferred(spark, tmp_path):
    header = LEDGER_CSV.splitlines()[0]
    input_dir = write_files(
        tmp_path, {"a.csv": f"{header}\n1,1/1/2018,US,007,1,1\n2,1/1/2018,US,7,1,1\n"}
    )
    assert {row.dist_id for row in read_uniform_csv(spark, input_dir).collect()} == {
        "007",
        "7",
    }
    assert {
        row.dist_id for row in read_ledger(spark, input_dir, "inferred-csv").collect()
    } == {7}


def test_read_uniform_csv_rejects_mismatched_headers(spark, tmp_path):
    columns = LEDGER_CSV.splitlines()[0].split(",")
    input_dir = write_files(
        tmp_path,
        {
            "a.csv": LEDGER_CSV,
            "b.csv": ",".join(reversed(columns)) + "\n1,1,1,US,1/1/2018,1\n",
        },
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_uniform_csv(spark, input_dir).collect()


def test_monthly_totals_roll_up_to_quarterly_and_cumulative_totals_regardless_of_partitioning(
    spark, awkward_dir
):
    ledger_df = read_ledger_table(spark, awkward_dir)
    postings_df = dated_postings(ledger_df)
    monthly_df = period_totals(
        dated_postings(ledger_df.repartition(7)), MONTH
    ).withColumnRenamed("exact_total", "amount")
    quarterly_df = period_totals(postings_df, QUARTER).drop("row_count")
    assert to_multiset(
        period_totals(monthly_df, QUARTER).drop("row_count")
    ) == to_multiset(quarterly_df)

    last_month = Period.before(date(2018, 11, 15), QUARTER).last_month
    cumulative_df = account_totals(
        dated_postings(ledger_df, last_month=last_month)
    ).drop("row_count")
    assert to_multiset(
        account_totals(monthly_df.filter(col("month_index") <= last_month)).drop(
            "row_count"
        )
    ) == to_multiset(cumulative_df)
    assert postings_df.count() + undated_rows(ledger_df).count() == ledger_df.count()


def test_cli_commands(spark, ledger_file, sample_dir, tmp_path, capsys):
    path_args = ["--input", ledger_file, "--output", str(tmp_path / "out")]
    main(
        [
            "report",
            *path_args,
            "--range",
            "2018Q1",
            "--prefix",
            "FIN",
            "--run-time",
            RUN_TIME.isoformat(),
        ]
    )
    assert read_report_files(tmp_path / "out") == {
        f"FIN_Range_QUARTER-2018Q1_{RUN_TIMESTAMP}": EXPECTED_Q1_LINES
    }

    main(
        [
            "query",
            "balance_roll_forward",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path),
            "--as-of",
            "2017-01-01",
        ]
    )
    expected_df = balance_roll_forward(spark, sample_dir, as_of=date(2017, 1, 1))
    assert to_multiset(spark.read.parquet(str(tmp_path / "result"))) == to_multiset(
        expected_df
    )

    main(["list"])
    assert "report_upto_quarter" in capsys.readouterr().out
    for invalid_args in (
        ["--mode", "ytd", "--freq", "month"],
        ["--range", "2018Q1", "--resume"],
    ):
        with pytest.raises(SystemExit, match="2"):
            main(["report", *path_args, *invalid_args])
