"""Tests for the output and idempotency of jobs that write ledger tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tallybook.columns import ACCOUNT_KEYS, LEDGER_COLUMNS
from tallybook.jobs import loads
from tallybook.jobs.report_run import ReportOptions, run_report
from tallybook.operators.postings import with_amount
from tallybook.operators.reports import build_all_reports, last_report, upto_report
from tallybook.plans.maintenance.queries import monthly_totals_upsert
from tallybook.plans.workspace import read_ledger_table, read_table
from tallybook.sinks.tables import replace_table
from tallybook.sources.ledger import read_ledger
from tests.support import run_duckdb_query, to_multiset, posting, table

RAW_COLUMNS = (
    "trx_id, trx_dt, trx_iso_cntry_cd, dist_id, bal_type_id, bal_amt, memo, loaded_at"
)


def test_typed_load_overwrites_previous_load_and_preserves_reports(
    spark, awkward_dir, tmp_path
):
    ledger_df = read_ledger_table(spark, awkward_dir)
    paths = (str(tmp_path / "typed"), str(tmp_path / "quarantine"))
    loads.load_typed_ledger(
        table(spark, "ledger", [posting("1/1/1777"), posting("old")]), *paths
    )
    load_stats_df = loads.load_typed_ledger(ledger_df, *paths)

    assert load_stats_df.agg(F.sum("row_count")).first()[0] == ledger_df.count()
    assert (tmp_path / "typed" / "trx_month=2018M09").is_dir()
    assert to_multiset(spark.read.parquet(paths[1])) == to_multiset(
        run_duckdb_query(
            awkward_dir, f"SELECT {RAW_COLUMNS} FROM postings WHERE month IS NULL"
        )
    )
    typed_df = read_ledger(spark, paths[0])
    assert to_multiset(build_all_reports(typed_df, "quarter")) == to_multiset(
        build_all_reports(ledger_df, "quarter")
    )
    for build_report in (last_report, upto_report):
        assert to_multiset(
            build_report(typed_df, "quarter", date(2018, 10, 1))
        ) == to_multiset(build_report(ledger_df, "quarter", date(2018, 10, 1)))


def test_load_rejects_input_missing_required_column(spark, awkward_dir, tmp_path):
    incomplete_df = read_ledger_table(spark, awkward_dir).drop("bal_amt")
    with pytest.raises(ValueError, match="bal_amt"):
        loads.load_typed_ledger(incomplete_df, str(tmp_path / "a"), str(tmp_path / "b"))


def test_archiving_preserves_old_rows_and_balances(spark, awkward_dir, tmp_path):
    ledger_df = read_ledger_table(spark, awkward_dir)
    paths = (str(tmp_path / "archive"), str(tmp_path / "live"))
    for _ in range(2):
        live_df = loads.archive_postings(ledger_df, date(2017, 12, 31), *paths)
    old_rows = run_duckdb_query(
        awkward_dir, f"SELECT {RAW_COLUMNS} FROM postings WHERE month < '2018'"
    )
    assert to_multiset(spark.read.parquet(paths[0])) == to_multiset(old_rows)
    assert to_multiset(live_df.groupBy(*ACCOUNT_KEYS).sum("amount")) == to_multiset(
        with_amount(ledger_df).groupBy(*ACCOUNT_KEYS).sum("amount")
    )


def test_archiving_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    original_replace_table = loads.replace_table
    monkeypatch.setattr(
        loads,
        "replace_table",
        lambda df, path: original_replace_table(df.limit(1), path),
    )
    ledger_df = table(spark, "ledger", [posting("1/1/2017")] * 2)
    with pytest.raises(RuntimeError, match="ledger has 2"):
        loads.archive_postings(
            ledger_df,
            date(2017, 12, 31),
            str(tmp_path / "archive"),
            str(tmp_path / "live"),
        )


def test_merge_corrections_is_idempotent(spark, awkward_dir, tmp_path):
    corrections_df = read_table(spark, awkward_dir, "ledger_corrections")
    quarantine_path = str(tmp_path / "quarantine")
    merged_df = loads.merge_corrections(
        read_ledger_table(spark, awkward_dir),
        corrections_df,
        str(tmp_path / "once"),
        quarantine_path,
    )
    remerged_df = loads.merge_corrections(
        merged_df, corrections_df, str(tmp_path / "twice"), quarantine_path
    )

    assert to_multiset(
        remerged_df.select("trx_id", *LEDGER_COLUMNS, "memo")
    ) == to_multiset(merged_df.select("trx_id", *LEDGER_COLUMNS, "memo"))
    invalid_rows_sql = "SELECT * FROM ledger_corrections WHERE trx_id IS NULL OR coalesce(change_kind, '') NOT IN ('U', 'D')"
    assert to_multiset(
        spark.read.parquet(quarantine_path).drop("reason")
    ) == to_multiset(run_duckdb_query(awkward_dir, invalid_rows_sql))


def test_job_rejects_overwriting_its_input(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "the ledger")
    quarantine_path = str(tmp_path / "the")
    table(spark, "ledger", [posting("1/1/2018")]).write.parquet(path)
    corrections_df = read_table(spark, awkward_dir, "ledger_corrections")
    with pytest.raises(ValueError, match="is an input"):
        loads.merge_corrections(
            spark.read.parquet(path), corrections_df, path, quarantine_path
        )
    assert spark.read.parquet(path).count() == 1


def test_monthly_totals_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = to_multiset(monthly_totals_upsert(spark, awkward_dir, str(tmp_path)))
    assert (
        to_multiset(monthly_totals_upsert(spark, awkward_dir, str(tmp_path)))
        == first_result
    )


def test_archiving_preserves_cumulative_reports_and_rejects_partial_windows(
    spark, tmp_path
):
    rows = [posting("1/1/2017", "9" * 22)] * 2 + [
        posting("12/31/2017", None, dist_id=None),
        posting("1/5/2018", "0.005"),
    ]
    ledger_df = table(spark, "ledger", rows)
    live_path = str(tmp_path / "live")
    loads.archive_postings(
        ledger_df, date(2017, 12, 31), str(tmp_path / "archive"), live_path
    )

    def run_live_report(**options):
        return to_multiset(
            run_report(
                spark,
                live_path,
                str(tmp_path / "out"),
                ReportOptions(**options),
                "parquet",
            ).lines
        )

    for as_of in (date(2018, 1, 1), date(2018, 2, 1)):
        assert run_live_report(mode="upto", freq="month", as_of=as_of) == to_multiset(
            upto_report(ledger_df, "month", as_of)
        )
    assert run_live_report(range_expr="2018Q1") == to_multiset(
        [("2018Q1", "US", 1, 1, "0.00")]
    )
    december_options = {"freq": "month", "as_of": date(2017, 12, 31)}
    for partial_window_options in (
        {"mode": "all", **december_options},
        {"mode": "upto", **december_options},
        {"range_expr": "2017Q4..2018Q1"},
    ):
        with pytest.raises(ValueError, match="archived"):
            run_live_report(**partial_window_options)


def test_interrupted_table_replace_keeps_previous_version_readable(spark, tmp_path):
    path = str(tmp_path / "ledger")
    old_df, new_df = (
        table(spark, "ledger", [posting("1/1/2018", amount)]) for amount in "12"
    )
    replace_table(old_df, path)
    with pytest.raises(Exception, match="stopped"):
        replace_table(
            new_df.withColumn("memo", raise_error("stopped").cast("string")), path
        )
    assert to_multiset(read_ledger(spark, path)) == to_multiset(old_df)
    assert [entry.name for entry in tmp_path.iterdir()] == ["ledger"]

    replace_table(new_df, path)
    assert to_multiset(spark.read.parquet(path)) == to_multiset(new_df)
    # Simulate a crash between the job's two directory renames.
    (tmp_path / "ledger").rename(tmp_path / "not switched in")
    assert to_multiset(read_ledger(spark, path)) == to_multiset(old_df)
