"""Tests that jobs can share a SparkSession with each other and with the caller's queries."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tallybook.session import build_session, copy_to_new_session
from tallybook.streaming.replay import replay_in_chunks
from tallybook.streaming.totals import MonthlyTotals
from tests.support import to_multiset, posting, session_settings, table


def test_new_session_prefers_caller_config_over_defaults(spark):
    defaults = {
        "spark.sql.files.maxRecordsPerFile": "5",
        "spark.sql.files.openCostInBytes": "7",
    }
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "9"}):
        copied_df = copy_to_new_session(spark.range(3), defaults)
    assert [copied_df.sparkSession.conf.get(key) for key in defaults] == ["9", "7"]
    assert [spark.conf.get(key, None) for key in defaults] == [None, None]
    assert copied_df.count() == 3


def test_new_session_inherits_core_config_set_on_running_session(spark):
    existing_session = build_session(settings={"spark.scheduler.revive.interval": "2s"})
    assert (
        copy_to_new_session(existing_session.range(1), {}).sparkSession.conf.get(
            "spark.scheduler.revive.interval"
        )
        == "2s"
    )


def test_concurrent_replays_do_not_modify_session_config(spark, tmp_path, monkeypatch):
    rows = [
        posting("1/1/2018", "2", loaded_at=datetime(2018, 1 + n % 12, 1))
        for n in range(600)
    ]
    ledger_df = table(spark, "ledger", rows)
    for method_name in ("set", "unset"):
        monkeypatch.setattr(
            spark.conf, method_name, lambda name, *_: pytest.fail(f"{name} was changed")
        )

    def run_replay(index: int):
        job = MonthlyTotals(spark, str(tmp_path / str(index)))
        return to_multiset(
            replay_in_chunks(job, ledger_df, "loaded_at", count=2).select(
                "period", "row_count"
            )
        )

    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(run_replay, range(8)))
            == [to_multiset([("2018M01", 600)])] * 8
        )
