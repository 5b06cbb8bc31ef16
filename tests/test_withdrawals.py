"""Tests for withdrawing previously loaded files from the ledger."""

import shutil

import pytest

from tallybook.cli import main
from tallybook.jobs.loads import IncrementalLoader
from tallybook.jobs.withdrawals import WithdrawalManager
from tallybook.sources.ledger import read_ledger
from tallybook.storage.batch_tables import AppendTable
from tests.support import to_multiset, read_visible_files, write_files

HEADER = "TRX_DT,TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT\n"
CSV_WITH_DUPLICATES = (
    HEADER + "1/1/2018,US,1,1,1\n1/1/2018,US,1,1,1\nundated,US,1,1,4\n4/1/2018,,2,1,x\n"
)
LOADS = [
    {"a.csv": CSV_WITH_DUPLICATES},
    {"b.csv": CSV_WITH_DUPLICATES, "c.csv": HEADER + "2/2/2018,US,1,1,8\n"},
    {"d.csv": CSV_WITH_DUPLICATES},
]


def write_landing_files(base_dir, files: dict[str, str]) -> str:
    return write_files(base_dir / "in", files | {f"{name}.done": "" for name in files})


def count_lines_per_file(df) -> dict[str, int]:
    return dict(df.groupBy("file_path").count().collect())


@pytest.fixture(scope="module")
def three_loads(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("loaded")
    for files in LOADS:
        IncrementalLoader(
            spark, write_landing_files(base_dir, files), str(base_dir / "store")
        ).load()
    return base_dir


@pytest.fixture
def store(three_loads, tmp_path):
    """Return a per-test copy of the loaded store, with the landing directory as its sibling."""
    return shutil.copytree(three_loads, tmp_path / "copy") / "store"


def test_withdrawal_excludes_files_permanently_and_rewrites_only_affected_batches(
    spark, store, address
):
    manager = WithdrawalManager(spark, address(store))
    assert manager.distortions("quarter").collect() == []
    main(
        [
            "withdraw",
            "--store",
            address(store),
            "--files",
            "b.csv",
            "d.csv",
            "b.csv",
            "yet to come.csv",
        ]
    )
    assert sorted(path.name[:16] for path in (store / "ledger").glob("revised-*")) == [
        "revised-00000002",
        "revised-00000003",
    ]

    landing_dir = write_landing_files(
        store.parent,
        {
            "yet to come.csv": CSV_WITH_DUPLICATES,
            "e.csv": HEADER + "3/3/2018,US,1,1,16\n",
        },
    )
    IncrementalLoader(spark, landing_dir, address(store)).load()
    assert count_lines_per_file(read_ledger(spark, address(store / "ledger"))) == {
        "a.csv": 4,
        "c.csv": 1,
        "e.csv": 1,
    }
    assert count_lines_per_file(manager.lines.read()) == {"b.csv": 4, "d.csv": 4}
    assert to_multiset(manager.distortions("quarter")) == to_multiset(
        [
            ("2018Q1", "US", "1", "1", 4, 4, 4, 26),
            ("2018Q2", None, "2", "1", 2, 0, 1, 0),
        ]
    )


def test_withdrawal_resumes_after_failure_at_each_commit_and_is_idempotent(
    spark, store, monkeypatch
):
    original_mark, attempts = AppendTable._mark, []

    def fail_first_attempt(table, batch):
        attempts.append((table.path, batch))
        if attempts.count(attempts[-1]) == 1:
            raise ConnectionError("stopped")
        original_mark(table, batch)

    monkeypatch.setattr(AppendTable, "_mark", fail_first_attempt)
    # Four commits each fail once: the withdrawn file list, the copy of their lines, and the two revised batches.
    for _ in range(4):
        with pytest.raises(ConnectionError):
            WithdrawalManager(spark, str(store)).withdraw(["b.csv", "d.csv"])
    manager = WithdrawalManager(spark, str(store))
    manager.withdraw([])
    assert count_lines_per_file(manager.ledger.read()) == {"a.csv": 4, "c.csv": 1}
    assert count_lines_per_file(manager.lines.read()) == {"b.csv": 4, "d.csv": 4}

    files_before_rerun = read_visible_files(store)
    manager.withdraw(["d.csv"])
    assert read_visible_files(store) == files_before_rerun


def test_supports_successive_withdrawals_from_same_batch(spark, store):
    manager = WithdrawalManager(spark, str(store))
    for file_name in ("b.csv", "c.csv"):
        manager.withdraw(
            spark.createDataFrame([(file_name,), (None,)], "file_path string")
        )
    assert count_lines_per_file(manager.ledger.read()) == {"a.csv": 4, "d.csv": 4}
    assert count_lines_per_file(manager.lines.read()) == {"b.csv": 4, "c.csv": 1}


def test_rejects_revision_with_row_count_mismatch(spark, store):
    ledger = AppendTable(spark, str(store / "ledger"))
    with pytest.raises(RuntimeError, match="would have 1 rows instead of 2"):
        ledger.revise(2, 1, lambda df: df.filter("file_path = 'c.csv'"), removed=3)
    assert ledger.read().count() == 13


def test_withdrawal_fails_on_missing_store_or_incomplete_load(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        WithdrawalManager(spark, str(tmp_path / "nowhere")).withdraw(["a.csv"])
    manager = WithdrawalManager(spark, str(store))
    manager.loaded.append(4, manager.loaded.read_batch(1))
    with pytest.raises(ValueError, match="load 4 .* is unfinished"):
        manager.withdraw(["a.csv"])
