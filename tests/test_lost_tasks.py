"""Tests that task failures and retries, which can happen at any point, do not change results."""

from collections.abc import Callable

import pytest
from pyspark import TaskContext

from tallybook.plans.catalog import discover_queries
from tallybook.plans.cross_check import load_cross_check_sql
from tallybook.sinks import report_folders
from tallybook.sources import file_tree, task_reader
from tests.support import to_multiset, connect_duckdb

# Functions that perform file I/O inside Spark tasks.
FILE_IO_FUNCTIONS = {
    file_tree: ["_write_files", "_open_folders"],
    task_reader: ["_read_headers", "_read_blocks"],
    report_folders: ["_unfinished", "_publish"],
}


def fail_first_attempt(func: Callable) -> Callable:
    """Wrap ``func`` so that each task's first attempt fails after running it to completion."""

    def wrapper(*args):
        yield from func(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return wrapper


@pytest.mark.parametrize(
    "name", ["landing_incremental_load", "report_resume_after_stop"]
)
def test_file_io_is_idempotent_under_task_retries(spark, sample_dir, monkeypatch, name):
    for module, function_names in FILE_IO_FUNCTIONS.items():
        for function_name in function_names:
            monkeypatch.setattr(
                module,
                function_name,
                fail_first_attempt(getattr(module, function_name)),
            )
    query = discover_queries()[name]
    assert to_multiset(query(spark, sample_dir)) == to_multiset(
        connect_duckdb(sample_dir).execute(load_cross_check_sql(query)).fetchall()
    )
