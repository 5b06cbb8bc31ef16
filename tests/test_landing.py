"""Tests for landing directories: marker files, headers, glob patterns and incremental loads."""

import bz2
import gzip
import io
import random
import re
import zlib
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from pyspark.sql.classic.dataframe import DataFrame

from tallybook.cli import main
from tallybook.jobs.loads import IncrementalLoader
from tallybook.jobs.report_run import ReportOptions, run_landing_report, run_report
from tallybook.operators.deliveries import (
    DELIVERY_COLUMNS,
    parse_stored_deliveries,
    with_layout,
)
from tallybook.operators.delivery_checks import completeness, infer_types, scan_audit
from tallybook.plans.workspace import read_table, restore_landing
from tallybook.sources import file_tree, spark_reader
from tallybook.sources.file_tree import list_files, unpack_files
from tallybook.sources.headers import read_header
from tallybook.sources.landing import (
    read_csv_deliveries,
    build_file_manifest,
    read_ready_deliveries,
)
from tallybook.sources.ledger import read_ledger
from tallybook.sources.task_reader import BLOCK_BYTES, with_body
from tallybook.storage import path_work
from tallybook.storage.paths import Address
from tests.support import (
    to_multiset,
    read_csv_rows,
    remote,
    read_report_files,
    session_settings,
    table,
    read_visible_files,
    write_files,
)

HEADER = "TRX_DT,TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,BAL_AMT\n"
OPTIONS = ReportOptions("all", "quarter", run_time=datetime(2018, 11, 15))
REPORT = "BAL_all_QUARTER-2018Q1_11.15.2018-000000.000"


def make_delivery_csv(*amounts: int) -> str:
    return HEADER + "".join(f"1/1/2018,US,1,1,{amount}\n" for amount in amounts)


def read_ignored_files(log: str) -> list[list[str]]:
    """Read the ignored-file listing from the path given in the log."""
    folder = Path(Address.of(re.search(r"listed in (\S+)", log)[1]).path)
    return sorted(
        row for file in folder.glob("part-*.csv") for row in read_csv_rows(file)
    )


def test_delivery_is_ready_only_with_exact_marker_name(spark, tmp_path, address):
    names = [
        "a.csv",
        "a.csv.done",
        "b.csv",
        "s p/c.csv",
        "s p/c.csv.done",
        "d.csv",
        "d.done",
        "d.csv.DONE",
    ]
    names += [
        "o.csv.done",
        "notes.txt",
        "notes.txt.done",
        "e.CSV",
        "e.CSV.done",
        "f.csv",
        "f.csv.done/inside.txt",
    ]
    manifest_df = build_file_manifest(
        spark, address(write_files(tmp_path, dict.fromkeys(names, "")))
    )
    assert dict(manifest_df.collect()) == {
        "a.csv": True,
        "b.csv": False,
        "s p/c.csv": True,
        "d.csv": False,
        "f.csv": False,
    }


def test_restored_files_match_stored_bytes(spark, awkward_dir, tmp_path):
    root = Path(restore_landing(spark, awkward_dir, str(tmp_path)))
    stored_files = read_table(spark, awkward_dir, "landing_files").collect()
    restored_files = {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }
    assert restored_files == {
        file.file_path: file.file_text.encode() for file in stored_files
    }


def test_restore_and_read_on_remote_storage_match_local(
    spark, awkward_dir, tmp_path, monkeypatch
):
    # Hadoop file systems do not allow colons in file names.
    files_df = read_table(spark, awkward_dir, "landing_files").filter(
        ~col("file_path").contains(":")
    )
    unpack_files(files_df, remote(tmp_path))
    assert read_visible_files(tmp_path) == {
        file.file_path: file.file_text.encode() for file in files_df.collect()
    }

    local_deliveries = read_ready_deliveries(spark, str(tmp_path))
    monkeypatch.setattr(spark_reader, "_FILES_PER_SCAN", 12)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "100",
        "spark.sql.files.maxPartitionNum": "3",
    }
    with session_settings(
        spark, small_split_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        remote_deliveries = read_ready_deliveries(spark, remote(tmp_path))
    assert to_multiset(remote_deliveries.ledger()) == to_multiset(
        local_deliveries.ledger()
    )
    assert to_multiset(remote_deliveries.ignored) == to_multiset(
        local_deliveries.ignored
    )


def test_unpack_files_prevents_path_traversal(spark, tmp_path):
    files = [(path, datetime(2018, 1, 1), "") for path in ("../../up.csv", "/top.csv")]
    unpack_files(table(spark, "landing_files", files), str(tmp_path / "a" / "tree"))
    assert [
        path.is_relative_to(tmp_path / "a" / "tree") for path in tmp_path.rglob("*.csv")
    ] == [True, True]


def test_parsed_rows_are_independent_of_block_size(spark, awkward_dir, tmp_path):
    deliveries = read_csv_deliveries(
        spark, restore_landing(spark, awkward_dir, str(tmp_path))
    )
    expected = to_multiset(deliveries.ledger())
    for block_bytes in (1, 37, 64):
        assert to_multiset(deliveries.ledger(block_bytes)) == expected


@pytest.mark.parametrize("check", [scan_audit, completeness, infer_types])
def test_delivery_checks_are_independent_of_block_size(
    spark, awkward_dir, tmp_path, check
):
    stored_df = read_table(spark, awkward_dir, "landing_files")
    deliveries = read_csv_deliveries(
        spark, restore_landing(spark, awkward_dir, str(tmp_path))
    )
    expected = to_multiset(check(with_layout(parse_stored_deliveries(stored_df))))
    assert (
        to_multiset(
            check(with_layout(parse_stored_deliveries(stored_df, block_length=3)))
        )
        == expected
    )
    assert (
        to_multiset(check(with_body(deliveries.files, deliveries.root, block_bytes=50)))
        == expected
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("", {"a.csv", "b1.csv", "2017/c.csv", "2018/q/d.csv"}),
        ("/export.txt", {"export.txt"}),
        ("/*.csv", {"a.csv", "b1.csv"}),
        ("/201[!7]", {"2018/q/d.csv"}),
        ("/{b?.csv,*/c.*}", {"b1.csv", "2017/c.csv"}),
    ],
)
def test_input_accepts_directory_file_or_glob(spark, tmp_path, source, expected):
    names = ["a.csv", "b1.csv", "2017/c.csv", "2018/q/d.csv", "export.txt"]
    root = write_files(tmp_path, dict.fromkeys(names, make_delivery_csv(1)))
    assert {
        row.file_path
        for row in read_csv_deliveries(spark, root + source).ledger().collect()
    } == expected


def test_reads_headers_larger_than_block_size(spark, tmp_path, address):
    extra_column_count = BLOCK_BYTES // 8 + 1
    files = {
        "long name.csv": '"'
        + 'x,""' * (BLOCK_BYTES // 4)
        + '",'
        + HEADER
        + ",1/1/2018,US,1,1,1\n",
        "many names.csv": "unneeded," * extra_column_count
        + HEADER
        + "," * extra_column_count
        + "1/1/2018,US,1,1,2\n",
        "long blank line.csv": " " * (BLOCK_BYTES + 1) + "\n" + make_delivery_csv(3),
        "lacking.csv": "x" * BLOCK_BYTES + HEADER + "1/1/2018,US,1,1,4\n",
    }
    deliveries = read_csv_deliveries(spark, address(write_files(tmp_path, files)))
    assert to_multiset(deliveries.ignored) == to_multiset(
        [("lacking.csv", "missing_column")]
    )
    assert to_multiset(
        deliveries.ledger().select("file_path", "bal_amt")
    ) == to_multiset(zip(files, "123"))


def test_chunked_header_read_matches_whole_file_parse(spark):
    rng = random.Random(0)
    tokens = [
        *DELIVERY_COLUMNS[:3],
        "TRX_DT",
        '"Memo"',
        '"',
        '""',
        ",",
        ",",
        ",",
        ",",
        "\r",
        "\n",
        " ",
        "é" * 20,
    ]
    texts = [
        rng.choice(["", "\ufeff"]) + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(3000)
    ]
    files_df = table(
        spark,
        "landing_files",
        [(f"{n}.csv", datetime(2018, 1, 1), text) for n, text in enumerate(texts)],
    )
    for row in with_layout(parse_stored_deliveries(files_df)).collect():
        content = texts[int(row.file_path.removesuffix(".csv"))].encode()
        expected = row.field_count and (
            row.positions.asDict(),
            row.field_count,
            row.header_digest,
        )
        for chunk_bytes in (1, 7, 1000):
            header = read_header(io.BytesIO(content), DELIVERY_COLUMNS, chunk_bytes)
            assert (header and header[:3]) == expected, content


def test_ignored_files_are_listed_with_reasons(spark, tmp_path, caplog):
    files = {
        "good.csv": make_delivery_csv(1),
        "unmarked.csv": make_delivery_csv(2),
        "short.csv": "TRX_DT\n1/1/2018\n",
        "empty.csv": "",
    }
    landing = write_files(
        tmp_path / "in",
        files | {f"{name}.csv.done": "" for name in ("good", "short", "empty")},
    )

    run_landing_report(spark, landing, str(tmp_path / "marked"), OPTIONS)
    run_report(spark, landing, str(tmp_path / "any"), OPTIONS)

    invalid_files = [["empty.csv", "empty"], ["short.csv", "missing_column"]]
    for output, total, ignored in [
        ("marked", 1, [*invalid_files, ["unmarked.csv", "no_marker"]]),
        ("any", 3, invalid_files),
    ]:
        assert read_report_files(tmp_path / output) == {REPORT: [f"US,1,1,{total}.00"]}
        part_files = (tmp_path / output / "_ignored_files").rglob("part-*.csv")
        assert (
            sorted(row for file in part_files for row in read_csv_rows(file)) == ignored
        )
    assert (
        "1 empty, 1 missing_column, 1 no_marker" in caplog.text
        and "unmarked.csv" not in caplog.text
    )


def test_files_with_cr_line_endings_are_ignored_as_no_line_feeds(
    spark, tmp_path, address
):
    files = {
        "amount last.csv": make_delivery_csv(1, 2).replace("\n", "\r"),
        "memo last.csv": make_delivery_csv(4).replace("\n", ",memo\r"),
        "stray return.csv": make_delivery_csv(8).replace("\n", ",a\rb\r\n"),
        "header only.csv": HEADER.replace("\n", "\r\n"),
    }
    deliveries = read_csv_deliveries(spark, address(write_files(tmp_path, files)))
    assert dict(deliveries.ignored.collect()) == dict.fromkeys(
        ["amount last.csv", "memo last.csv"], "no_line_feeds"
    )
    assert to_multiset(deliveries.usable.select("file_path")) == to_multiset(
        zip(["stray return.csv", "header only.csv"])
    )
    assert to_multiset(deliveries.ledger().select("bal_amt")) == to_multiset(zip("8"))
    assert (
        read_ledger(spark, address(tmp_path / "amount last.csv"), "uniform-csv").count()
        == 2
    )


def test_writes_no_output_when_no_file_is_ready(spark, tmp_path):
    landing = write_files(tmp_path / "in", {"unmarked.csv": make_delivery_csv(1)})
    main(
        [
            "report",
            "--input",
            landing,
            "--output",
            str(tmp_path / "out"),
            "--range",
            "2018Q1",
            "--marked-only",
        ]
    )
    assert not (tmp_path / "out").exists()
    assert read_ready_deliveries(spark, landing).ledger().collect() == []


def test_loads_each_file_exactly_once_despite_late_markers_and_failures(
    spark, tmp_path, address, monkeypatch
):
    landing = tmp_path / "in"
    write_files(
        landing,
        {
            "a.csv": make_delivery_csv(1, 1),
            "a.csv.done": "",
            "late.csv": make_delivery_csv(10),
            "early.csv.done": "",
        },
    )

    def make_loader() -> IncrementalLoader:
        return IncrementalLoader(spark, address(landing), address(tmp_path / "out"))

    assert make_loader().load() == 1
    write_files(landing, {"late.csv.done": "", "early.csv": HEADER})
    failing_loader = make_loader()
    monkeypatch.setattr(
        failing_loader.ledger, "append", lambda *_: pytest.fail("stopped")
    )
    with pytest.raises(pytest.fail.Exception):
        failing_loader.load()
    assert to_multiset(make_loader().loaded_files()) == to_multiset(
        [("a.csv", 1, 2, 2)]
    )

    write_files(landing, {"b.csv": make_delivery_csv(100), "b.csv.done": ""})
    assert make_loader().load() == 3
    main(["load", "--input", str(landing), "--output", str(tmp_path / "out")])

    expected = [
        ("a.csv", 1, 2, 2),
        ("late.csv", 2, 1, 10),
        ("early.csv", 2, 0, 0),
        ("b.csv", 3, 1, 100),
    ]
    assert to_multiset(make_loader().loaded_files()) == to_multiset(expected)
    run_report(
        spark,
        address(tmp_path / "out" / "ledger"),
        address(tmp_path / "reports"),
        OPTIONS,
    )
    assert read_report_files(tmp_path / "reports") == {REPORT: ["US,1,1,112.00"]}


def test_executors_list_all_ignored_files_even_when_no_report_is_written(
    spark, tmp_path, caplog, monkeypatch
):
    collected = []
    original_collect = DataFrame.collect
    monkeypatch.setattr(
        DataFrame,
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )
    monkeypatch.setattr(
        DataFrame,
        "toLocalIterator",
        lambda *_: pytest.fail("rows were sent to the driver"),
    )
    names = [f"branch/{number}.csv" for number in range(50)]
    landing = write_files(tmp_path / "in", dict.fromkeys(names, make_delivery_csv(1)))
    caplog.set_level("INFO", "tallybook")
    run_landing_report(spark, landing, str(tmp_path / "out"), OPTIONS)
    assert read_ignored_files(caplog.text) == sorted(
        [name, "no_marker"] for name in names
    )
    assert "50 no_marker" in caplog.text and "no delivery" in caplog.text
    assert "branch/" not in caplog.text + repr(collected)

    caplog.clear()
    write_files(
        tmp_path / "in", {"short.csv": "TRX_DT\n1/1/2018\n", "short.csv.done": ""}
    )
    run_landing_report(spark, landing, str(tmp_path / "out"), OPTIONS)
    assert ["short.csv", "missing_column"] in read_ignored_files(caplog.text)
    assert "lacks a ledger column" in caplog.text and "no delivery" not in caplog.text
    assert not (tmp_path / "out").exists()


def test_mixed_file_extensions_require_explicit_format(spark, tmp_path):
    landing = write_files(
        tmp_path / "in",
        {"a.csv.gz": "", "z/deep/b.csv": make_delivery_csv(2), "_old/c.parquet": ""},
    )
    with pytest.raises(ValueError, match="mixes .csv and .gz files"):
        run_report(spark, landing, str(tmp_path / "out"), OPTIONS)
    run_report(spark, landing, str(tmp_path / "out"), OPTIONS, "csv")
    assert read_report_files(tmp_path / "out") == {REPORT: ["US,1,1,2.00"]}


@pytest.fixture
def partly_compressed(tmp_path) -> Path:
    """Create a landing directory of plain and compressed exports, each with its own header.

    Each amount is a distinct power of two, so a total identifies which files were read.
    """
    landing = Path(
        write_files(
            tmp_path / "in",
            {
                "2018-a.csv": make_delivery_csv(1),
                "old/notes.txt": make_delivery_csv(32),
            },
        )
    )
    reordered_csv = (
        "\ufeffbal_amt,trx_dt,trx_iso_cntry_cd,dist_id,bal_type_id\r\n2,1/1/2018,US,1,1"
    )
    compressed_files = {
        "2018-b.csv.gz": gzip.compress(reordered_csv.encode()),
        "2018-c.csv.bz2": bz2.compress(make_delivery_csv(4).encode()),
        "2018-short.csv.gz": gzip.compress(b"TRX_DT\n1/1/2018\n"),
        "old/d.csv.deflate": zlib.compress(make_delivery_csv(8).encode()),
        "old/_e.csv.zst": pa.compress(
            make_delivery_csv(16).encode(), "zstd", asbytes=True
        ),
        "old/notes.txt.gz": gzip.compress(make_delivery_csv(64).encode()),
    }
    for name, content in compressed_files.items():
        (landing / name).write_bytes(content)
    return landing


def test_glob_reads_matching_compressed_files(spark, partly_compressed, address):
    deliveries = read_csv_deliveries(spark, address(partly_compressed) + "/2018*")
    assert to_multiset(deliveries.ledger().select("bal_amt")) == to_multiset(zip("124"))
    assert to_multiset(deliveries.ignored) == to_multiset(
        [("2018-short.csv.gz", "missing_column")]
    )


def test_mixed_csv_format_reads_plain_and_compressed_files(
    spark, partly_compressed, tmp_path, address
):
    run_report(
        spark, address(partly_compressed), str(tmp_path / "out"), OPTIONS, "mixed-csv"
    )
    assert read_report_files(tmp_path / "out") == {REPORT: ["US,1,1,31.00"]}


def test_truncated_compressed_file_fails_run_before_publishing(spark, tmp_path):
    landing = Path(write_files(tmp_path / "in", {"a.csv": make_delivery_csv(1)}))
    # Deliberately truncate the gzip stream.
    (landing / "b.csv.gz").write_bytes(
        gzip.compress(make_delivery_csv(*range(1000)).encode())[:500]
    )
    with pytest.raises(Exception, match="b.csv.gz"):
        run_report(spark, f"{landing}/*", str(tmp_path / "out"), OPTIONS)
    assert not (tmp_path / "out").exists()


def test_directory_symlinks_do_not_duplicate_files(spark, tmp_path):
    landing = Path(
        write_files(
            tmp_path / "in", {"2018/a.csv": make_delivery_csv(1), "2018/a.csv.done": ""}
        )
    )
    (landing / "latest").symlink_to("2018")
    assert to_multiset(
        read_csv_deliveries(spark, f"{landing}/l*").ledger().select("file_path")
    ) == to_multiset([("latest/a.csv",)])

    (landing / "2018" / "up").symlink_to("..")
    (tmp_path / "inbox").symlink_to(landing)
    for root in (landing, tmp_path / "inbox"):
        assert to_multiset(build_file_manifest(spark, str(root))) == to_multiset(
            [("2018/a.csv", True)]
        )


def test_driver_flushes_large_listing_in_batches(spark, tmp_path, monkeypatch):
    batch_sizes = []
    original_create = spark.createDataFrame
    monkeypatch.setattr(
        spark,
        "createDataFrame",
        lambda rows, schema: batch_sizes.append(len(rows))
        or original_create(rows, schema),
    )
    monkeypatch.setattr(file_tree, "_ENTRIES_PER_BATCH", 10)
    monkeypatch.setattr(path_work, "_ROWS_AT_ONCE", 30)
    files = [
        f"{folder}{number}.csv" for folder in ("", "a/", "b/") for number in range(45)
    ]
    root = remote(write_files(tmp_path, dict.fromkeys(files, "")))
    assert to_multiset(list_files(spark, root, descent_seconds=0)) == to_multiset(
        zip(files)
    )
    assert sum(batch_sizes) == len(files) + 2 and max(batch_sizes) < 40


@pytest.fixture
def dealt_out(monkeypatch) -> list[list[str]]:
    """Record the paths in each shuffle of a file listing."""
    shuffles, original_spread = [], file_tree.spread

    def spy_spread(df, *keys):
        shuffles.append(sorted(row.file_path for row in df.collect()))
        return original_spread(df, *keys)

    monkeypatch.setattr(file_tree, "spread", spy_spread)
    return shuffles


def test_flat_or_small_tree_is_listed_without_shuffle(spark, tmp_path, dealt_out):
    flat_files = [f"{number}.csv" for number in range(30)]
    nested_files = ["d/" * depth + "a.csv" for depth in range(10)]
    for name, files, descent_seconds in (
        ("flat", flat_files, 0),
        ("deep", nested_files, 60),
    ):
        root = write_files(tmp_path / name, dict.fromkeys(files, ""))
        assert to_multiset(list_files(spark, root, descent_seconds)) == to_multiset(
            zip(files)
        )
    assert dealt_out == []


def test_listing_redistributes_directories_beyond_batch_limit(
    spark, tmp_path, dealt_out, monkeypatch
):
    monkeypatch.setattr(file_tree, "_ENTRIES_PER_BATCH", 3)
    files = [f"{number}/a.csv" for number in range(10)]
    root = remote(write_files(tmp_path, dict.fromkeys(files, "")))
    assert to_multiset(list_files(spark, root, descent_seconds=60)) == to_multiset(
        zip(files)
    )
    assert list(map(len, dealt_out)) == [7]


def test_listing_shuffles_only_unvisited_directories(
    spark, tmp_path, address, dealt_out
):
    files = ["top.csv", "a/1.csv", "a/_x/2.csv", "a/_x/.y/3.csv", "b/4.csv"]
    root = address(write_files(tmp_path, dict.fromkeys(files, "")))
    assert to_multiset(list_files(spark, root, descent_seconds=0)) == to_multiset(
        zip(files)
    )
    assert dealt_out == [["a/", "b/"], ["a/_x/"], ["a/_x/.y/"]]
