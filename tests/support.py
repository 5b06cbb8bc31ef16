"""Helpers for building small test tables and inspecting results."""

import csv
import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.plans.cross_check import with_shared_views

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
}
_POSTING_SCHEMA = "trx_dt string, trx_iso_cntry_cd string, dist_id bigint, bal_type_id bigint, bal_amt string"

SCHEMAS = {
    "ledger": f"trx_id bigint, {_POSTING_SCHEMA}, memo string, loaded_at timestamp_ntz",
    "ledger_corrections": (
        f"correction_id bigint, trx_id bigint, change_kind string, {_POSTING_SCHEMA}, corrected_at timestamp_ntz"
    ),
    "landing_files": "file_path string, modified_at timestamp_ntz, file_text string",
    "branch_files": "file_path string, modified_at timestamp_ntz, file_text string",
    "range_requests": "request_id bigint, dist_id bigint, range_expr string, requested_at timestamp_ntz",
    "report_runs": (
        "run_id bigint, input_path string, output_dir string, run_mode string, run_freq string, "
        "range_expr string, name_prefix string, started_at timestamp_ntz"
    ),
    "distributors": "dist_id bigint, parent_id bigint, home_cntry_cd string, joined_on date",
    "balance_types": "bal_type_id bigint, bal_type_name string",
}

REPORT_HEADER = "TRX_ISO_CNTRY_CD,DIST_ID,BAL_TYPE_ID,TOTAL"
NEW_YEAR = datetime(2018, 1, 1)


def posting(
    trx_dt,
    bal_amt="1",
    *,
    trx_id=None,
    country="US",
    dist_id=1,
    bal_type_id=1,
    memo=None,
    loaded_at=NEW_YEAR,
):
    """Build a single ledger row as a tuple in schema order."""
    return trx_id, trx_dt, country, dist_id, bal_type_id, bal_amt, memo, loaded_at


def create_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in map(str.split, SCHEMAS[table_name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def evaluate_column_function(spark, column_fn, values, data_type="string") -> dict:
    """Apply a column function to ``values`` and return a mapping from each input to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def write_files(root: Path, files: Mapping[str, str]) -> str:
    for relative_path, text in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(text.encode())
    return str(root)


def remote(path: Path | str) -> str:
    """Return a ViewFS URI for a local path, simulating remote storage that only Spark can access."""
    return f"viewfs://remote/disk{path}"


def read_visible_files(root: Path) -> dict[str, bytes]:
    """Read every file under ``root``, excluding Hadoop's ``.crc`` checksum files."""
    files = (
        path for path in root.rglob("*") if path.is_file() and path.suffix != ".crc"
    )
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        if Path(data_dir, f"{table_name}.parquet").exists():
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return all rows. The query may reference the shared cross-check views."""
    return connect_duckdb(data_dir).execute(with_shared_views(sql)).fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-independent comparison. Doubles are rounded to 12 significant digits; all else is exact."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def read_report_files(output_dir: Path) -> dict[str, list[str]]:
    """Return the data lines of each completed report under ``output_dir``, asserting it is one CSV with a header."""
    reports = {}
    for success_marker in output_dir.rglob("_SUCCESS"):
        if "_ignored_files" in success_marker.parts:
            continue
        (report_file,) = (
            path
            for path in success_marker.parent.iterdir()
            if path != success_marker and path.suffix != ".crc"
        )
        header, *lines = report_file.read_bytes().decode().split("\n")[:-1]
        assert (report_file.suffix, header) == (".csv", REPORT_HEADER)
        reports[str(success_marker.parent.relative_to(output_dir))] = lines
    return reports


def read_csv_rows(csv_path: Path) -> list[list[str]]:
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))[1:]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark configuration ``settings``, restoring the previous values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    untruncated_metadata = session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    )
    with untruncated_metadata, redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
