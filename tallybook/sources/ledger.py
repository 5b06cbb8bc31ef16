"""Read a ledger from any supported input format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tallybook.columns import LEDGER_COLUMNS
from tallybook.operators.archive import with_ledger_columns
from tallybook.sinks.tables import resolve_table_path
from tallybook.sources.file_tree import is_glob, list_files
from tallybook.sources.landing import COMPRESSED_SUFFIXES, read_csv_deliveries
from tallybook.storage.batch_tables import COMMITS_DIR, AppendTable
from tallybook.storage.files import get_storage
from tallybook.storage.paths import qualify_path

CSV = "csv"
MIXED_CSV = "mixed-csv"
UNIFORM_CSV = "uniform-csv"
INFERRED_CSV = "inferred-csv"
TABLE = "table"
BATCHES = "batches"

_FORMAT_BY_SUFFIX = {
    "parquet": "parquet",
    "orc": "orc",
    **dict.fromkeys(COMPRESSED_SUFFIXES, UNIFORM_CSV),
}


def read_ledger(
    spark: SparkSession, source: str, input_format: str | None = None
) -> DataFrame:
    """Read the ledger from ``source``, which is a file, folder, glob or table name.

    ``input_format`` is detected from the file names if omitted:

    - ``csv``: each file is parsed using its own header. Files missing a ledger column are skipped with a warning.
    - ``mixed-csv``: like ``csv``, but also includes compressed files in folders, such as ``a.csv.gz``.
    - ``uniform-csv``, ``inferred-csv``: :func:`read_uniform_csv`, without and with schema inference.
    - ``table``: a table in the session catalog.
    - ``batches``: an append table written in batches, such as by the incremental load.
    - any other Spark format, such as ``parquet`` or ``orc``, including the live table of an archived ledger.
    """
    input_format = input_format or detect_format(spark, source)
    if input_format in (CSV, MIXED_CSV):
        deliveries = read_csv_deliveries(
            spark, source, with_compressed=input_format == MIXED_CSV
        )
        deliveries.name_ignored()
        return deliveries.ledger()
    if input_format in (UNIFORM_CSV, INFERRED_CSV):
        return read_uniform_csv(spark, source, infer_types=input_format == INFERRED_CSV)
    if input_format == BATCHES:
        return as_ledger(AppendTable(spark, source).read())
    df = (
        spark.table(source)
        if input_format == TABLE
        else spark.read.load(resolve_table_path(spark, source), input_format)
    )
    return as_ledger(with_ledger_columns(df))


def read_uniform_csv(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read optionally compressed CSV files that share the same header. A mismatched header fails the read.

    Values remain strings unless ``infer_types`` is set, which costs a second scan and conflates IDs like 007 and 7.
    """
    return as_ledger(
        spark.read.csv(
            path, header=True, enforceSchema=False, escape='"', inferSchema=infer_types
        )
    )


def as_ledger(df: DataFrame) -> DataFrame:
    """Normalize the five ledger column names to lowercase. Raises ``ValueError`` if any is missing."""
    original_names = {name.lower(): name for name in df.columns}
    missing = [name for name in LEDGER_COLUMNS if name not in original_names]
    if missing:
        raise ValueError(f"the ledger lacks the columns {', '.join(missing)}")
    renames = {
        original_names[name]: name
        for name in LEDGER_COLUMNS
        if original_names[name] != name
    }
    return df.withColumnsRenamed(renames) if renames else df


def detect_format(spark: SparkSession, path: str) -> str:
    """Detect the format from the extension of ``path`` or, for a folder, of its data files. Rejects mixed formats."""
    path = qualify_path(spark, resolve_table_path(spark, path))
    storage = get_storage(spark, path)
    suffix = path.rpartition(".")[2]
    is_folder = storage.is_folder(path)
    if not (is_folder or storage.is_file(path) or is_glob(path)):
        raise FileNotFoundError(f"no input {path}")
    if is_folder and storage.is_folder(f"{path}/{COMMITS_DIR}"):
        return BATCHES
    if not is_folder or suffix in _FORMAT_BY_SUFFIX:
        return _FORMAT_BY_SUFFIX.get(suffix, CSV)

    suffixes = _list_data_suffixes(spark, path)
    formats = {_FORMAT_BY_SUFFIX.get(suffix, CSV) for suffix in suffixes} or {CSV}
    if len(formats) > 1:
        raise ValueError(
            f"{path} mixes .{' and .'.join(suffixes)} files; name the input format that is meant"
        )
    return formats.pop()


def _list_data_suffixes(spark: SparkSession, folder: str) -> list[str]:
    visible_files = list_files(spark, folder, follow_links=True).filter(
        ~col("file_path").rlike("(^|/)[_.]")
    )
    suffixes = visible_files.select(
        substring_index("file_path", ".", -1).alias("suffix")
    )
    supported_suffixes = suffixes.filter(
        col("suffix").isin(CSV, *_FORMAT_BY_SUFFIX)
    ).distinct()
    return sorted(row.suffix for row in supported_suffixes.collect())
