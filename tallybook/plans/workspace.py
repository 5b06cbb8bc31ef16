"""Input and output path helpers and default dates for the standard queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.file_tree import unpack_files
from tallybook.sources.ledger import as_ledger
from tallybook.storage.paths import qualify_path
from tallybook.storage.scratch import new_temp_path

# The ledger's start date and the default as-of date for reports.
LEDGER_START_DATE = date(2016, 1, 1)
AS_OF = date(2018, 11, 15)

# The scheduled run time on the as-of date.
RUN_TIME = datetime(2018, 11, 15, 6)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_ledger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_ledger(read_table(spark, data_dir, "ledger"))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return the fully qualified ``output_dir``, or a new temporary path on shared storage if none is given."""
    return (
        qualify_path(spark, output_dir)
        if output_dir
        else new_temp_path(spark, "output")
    )


def restore_landing(
    spark: SparkSession, data_dir: str, output_dir: str, table: str = "landing_files"
) -> str:
    """Unpack the files stored in ``table`` into a landing directory and return its path."""
    landing_dir = f"{output_dir}/landing"
    unpack_files(read_table(spark, data_dir, table), landing_dir)
    return landing_dir
