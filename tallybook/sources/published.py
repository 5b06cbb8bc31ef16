"""Readers for published report folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract,
    substring_index,
    when,
)

from tallybook.columns import BALANCE_TYPE, CENTS_TYPE, COUNTRY, DISTRIBUTOR
from tallybook.functions.csv_fields import CSV_OPTIONS
from tallybook.functions.names import parse_report_name
from tallybook.sinks.report_folders import SUCCESS_MARKER, REPORT_FILE
from tallybook.sources.file_tree import list_files
from tallybook.storage.paths import decode_url_path, escape_glob
from tallybook.storage.scratch import materialize


def list_published_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the completed report folders in ``output_dir``, including empty reports.

    Returns the folder name as ``report``, and the fields parsed from it: ``prefix``, ``mode``, ``period``, ``run_at``.
    """
    report_name = regexp_extract("file_path", rf"^([^/]+)/{SUCCESS_MARKER}\z", 1)
    folders = list_files(spark, output_dir).select(
        report_name.alias("report"), parse_report_name(report_name).alias("name")
    )
    return materialize(
        folders.filter(col("name.run_at").isNotNull()).select("report", "name.*")
    )


def read_report_lines(
    spark: SparkSession,
    output_dir: str,
    id_type: str = "bigint",
    report_names: Sequence[str] | None = None,
) -> DataFrame:
    """Read the lines of the report files under ``output_dir``, adding their folder name as ``report``.

    If ``report_names`` is given, only those folders are read.
    """
    paths = (
        [escape_glob(output_dir)]
        if report_names is None
        else [escape_glob(f"{output_dir}/{name}") for name in report_names]
    )
    file_options = {"recursiveFileLookup": True, "pathGlobFilter": REPORT_FILE}
    # multiLine makes files unsplittable, so enable it only if a key contains a line break, which unbalances the quotes.
    quoted_lines = (
        spark.read.options(**file_options)
        .text(paths)
        .filter(col("value").contains('"'))
    )
    multi_line = (
        quoted_lines.filter(regexp_count("value", lit('"')) % 2 == 1).count() > 0
    )
    lines = (
        spark.read.options(
            **file_options,
            **CSV_OPTIONS,
            header=True,
            multiLine=multi_line,
            mode="FAILFAST",
        )
        # Any non-default nullValue keeps an empty key, which is written in quotes, distinct from a null key.
        .option("nullValue", "\0null\0")
        .schema(
            f"{COUNTRY} string, {DISTRIBUTOR} {id_type}, {BALANCE_TYPE} {id_type}, total {CENTS_TYPE}"
        )
        .csv(paths)
    )
    # This runs per row, and URL decoding costs more than parsing the row, so only decode names that contain escapes.
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    decoded_name = when(
        col("report").contains("%"), decode_url_path("report")
    ).otherwise(col("report"))
    # Make the column non-nullable, or a join on it would evaluate the expression a second time for the null check.
    return lines.select(folder.alias("report"), "*").withColumn(
        "report", coalesce(decoded_name, lit(""))
    )
