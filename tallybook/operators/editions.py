"""Report versioning. Every run writes new timestamped directories, so a period's report has one version per run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    desc,
    first,
    isnull,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from tallybook.columns import ACCOUNT_KEYS, BALANCE_TYPE, COUNTRY, DISTRIBUTOR
from tallybook.functions.money import coalesce_zero, sum_or_zero
from tallybook.storage.scratch import materialize

# Directories that share these keys are versions of the same report.
SERIES_KEYS = ("prefix", "mode", "period")


def compare_report_versions(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare the lines of each report's latest version with the previous version.

    ``previous_total`` is the line's total in the previous version, and ``is_new`` is true if the line was not in it.
    """
    latest_first = Window.partitionBy(*SERIES_KEYS).orderBy(desc("run_at"))
    versions = reports.withColumn("edition", row_number().over(latest_first)).filter(
        col("edition") <= 2
    )
    is_latest = col("edition") == 1
    return (
        lines.join(versions, "report")
        .groupBy(*SERIES_KEYS, *ACCOUNT_KEYS)
        .agg(
            F.max(when(is_latest, col("run_at"))).alias("run_at"),
            F.max(when(is_latest, col("total"))).alias("total"),
            F.max(when(~is_latest, col("total"))).alias("previous_total"),
            bool_and(is_latest).alias("is_new"),
        )
        .filter(col("run_at").isNotNull())
    )


def get_latest_versions(reports: DataFrame) -> DataFrame:
    """Return the name of the ``report`` with the latest ``run_at`` in each series."""
    return reports.groupBy(*SERIES_KEYS).agg(max_by("report", "run_at").alias("report"))


def find_changed_periods(lines: DataFrame, published: DataFrame) -> DataFrame:
    """Return each ``period`` whose ``lines`` differ from ``published`` by an added or removed line or a changed total.

    Values are compared as strings, and nulls are treated as equal. Lines are not shuffled: each period is reduced to
    a 128-bit checksum, which resists accidental collisions but is not cryptographically secure.
    """
    checksums = _period_checksums(lines).union(_period_checksums(published))
    return (
        checksums.groupBy(*checksums.columns)
        .count()
        .filter(col("count") == 1)
        .select("period")
        .distinct()
    )


def _period_checksums(lines: DataFrame) -> DataFrame:
    """Return the line count and four order-independent sums of line hashes for each ``period``."""
    fields = (*ACCOUNT_KEYS, "total")
    string_lines = lines.select(
        *(col(name).cast("string") for name in ("period", *fields))
    )
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    hashes = {
        f"hash_{seed}": xxhash64(lit(seed), *fields, *map(isnull, fields))
        for seed in range(2)
    }
    # Split each hash into 32-bit halves to avoid overflow when summing.
    halves = [
        shiftright(shiftleft(name, shift), 32) for name in hashes for shift in (0, 32)
    ]
    sums = (F.sum(half).alias(f"sum_{i}") for i, half in enumerate(halves))
    return (
        string_lines.withColumns(hashes)
        .groupBy("period")
        .agg(count("*").alias("line_count"), *sums)
    )


def build_version_history(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the metrics from :func:`with_report_metrics` and a ``changed_lines`` count to every report version.

    A line is changed unless the immediately preceding version has it with the same total. Each window partition
    holds the versions of a single line.
    """
    # Shuffle lines with two surrogate keys instead of the long directory name. Materialize to keep the keys stable.
    run_window = Window.partitionBy(*SERIES_KEYS).orderBy("run_at")
    id_cols = {
        "series": first("series").over(run_window),
        "edition": row_number().over(run_window),
    }
    versions = materialize(
        reports.withColumn("series", monotonically_increasing_id()).withColumns(id_cols)
    )

    # Put the high-cardinality key first to speed up the sort.
    line_window = Window.partitionBy(
        DISTRIBUTOR, "series", COUNTRY, BALANCE_TYPE
    ).orderBy("edition")
    in_previous_version = (
        lag("edition").over(line_window).eqNullSafe(col("edition") - 1)
    )
    is_changed = ~(
        in_previous_version & lag("total").over(line_window).eqNullSafe(col("total"))
    )
    compared = lines.join(versions.select("report", *id_cols), "report").withColumn(
        "is_changed", is_changed
    )
    return with_report_metrics(
        versions, compared, *id_cols, changed_lines=count_if("is_changed")
    ).drop(*id_cols)


def with_report_metrics(
    reports: DataFrame, lines: DataFrame, *keys: str, **extra_aggs: Column
) -> DataFrame:
    """Add ``line_count``, ``sum_of_totals`` and ``extra_aggs`` over ``lines`` grouped by ``keys``, defaulting to zero."""
    aggs = {
        "line_count": count("*"),
        "sum_of_totals": sum_or_zero("total"),
        **extra_aggs,
    }
    metrics = lines.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return reports.join(metrics, list(keys), "left").withColumns(
        {name: coalesce_zero(name) for name in aggs}
    )
