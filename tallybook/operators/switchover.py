"""Compare reports with those of the legacy job, which extracted a posting's month without validating the date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    explode,
    lit,
    lpad,
    regexp_extract,
    spark_partition_id,
)

from tallybook.columns import ACCOUNT_KEYS
from tallybook.functions.money import sum_or_zero
from tallybook.functions.periods import MONTH, period_label
from tallybook.operators.postings import to_postings
from tallybook.session import task_count

# Matches three slash-separated numbers anywhere before the first whitespace.
_LENIENT_DATE_PATTERN = r"^\S*?(\d+)/\d+/(\d{4})"

# Nearly every posting may produce its own report line, so this limits the lines a task holds in memory.
_POSTINGS_PER_TASK = 250_000


def unchecked_month(text: Column) -> Column:
    """Return the legacy month label: ``2018M13`` for ``13/1/2018``, ``M00`` if no date is found, and null for null."""
    month, year = (
        regexp_extract(text, _LENIENT_DATE_PATTERN, group) for group in (1, 2)
    )
    return concat(year, lit("M"), lpad(month, 2, "0"))


def compare_date_rules(ledger: DataFrame) -> DataFrame:
    """Return the monthly report lines whose row count or total differs between the ``old`` and ``new`` date rules.

    The ledger is counted first to choose the number of partitions for both aggregations. By default, Spark would
    size partitions by compressed bytes, which could put millions of lines in one task.
    """
    num_partitions = max(
        task_count(ledger.sparkSession), ledger.count() // _POSTINGS_PER_TASK + 1
    )
    rules = ("old", "new")
    legacy_period = unchecked_month(col("trx_dt")).alias("old")
    # Salt the first aggregation with the source partition ID to spread hot keys across tasks.
    salted_keys = ("old", "month_index", *ACCOUNT_KEYS, "origin")
    totals = (
        to_postings(ledger)
        .select(
            legacy_period,
            "month_index",
            *ACCOUNT_KEYS,
            "amount",
            spark_partition_id().alias("origin"),
        )
        .repartition(num_partitions, *salted_keys)
        .groupBy(*salted_keys)
        .agg(count("*").alias("rows"), F.sum("amount").alias("total"))
        .withColumn("new", period_label(col("month_index"), MONTH))
        .withColumn("period", explode(array_compact(array_distinct(array(*rules)))))
    )
    aggregates = (
        sum_or_zero(metric, col(rule) == col("period")).alias(f"{rule}_{metric}")
        for rule in rules
        for metric in ("rows", "total")
    )
    differs = (col("old_rows") != col("new_rows")) | (
        col("old_total") != col("new_total")
    )
    return (
        totals.repartition(num_partitions, "period", *ACCOUNT_KEYS)
        .groupBy("period", *ACCOUNT_KEYS)
        .agg(*aggregates)
        .filter(differs)
    )
