"""Posting version history with validity intervals (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lead,
    struct,
    to_date,
)

from tallybook.columns import LEDGER_COLUMNS
from tallybook.functions.dates import timestamp_ntz_literal
from tallybook.operators.corrections import (
    UPDATE,
    get_latest_corrections,
    split_by_corrections,
)
from tallybook.skew import look_up
from tallybook.storage.scratch import materialize


def posting_versions(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one raw version per ledger row and update, valid from ``valid_from`` up to but excluding ``valid_to``.

    A version ends at the posting's next correction, whose kind is recorded in ``ended_by``. Ledger rows loaded at or
    after their posting's first correction were never valid and are dropped. Corrections are deduplicated per posting
    and timestamp, so duplicates and ordering in the feed do not affect the result.
    """
    version_end = struct(
        col("corrected_at").alias("valid_to"), col("change_kind").alias("ended_by")
    )
    deduplicated = get_latest_corrections(corrections, "trx_id", "corrected_at")
    changes = materialize(deduplicated.withColumn("day", to_date("corrected_at")))

    # Order corrections within each day, then order the days, so no window partition holds a posting's full history.
    first_per_day = materialize(
        changes.groupBy("trx_id", "day").agg(F.min(version_end).alias("end"))
    )
    next_day_changes = first_per_day.withColumn(
        "end", lead("end").over(Window.partitionBy("trx_id").orderBy("day"))
    )
    next_same_day_change = lead(version_end).over(
        Window.partitionBy("trx_id", "day").orderBy("corrected_at")
    )
    updates = (
        look_up(
            changes,
            materialize(next_day_changes.filter(isnotnull("end"))),
            ["trx_id", "day"],
            "left",
        )
        .withColumns(
            {
                "valid_from": col("corrected_at"),
                "end": coalesce(next_same_day_change, "end"),
            }
        )
        .filter(col("change_kind") == UPDATE)
    )

    first_changes = materialize(
        first_per_day.groupBy("trx_id").agg(F.min("end").alias("end"))
    )
    originals = ledger.select(
        "trx_id", col("loaded_at").alias("valid_from"), *LEDGER_COLUMNS
    )
    unchanged, joined = split_by_corrections(originals, first_changes)
    valid_originals = joined.filter(
        isnull("end") | (col("valid_from") < col("end.valid_to"))
    )
    versions = updates.unionByName(
        valid_originals, allowMissingColumns=True
    ).unionByName(unchanged, allowMissingColumns=True)
    return versions.select(
        "trx_id",
        "correction_id",
        "valid_from",
        "end.valid_to",
        "end.ended_by",
        *LEDGER_COLUMNS
    )


def ledger_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the corrected ledger at ``as_of``, usable as input to any report."""
    as_of_ts = timestamp_ntz_literal(as_of)
    is_valid = (col("valid_from") <= as_of_ts) & (
        isnull("valid_to") | (col("valid_to") > as_of_ts)
    )
    return versions.filter(is_valid).select("trx_id", *LEDGER_COLUMNS)
