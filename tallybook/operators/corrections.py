"""Change data capture (CDC) for the ledger, from a feed with at-least-once, out-of-order delivery.

``U`` upserts a posting and ``D`` deletes it. Both apply to all ledger rows with the same ``trx_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from tallybook.columns import ACCOUNT_KEYS, LEDGER_COLUMNS
from tallybook.functions.money import sum_or_zero
from tallybook.functions.periods import MONTH
from tallybook.operators.postings import dated_postings
from tallybook.operators.totals import with_period_label
from tallybook.skew import is_hot_key, fits_bloom_filter, look_up, bloom_might_contain
from tallybook.storage.scratch import materialize_with_count

UPDATE = "U"
DELETE = "D"

# When a posting has several corrections, the one with the highest values in these columns takes precedence.
PRECEDENCE_COLUMNS = ("corrected_at", "correction_id")


def _counts() -> Column:
    return col("trx_id").isNotNull() & col("change_kind").isin(
        UPDATE, DELETE
    ).eqNullSafe(True)


def get_rejected_corrections(corrections: DataFrame) -> DataFrame:
    """Return the invalid corrections with their rejection ``reason``."""
    reason = when(col("trx_id").isNull(), "no_trx_id").otherwise("unknown_change_kind")
    return corrections.filter(~_counts()).withColumn("reason", reason)


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction per ``trx_id``. Duplicates and feed order do not affect the result."""
    return get_latest_corrections(corrections, "trx_id")


def get_latest_corrections(corrections: DataFrame, *keys: str) -> DataFrame:
    """Return the valid correction with the highest precedence in each group of ``keys``."""
    latest = F.max(
        struct(
            *(
                name
                for name in (*PRECEDENCE_COLUMNS, "change_kind", *LEDGER_COLUMNS)
                if name not in keys
            )
        )
    )
    return (
        corrections.filter(_counts())
        .groupBy(*keys)
        .agg(latest.alias("winner"))
        .select(*keys, "winner.*")
    )


def get_upsert_rows(latest_corrections: DataFrame) -> DataFrame:
    """Return the ledger rows to upsert from ``latest_corrections``."""
    return latest_corrections.filter(col("change_kind") == UPDATE).select(
        "trx_id", *LEDGER_COLUMNS
    )


def split_by_corrections(
    ledger: DataFrame, changes: DataFrame, change_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into rows that definitely have no match in ``changes`` and candidates left-joined to it.

    ``changes`` must be materialized, with one row per posting. A Bloom filter keeps nearly all ledger rows, including
    all those without a ``trx_id``, out of the shuffle. The candidates are materialized, and the join is skew-aware, so
    a hot ``trx_id`` does not send all its rows to one task. If there are too many changes for a Bloom filter to be
    effective, all rows with a ``trx_id`` are joined directly from the ledger.
    Pass ``change_count`` to avoid counting ``changes``.
    """
    change_count = changes.count() if change_count is None else change_count
    if fits_bloom_filter(change_count):
        is_candidate = bloom_might_contain(changes, "trx_id", change_count)
        candidates, row_count = materialize_with_count(ledger.filter(is_candidate))
    else:
        is_candidate = isnotnull("trx_id")
        candidates = ledger.filter(is_candidate)
        row_count = candidates.count()
    is_hot = is_hot_key(candidates, ["trx_id"], row_count=row_count)
    return ledger.filter(~is_candidate), look_up(
        candidates, changes, ["trx_id"], "left", is_hot
    )


def apply_corrections(
    ledger: DataFrame,
    latest_corrections: DataFrame,
    correction_count: int | None = None,
) -> DataFrame:
    """Merge the materialized ``latest_corrections`` into the ledger, leaving values unparsed.

    Each row's ``origin`` is ledger, updated or inserted. Columns missing from corrections are null in corrected rows.
    """
    has_change = isnotnull("_change")
    changes = latest_corrections.select("trx_id", col("change_kind").alias("_change"))
    unmatched, joined = split_by_corrections(ledger, changes, correction_count)
    unchanged = unmatched.unionByName(
        joined.filter(~has_change).drop("_change")
    ).withColumn("origin", lit("ledger"))
    matched_ids = (
        joined.filter(has_change)
        .select("trx_id")
        .distinct()
        .withColumn("origin", lit("updated"))
    )
    upserts = (
        get_upsert_rows(latest_corrections)
        .join(matched_ids, "trx_id", "left")
        .fillna({"origin": "inserted"})
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def compute_restated_totals(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the monthly account totals changed by ``corrections``: before, after and the ``difference``.

    The original and corrected totals are computed in a single aggregation.
    """
    latest, correction_count = materialize_with_count(winning_corrections(corrections))
    ledger_rows = ledger.select("trx_id", *LEDGER_COLUMNS)
    unmatched, joined = split_by_corrections(
        ledger_rows, latest.select("trx_id", "change_kind"), correction_count
    )
    original = dated_postings(
        unmatched.unionByName(joined, allowMissingColumns=True)
    ).select(
        "month_index",
        *ACCOUNT_KEYS,
        "amount",
        lit(True).alias("before"),
        isnull("change_kind").alias("after"),
    )
    upserts = dated_postings(get_upsert_rows(latest)).select(
        "month_index",
        *ACCOUNT_KEYS,
        "amount",
        lit(False).alias("before"),
        lit(True).alias("after"),
    )
    totals = (
        original.unionByName(upserts)
        .groupBy("month_index", *ACCOUNT_KEYS)
        .agg(
            *(
                sum_or_zero("amount", col(state)).alias(f"total_{state}")
                for state in ("before", "after")
            )
        )
        .withColumn("difference", col("total_after") - col("total_before"))
    )
    return with_period_label(totals.filter(col("difference") != 0), MONTH)
