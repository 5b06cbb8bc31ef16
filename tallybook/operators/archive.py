"""Operators for an archived ledger's live table, where one brought-forward row per account replaces old postings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tallybook.columns import ACCOUNT_KEYS
from tallybook.functions.periods import MONTH, Period
from tallybook.operators.postings import MonthSpan, dated_postings

ROW_KIND = "row_kind"
POSTING = "posting"
BROUGHT_FORWARD = "brought_forward"

# Month index of January of year 1, the earliest possible posting month.
_FIRST_MONTH = 12


def with_ledger_columns(df: DataFrame) -> DataFrame:
    """Rename a live table's columns to the ledger schema so reports can read it. Return other tables unchanged."""
    if ROW_KIND not in df.columns or "trx_dt" in df.columns:
        return df
    return df.withColumnsRenamed({"trx_date": "trx_dt", "amount": "bal_amt"})


def validate_archive_windows(
    ledger: DataFrame, windows: Sequence[MonthSpan] | None
) -> None:
    """Raise ``ValueError`` if ``ledger`` is a live table and a window covers only part of the archived date range.

    Brought-forward balances cannot be broken down by month. ``windows=None`` means each period is reported separately.
    """
    if ROW_KIND not in ledger.columns:
        return
    cutoff_date = (
        ledger.filter(col(ROW_KIND) == BROUGHT_FORWARD).agg(F.max("trx_dt")).first()[0]
    )
    if cutoff_date is None:
        return
    cutoff_month = Period.containing(cutoff_date, MONTH).last_month
    if windows is None or any(
        (first or 0) <= cutoff_month
        and ((first or 0) > _FIRST_MONTH or last < cutoff_month)
        for first, last in windows
    ):
        raise ValueError(
            f"postings through {cutoff_date} are archived; a report must cover all of that time or none"
        )


def summarize_balance_sources(live_table: DataFrame, last_month: int) -> DataFrame:
    """Return each account's ``brought_forward`` amount and ``live_rows`` count through ``last_month``."""
    is_posting = col(ROW_KIND) == POSTING
    return (
        dated_postings(with_ledger_columns(live_table), last_month=last_month)
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            F.sum(when(~is_posting, col("amount"))).alias(BROUGHT_FORWARD),
            count_if(is_posting).alias("live_rows"),
        )
    )
