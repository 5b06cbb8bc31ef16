"""Quarter-end close: deduplicate and correct the raw ledger, reconcile the totals and publish the report."""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from tallybook.columns import ACCOUNT_KEYS, LEDGER_COLUMNS
from tallybook.functions.dates import timestamp_ntz_literal
from tallybook.functions.money import sum_or_zero
from tallybook.functions.names import DEFAULT_PREFIX, LAST
from tallybook.functions.periods import QUARTER, Period
from tallybook.jobs.report_run import ReportOptions, compute_reports
from tallybook.operators.corrections import (
    get_rejected_corrections,
    split_by_corrections,
    get_upsert_rows,
    winning_corrections,
)
from tallybook.operators.postings import (
    dated_postings,
    filter_by_month_range,
    undated_rows,
    with_date,
)
from tallybook.operators.reconciliation import GRACE_DAYS
from tallybook.sinks.tables import replace_table
from tallybook.sources.ledger import as_ledger
from tallybook.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_result,
)

_POSTING_COLUMNS = ("trx_id", *LEDGER_COLUMNS)
_RECONCILIATION_COLUMNS = ("raw_total", "resent_change", "correction_change")


def close_quarter(
    ledger: DataFrame,
    corrections: DataFrame,
    output_dir: str,
    as_of: date,
    prefix: str = DEFAULT_PREFIX,
    run_time: datetime | None = None,
) -> DataFrame:
    """Close the last complete quarter as of ``as_of`` and return a per-account reconciliation of raw to closed totals.

    Only data that arrived by the end of the grace period is included, so a later rerun gives the same result. Resent
    postings are deduplicated before corrections are applied. Writes the ``postings`` table, the ``set_aside`` table of
    excluded rows with their ``reason``, and the ``reports`` folder under ``output_dir``. Rows dated in other quarters
    are neither closed nor written to ``set_aside``.

    Raises ``RuntimeError``, before any report is published, if an account does not reconcile with its written postings.
    """
    quarter = Period.before(as_of, QUARTER)
    month_range = quarter.first_month, quarter.last_month
    cutoff = timestamp_ntz_literal(quarter.last_day + timedelta(days=GRACE_DAYS + 1))
    corrections = corrections.filter(col("corrected_at") < cutoff)

    def select_measures(df: DataFrame, **measures: Column) -> DataFrame:
        return dated_postings(df, *month_range).select(
            *ACCOUNT_KEYS, *(value.alias(name) for name, value in measures.items())
        )

    def write_and_reconcile() -> DataFrame:
        on_time_df = with_date(as_ledger(ledger).filter(col("loaded_at") < cutoff))
        in_scope_df = on_time_df.filter(
            isnull("month_index") | col("month_index").between(*month_range)
        )
        counts_df = materialize(
            in_scope_df.groupBy(*_POSTING_COLUMNS).agg(count("*").alias("copies"))
        )
        # Rows with a null trx_id cannot be identified as duplicates, so keep them all.
        keep_count = when(isnull("trx_id"), col("copies")).otherwise(1)
        deduped_df = counts_df.select(
            *_POSTING_COLUMNS, explode(sequence(lit(1), keep_count)).alias("copy_no")
        ).drop("copy_no")

        effective_corrections, correction_count = materialize_with_count(
            winning_corrections(corrections)
        )
        unchanged_df, joined_df = split_by_corrections(
            deduped_df,
            effective_corrections.select("trx_id", "change_kind"),
            correction_count,
        )
        has_correction = isnotnull("change_kind")
        corrected_df = unchanged_df.unionByName(
            joined_df.filter(~has_correction).select(*_POSTING_COLUMNS)
        ).unionByName(get_upsert_rows(effective_corrections))
        postings_df = replace_table(
            filter_by_month_range(corrected_df, *month_range).select(*_POSTING_COLUMNS),
            f"{output_dir}/postings",
        )

        duplicates_df = counts_df.withColumn(
            "copies", col("copies") - keep_count
        ).filter(col("copies") > 0)
        excluded_dfs = (
            duplicates_df.withColumn("reason", lit("resent")),
            get_rejected_corrections(corrections),
            undated_rows(corrected_df).withColumn(
                "reason", concat(col("reason"), lit("_date"))
            ),
        )
        replace_table(_union_by_name(*excluded_dfs), f"{output_dir}/set_aside")

        amount = col("amount")
        measures_df = _union_by_name(
            select_measures(
                counts_df,
                raw_total=amount * col("copies"),
                resent_change=amount * (keep_count - col("copies")),
            ),
            select_measures(
                joined_df.filter(has_correction), correction_change=-amount
            ),
            select_measures(
                get_upsert_rows(effective_corrections), correction_change=amount
            ),
            select_measures(postings_df, closed_total=amount, closed_rows=lit(1)),
        )
        agg_exprs = (
            sum_or_zero(name).alias(name)
            for name in (*_RECONCILIATION_COLUMNS, "closed_total", "closed_rows")
        )
        return measures_df.groupBy(*ACCOUNT_KEYS).agg(*agg_exprs)

    reconciliation_df = materialize_result(write_and_reconcile)
    if mismatch_count := reconciliation_df.filter(
        sum(map(col, _RECONCILIATION_COLUMNS)) != col("closed_total")
    ).count():
        raise RuntimeError(
            f"{mismatch_count} accounts do not add up, so {quarter.label} is not published"
        )
    options = ReportOptions(
        LAST, QUARTER, prefix=prefix, as_of=as_of, run_time=run_time or datetime.now()
    )
    compute_reports(
        ledger.sparkSession.read.parquet(f"{output_dir}/postings"), options
    ).write(f"{output_dir}/reports")
    return reconciliation_df


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
