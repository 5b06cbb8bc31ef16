"""Approximate aggregations using mergeable sketches, and sampling. Tasks shuffle small summaries instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallybook.columns import ACCOUNT_KEYS, BALANCE_TYPE, COUNTRY, DISTRIBUTOR
from tallybook.frames import join_on_keys
from tallybook.functions.money import sum_or_zero
from tallybook.functions.periods import (
    MONTH,
    QUARTER,
    Period,
    period_label,
    period_start,
)
from tallybook.operators.postings import dated_postings, filter_by_month_range
from tallybook.operators.totals import with_period_label
from tallybook.storage.scratch import materialize

# 2**13 buckets give a standard error of about 1.2%.
_DISTINCT_LG_BUCKETS = 13

# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000

# The count error is at most about 3.5 / _MAX_FREQUENT_ITEMS of the total row count.
_MAX_FREQUENT_ITEMS = 20_000
_FREQUENT_ITEMS_ERROR = 3.5 / _MAX_FREQUENT_ITEMS

_STRATUM_KEYS = (COUNTRY, BALANCE_TYPE)


def estimate_active_distributors(ledger: DataFrame, through: Period) -> DataFrame:
    """Estimate distinct distributors per country by month, by quarter, and cumulatively to the end of ``through``.

    Only monthly HyperLogLog sketches are built from the postings; longer windows are unions of those sketches.
    """
    month = col("month_index")
    windows = [
        *(struct(lit(freq), period_label(month, freq)) for freq in (MONTH, QUARTER)),
        struct(lit("upto"), when(month <= through.last_month, through.label)),
    ]
    return (
        filter_by_month_range(ledger.filter(isnotnull(DISTRIBUTOR)))
        .groupBy("month_index", COUNTRY)
        .agg(hll_sketch_agg(DISTRIBUTOR, _DISTINCT_LG_BUCKETS).alias("sketch"))
        .select(
            inline(array(*windows)).alias("window_kind", "period"), COUNTRY, "sketch"
        )
        .filter(isnotnull("period"))
        .groupBy("window_kind", "period", COUNTRY)
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("distributor_count"))
    )


def estimate_balance_quantiles(
    ledger: DataFrame, through: Period, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of the account balances at the end of ``through``, per country and balance type."""
    balances = materialize(
        dated_postings(ledger, last_month=through.last_month)
        .groupBy(*ACCOUNT_KEYS)
        .agg(sum_or_zero("amount").alias("balance"))
        .select(*_STRATUM_KEYS, "balance", col("balance").cast("double").alias("rough"))
    )
    quantile_agg = percentile_approx(
        "rough", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    quantiles = (
        balances.groupBy(*_STRATUM_KEYS)
        .agg(count("*").alias("account_count"), quantile_agg.alias("rough"))
        .select(
            *_STRATUM_KEYS,
            "account_count",
            inline(arrays_zip(lit(list(percents)).alias("pct"), "rough")),
        )
    )
    # The sketch uses doubles, which lose precision on large balances. Join back to recover the exact value.
    return (
        join_on_keys(balances, materialize(quantiles), [*_STRATUM_KEYS, "rough"])
        .groupBy(*_STRATUM_KEYS, "pct", "account_count")
        .agg(F.min("balance").alias("balance"))
    )


def find_frequent_distributors(
    ledger: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return distributors with at least ``min_share`` of a quarter's postings, to within 0.02 percentage points.

    Raises ``ValueError`` if ``min_share`` is below the sketch's error bound, where a distributor could be missed.
    """
    if min_share < _FREQUENT_ITEMS_ERROR:
        raise ValueError(
            f"min_share must be at least {_FREQUENT_ITEMS_ERROR}, the error of the sketch"
        )
    candidates = call_function(
        "approx_top_k",
        col(DISTRIBUTOR),
        lit(_MAX_FREQUENT_ITEMS),
        lit(_MAX_FREQUENT_ITEMS),
    )
    heavy_hitters = (
        filter_by_month_range(ledger.filter(isnotnull(DISTRIBUTOR)))
        .groupBy(period_start(col("month_index"), QUARTER).alias("month_index"))
        .agg(candidates.alias("candidates"), count("*").alias("quarter_rows"))
        .select(
            "month_index",
            inline("candidates").alias(DISTRIBUTOR, "est_rows"),
            "quarter_rows",
        )
        .filter(col("est_rows") >= col("quarter_rows") * min_share)
    )
    return with_period_label(heavy_hitters, QUARTER)


def stratified_sample(
    ledger: DataFrame, period: Period, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` postings in ``period`` from each country and balance type, without replacement.

    Each row gets an exponentially distributed sort key derived from its content and ``seed``, and the rows with the
    smallest keys are selected, so the sample does not depend on row order or partitioning. Duplicate rows would all
    get the same key, so they are counted instead and assigned the first order statistics of that many independent keys.
    """
    output_cols = ("trx_id", "trx_dt", DISTRIBUTOR, "bal_amt")
    copies = col("copies")
    postings = filter_by_month_range(ledger, period.first_month, period.last_month)
    distinct_rows = postings.groupBy(*_STRATUM_KEYS, *output_cols).agg(
        count("*").alias("copies")
    )

    def next_order_statistic(acc: Column, copy_no: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64("content", copy_no), 11) + 1) / float(
            2**53
        )
        return acc - log(uniform) / (copies - copy_no + 1)

    sample_window = Window.partitionBy(*_STRATUM_KEYS).orderBy("time", *output_cols)
    # Spark applies the limit in each task before the shuffle, which avoids a full sort of any stratum.
    sampled = (
        distinct_rows.withColumn(
            "content", xxhash64(lit(seed), *_STRATUM_KEYS, *output_cols)
        )
        .withColumn(
            "copy_no", explode(sequence(lit(1), least(copies, lit(sample_size))))
        )
        .withColumn(
            "time",
            aggregate(sequence(lit(1), "copy_no"), lit(0.0), next_order_statistic),
        )
        .withColumn("draw_no", row_number().over(sample_window))
        .filter(col("draw_no") <= sample_size)
    )
    sizes = distinct_rows.groupBy(*_STRATUM_KEYS).agg(
        F.sum(copies).alias("stratum_rows")
    )
    return join_on_keys(sampled, sizes, _STRATUM_KEYS).select(
        *_STRATUM_KEYS, "draw_no", "stratum_rows", *output_cols
    )
