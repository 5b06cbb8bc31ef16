"""Forecasts of monthly totals per country and balance type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
)

from tallybook.columns import BALANCE_TYPE, COUNTRY
from tallybook.frames import join_on_keys
from tallybook.functions.money import coalesce_zero, sum_or_zero
from tallybook.functions.periods import MONTH, Period, period_label
from tallybook.operators.postings import dated_postings
from tallybook.storage.scratch import materialize

_SERIES_KEYS = (COUNTRY, BALANCE_TYPE)

# Half-life of the exponential decay weights used to estimate a series' level.
_HALF_LIFE_MONTHS = 12

# During training, monthly totals are clipped to this many median absolute deviations from the series median.
_CLIP_SPREADS = 5


def forecast_totals(
    ledger: DataFrame,
    first: Period,
    last: Period,
    horizon: int = 4,
    min_months: int = 24,
) -> DataFrame:
    """Train on months ``first`` to ``last`` and return ``forecast`` and ``actual`` for the next ``horizon`` months.

    Only series with postings in at least ``min_months`` training months are included. A forecast is the series'
    level times the month's expected posting count. A single series is too noisy to estimate seasonality or growth,
    so both are estimated from the combined posting counts of all series.
    """
    month = col("month_index")
    total = col("total")
    monthly_totals = materialize(
        dated_postings(ledger, first.first_month, last.last_month + horizon)
        .groupBy(*_SERIES_KEYS, "month_index")
        .agg(sum_or_zero("amount").alias("actual"), count("*").alias("row_count"))
    )
    history = monthly_totals.filter(month <= last.last_month)
    counts = dict(history.groupBy("month_index").agg(F.sum("row_count")).collect())
    activity = _forecast_posting_counts(
        counts, range(first.first_month, last.last_month + 1), horizon
    )
    expected_count = get(lit(list(activity.values())), month - first.first_month)

    # Each window partition holds one series, with one row per month.
    series_window = Window.partitionBy(*_SERIES_KEYS)
    weight = F.pow(0.5, (last.last_month - month) / _HALF_LIFE_MONTHS)
    weighted_count = sum(
        0.5 ** ((last.last_month - m) / _HALF_LIFE_MONTHS) * activity[m] for m in counts
    )
    median = col("middle")
    max_deviation = col("spread") * _CLIP_SPREADS
    levels = (
        history.withColumn("total", col("actual").cast("double"))
        .withColumn("middle", F.median(total).over(series_window))
        .withColumn("spread", F.median(F.abs(total - median)).over(series_window))
        .withColumn(
            "total",
            greatest(least(total, median + max_deviation), median - max_deviation),
        )
        .groupBy(*_SERIES_KEYS)
        .agg(
            (F.sum(weight * total) / (weighted_count or 1)).alias("level"),
            count("*").alias("months"),
        )
        .filter(col("months") >= min_months)
        .withColumn(
            "month_index",
            explode(sequence(lit(last.last_month + 1), lit(last.last_month + horizon))),
        )
    )
    return join_on_keys(
        levels, monthly_totals, [*_SERIES_KEYS, "month_index"], "left"
    ).select(
        *_SERIES_KEYS,
        period_label(month, MONTH).alias("period"),
        coalesce_zero("actual").alias("actual"),
        (col("level") * expected_count).alias("forecast"),
    )


def _forecast_posting_counts(
    counts: dict[int, int], train_months: range, horizon: int
) -> dict[int, float]:
    """Return monthly posting counts: actuals for ``train_months``, then prior-year counts times annual growth."""
    activity = {month: float(counts.get(month, 0)) for month in train_months}
    yoy_months = [month for month in train_months[-12:] if activity.get(month - 12)]
    growth = (
        sum(activity[m] for m in yoy_months) / sum(activity[m - 12] for m in yoy_months)
        if yoy_months
        else 1.0
    )
    trailing_mean = sum(activity[month] for month in train_months[-12:]) / len(
        train_months[-12:]
    )
    for month in range(train_months.stop, train_months.stop + horizon):
        activity[month] = activity.get(month - 12, 0.0) * growth or trailing_mean
    return activity
