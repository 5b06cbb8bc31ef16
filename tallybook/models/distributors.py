"""Distributor models: dormancy prediction and activity-based segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    log1p,
    when,
)

from tallybook.columns import DISTRIBUTOR
from tallybook.functions.money import sum_or_zero
from tallybook.functions.periods import Period, first_day_of
from tallybook.operators.postings import dated_postings, filter_by_month_range
from tallybook.storage.scratch import materialize

# A distributor is recently active if it posted within this many months.
_RECENT_MONTHS = 12

_LOOKBACK_MONTHS = (1, 3, 6, _RECENT_MONTHS)


def score_dormancy(
    ledger: DataFrame, period: Period, training_periods: int = 4
) -> DataFrame:
    """Predict the probability (``score``) that each distributor active in the prior year has no postings in ``period``.

    A logistic regression is trained on the preceding ``training_periods`` periods, so no data dated in ``period``
    leaks into the score. ``went_quiet`` is the observed outcome.
    """
    period_starts = [
        period.shifted(-lag).first_month for lag in range(training_periods + 1)
    ]
    month = col("month_index")
    start = col("start")
    months_back = start - month
    is_past = months_back > 0

    features = {
        "idle_days": datediff(
            first_day_of(start), F.max(when(is_past, col("last_date")))
        ),
        "active_months": count_if(is_past),
        "months_known": F.max(months_back),
        **{
            f"rows_{n}": sum_or_zero("row_count", is_past & (months_back <= n))
            for n in _LOOKBACK_MONTHS
        },
    }
    examples_df = materialize(
        filter_by_month_range(
            ledger.filter(isnotnull(DISTRIBUTOR)),
            period_starts[-1] - _RECENT_MONTHS,
            period.last_month,
        )
        .groupBy(DISTRIBUTOR, "month_index")
        .agg(count("*").alias("row_count"), F.max("trx_date").alias("last_date"))
        .withColumn("start", explode(lit(period_starts)))
        .filter(
            months_back.between(period.first_month - period.last_month, _RECENT_MONTHS)
        )
        .groupBy(DISTRIBUTOR, start)
        .agg(
            bool_and(is_past).alias("went_quiet"),
            *(log1p(value).alias(name) for name, value in features.items()),
        )
        .filter(col("active_months") > 0)
    )
    examples_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples_df)
    training_df = examples_df.filter(start < period.first_month).withColumn(
        "label", col("went_quiet").cast("double")
    )
    inference_df = examples_df.filter(start == period.first_month)

    dormancy_rate = training_df.agg(avg("label")).first()[0]
    if dormancy_rate in (None, 0.0, 1.0):
        scored_df = inference_df.withColumn(
            "score", lit(0.5 if dormancy_rate is None else dormancy_rate)
        )
    else:
        regression = GeneralizedLinearRegression(
            family="binomial", predictionCol="score", regParam=1e-3, tol=1e-3
        )
        scored_df = regression.fit(training_df).transform(inference_df)
    return scored_df.select(DISTRIBUTOR, "went_quiet", "score")


def segment_by_activity(
    ledger: DataFrame,
    first_period: Period,
    last_period: Period,
    num_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster distributors by log-scaled posting count, credits and debits from ``first_period`` to ``last_period``.

    Segments are numbered from 0 in ascending order of activity. Fewer are returned if there are too few distinct points.
    """
    amount = col("amount")
    features = {
        "log_rows": count("*"),
        "log_credits": sum_or_zero(amount, amount > 0),
        "log_debits": -sum_or_zero(amount, amount < 0),
    }
    distributors_df = materialize(
        dated_postings(
            ledger.filter(isnotnull(DISTRIBUTOR)),
            first_period.first_month,
            last_period.last_month,
        )
        .groupBy(DISTRIBUTOR)
        .agg(
            *(
                log1p(value.cast("double")).alias(name)
                for name, value in features.items()
            )
        )
    )
    if distributors_df.isEmpty():
        return distributors_df.withColumn("segment", lit(0))

    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(distributors_df)
    # The default solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row").fit(
        features_df
    )
    activity_levels = [float(center.sum()) for center in model.clusterCenters()]
    cluster_order = sorted(range(len(activity_levels)), key=activity_levels.__getitem__)
    segment = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    return model.transform(features_df).select(
        DISTRIBUTOR, *features, segment.alias("segment")
    )
