"""Anomaly scores that measure how far each posting deviates from its account's baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    struct,
    to_date,
    try_divide,
)

from tallybook.columns import ACCOUNT_KEYS, BALANCE_TYPE, COUNTRY
from tallybook.functions.text import normalized_memo_hash
from tallybook.operators.postings import to_postings
from tallybook.skew import is_hot_key, look_up
from tallybook.storage.scratch import materialize, materialize_result

_PEER_GROUP_KEYS = (COUNTRY, BALANCE_TYPE)
_FEATURES = ("amount", "timing")
_MOMENTS = ("count", "sum", "squares")

# Weight of the peer group (same country and balance type), as an equivalent number of the account's own postings.
_PEER_WEIGHT = 5

# Standard deviations on the log scale. The prior has the weight of one posting. The minimum prevents a tiny change
# in a low-variance account from being scored as an anomaly.
_PRIOR_DEVIATION = 3.0
_MIN_DEVIATION = 0.25


def score_anomalies(ledger: DataFrame) -> DataFrame:
    """Score each ledger row against a leave-one-out baseline built from the other rows of its account.

    - ``amount_score``: the absolute z-score of the amount's magnitude on a log scale.
    - ``timing_score``: the same for ``days_to_arrive``, the days between the transaction date and the load date.
    - ``memo_score``: the rarity of the normalized memo, expressed as an equivalent z-score.

    The first two are null if the amount or date cannot be parsed. ``score`` is the L2 norm of the three, and
    ``main_reason`` names the largest. For an account with few postings, the baseline comes mostly from its peer group.
    """
    delay = datediff(to_date("loaded_at"), "trx_date")
    postings = to_postings(ledger).select(
        "trx_id",
        "trx_date",
        *ACCOUNT_KEYS,
        "amount",
        delay.alias("days_to_arrive"),
        log1p(F.abs("amount").cast("double")).alias("amount_trait"),
        (signum(delay) * log1p(F.abs(delay))).alias("timing_trait"),
        normalized_memo_hash(col("memo")).alias("wording"),
    )
    memo_stats_df = materialize(
        postings.groupBy(*ACCOUNT_KEYS, "wording").agg(
            F.count("*").alias("rows"),
            *(moment for feature in _FEATURES for moment in _moment_columns(feature)),
        )
    )
    stat_cols = [
        "rows",
        *(f"{feature}_{moment}" for feature in _FEATURES for moment in _MOMENTS),
    ]

    def sum_stats(keys: tuple[str, ...], prefix: str, columns: list[str]) -> DataFrame:
        return materialize(
            memo_stats_df.groupBy(*keys).agg(
                *(F.sum(name).alias(f"{prefix}_{name}") for name in columns)
            )
        )

    def build_baselines() -> DataFrame:
        peer_memo_keys = (*_PEER_GROUP_KEYS, "wording")
        peer_stats_df = look_up(
            sum_stats(peer_memo_keys, "peer_wording", ["rows"]),
            sum_stats(_PEER_GROUP_KEYS, "peer", stat_cols),
            _PEER_GROUP_KEYS,
        )
        memo_counts_df = memo_stats_df.select(
            *ACCOUNT_KEYS, "wording", col("rows").alias("own_wording_rows")
        )
        account_stats_df = look_up(
            memo_counts_df, sum_stats(ACCOUNT_KEYS, "own", stat_cols), ACCOUNT_KEYS
        )
        return look_up(
            account_stats_df,
            materialize(peer_stats_df),
            peer_memo_keys,
            busy=is_hot_key(memo_stats_df, peer_memo_keys),
        )

    # Pre-aggregate all baselines by account and memo hash so the postings are joined only once.
    baselines_df = materialize_result(build_baselines)
    join_keys = (*ACCOUNT_KEYS, "wording")

    peer_memo_freq = (col("peer_wording_rows") - 0.5) / col("peer_rows")
    memo_freq = (col("own_wording_rows") - 1 + _PEER_WEIGHT * peer_memo_freq) / (
        col("own_rows") - 1 + _PEER_WEIGHT
    )
    scores = {
        f"{feature}_score": _leave_one_out_deviation(feature) for feature in _FEATURES
    } | {"memo_score": sqrt(-2 * log(memo_freq))}
    scored_reasons = [
        struct(col(f"{reason}_score").alias("score"), lit(reason).alias("reason"))
        for reason in (*_FEATURES, "memo")
    ]
    return (
        look_up(
            postings,
            baselines_df,
            join_keys,
            busy=is_hot_key(memo_stats_df, join_keys, weight="rows"),
        )
        .withColumns(scores)
        .select(
            "trx_id",
            "trx_date",
            *ACCOUNT_KEYS,
            "amount",
            "days_to_arrive",
            *scores,
            sqrt(sum(coalesce(col(name) ** 2, lit(0.0)) for name in scores)).alias(
                "score"
            ),
            greatest(*scored_reasons)["reason"].alias("main_reason"),
        )
    )


def _moment_columns(feature: str) -> list[Column]:
    value = col(f"{feature}_trait")
    moments = (F.count(value), F.sum(value), F.sum(value * value))
    return [
        moment.alias(f"{feature}_{name}") for name, moment in zip(_MOMENTS, moments)
    ]


def _leave_one_out_deviation(feature: str) -> Column:
    """Return the row's absolute z-score against blended account and peer statistics, both excluding the row itself."""
    value = col(f"{feature}_trait")
    account_moments, peer_moments = (
        [
            col(f"{prefix}_{feature}_{name}") - contribution
            for name, contribution in zip(_MOMENTS, (1, value, value * value))
        ]
        for prefix in ("own", "peer")
    )
    peer_factor = _PEER_WEIGHT / greatest(peer_moments[0], lit(_PEER_WEIGHT))
    count, total, sum_squares = (
        account + peer * peer_factor
        for account, peer in zip(account_moments, peer_moments)
    )
    mean = coalesce(try_divide(total, count), value)
    variance = (sum_squares - total * mean + _PRIOR_DEVIATION**2) / (count + 1)
    return F.abs(value - mean) / sqrt(greatest(variance, lit(_MIN_DEVIATION**2)))
