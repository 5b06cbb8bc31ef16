"""Suggest balance types for postings that are missing one."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    log1p,
    posexplode,
    regexp_extract,
    signum,
    struct,
    when,
    xxhash64,
)

from tallybook.columns import BALANCE_TYPE, COUNTRY, DISTRIBUTOR
from tallybook.functions.dates import timestamp_ntz_literal
from tallybook.functions.text import normalized_memo_hash
from tallybook.operators.postings import with_amount
from tallybook.skew import look_up
from tallybook.storage.scratch import materialize, materialize_result

# Pseudo-count of failures added when computing a rule's confidence, so rare feature values are not overconfident.
_DISCOUNT = 2


def suggest_balance_types(ledger: DataFrame, train_before: date) -> DataFrame:
    """Return a ``suggested_type_id`` for each row outside the training set (labeled rows loaded before the cutoff).

    ``role`` is ``fill`` for a row with no type, and ``test`` for a held-out row whose type validates the suggestion.
    Training counts the balance types seen with each feature value. Each row gets the prediction of its
    highest-confidence rule, or the most frequent type if none of its feature values were seen in training.
    """
    features = _hashed_features()
    features_df = with_amount(ledger).withColumns(features)
    is_training = isnotnull(BALANCE_TYPE) & (
        col("loaded_at") < timestamp_ntz_literal(train_before)
    )

    top_type = F.max(struct("count", BALANCE_TYPE))
    confidence = top_type["count"] / (F.sum("count") + _DISCOUNT)
    # Append a constant feature shared by all rows. Its rule gives the most frequent type overall.
    rules_df = materialize(
        features_df.filter(is_training)
        .select(
            BALANCE_TYPE, posexplode(array(*features, lit(0))).alias("clue_no", "clue")
        )
        .groupBy("clue_no", "clue", BALANCE_TYPE)
        .count()
        .groupBy("clue_no", "clue")
        .agg(
            struct(
                confidence.alias("confidence"), top_type[BALANCE_TYPE].alias("type")
            ).alias("rule")
        )
    )
    default_type = (
        rules_df.filter(col("clue_no") == len(features))
        .agg(F.max("rule.type"))
        .scalar()
    )

    def join_rules() -> DataFrame:
        inference_df = features_df.filter(~is_training).select(
            "trx_id", "bal_amt", BALANCE_TYPE, *features
        )
        for index, name in enumerate(features):
            feature_rules_df = (
                rules_df.filter(col("clue_no") == index)
                .select("clue", "rule")
                .toDF(name, f"{name}_rule")
            )
            # The join key can be heavily skewed: half of all rows may share one value, such as a missing memo.
            inference_df = look_up(
                materialize(inference_df), feature_rules_df, [name], "left"
            )
        return inference_df

    suggestion = greatest(*(f"{name}_rule" for name in features))["type"]
    return materialize_result(join_rules).select(
        "trx_id",
        "bal_amt",
        BALANCE_TYPE,
        when(isnull(BALANCE_TYPE), "fill").otherwise("test").alias("role"),
        coalesce(suggestion, default_type).alias("suggested_type_id"),
    )


def _hashed_features() -> dict[str, Column]:
    """Return the hashed feature columns by name. None uses the row's balance type, which avoids label leakage."""
    amount = col("amount").cast("double")
    decimal_places = length(
        regexp_extract(col("bal_amt").cast("string"), r"\.(\d*)", 1)
    )
    amount_format = (signum(amount), decimal_places)
    return {
        "wording": normalized_memo_hash(col("memo")),
        "amount_shape": xxhash64(
            *amount_format, floor(log1p(F.abs(amount)) * 2), COUNTRY
        ),
        "habit": xxhash64(*amount_format, floor(log1p(F.abs(amount)) / 2), DISTRIBUTOR),
    }
