"""Propose fixes for malformed values that cause reports to omit or misattribute amounts. The ledger is not modified."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    regexp_extract,
    translate,
    upper,
    when,
)

from tallybook.columns import (
    ACCOUNT_KEYS,
    BALANCE_TYPE,
    COUNTRY,
    DISTRIBUTOR,
    LEDGER_COLUMNS,
)
from tallybook.functions.money import parse_amount, sum_or_zero
from tallybook.functions.text import strip
from tallybook.operators.postings import with_amount

# Digits and separators with an accounting sign notation: +/-, a CR/DR suffix or parentheses. Unsigned means credit.
_CREDIT_PATTERN = r"^(?:\+?[\d.,]+|[\d.,]+ ?CR)\z"
_DEBIT_PATTERN = r"^(?:-[\d.,]+|[\d.,]+(?:-| ?DR)|\([\d.,]+\))\z"

# Decimal-point and decimal-comma number formats. Each may use the other character as its thousands separator.
_DECIMAL_POINT_PATTERN = r"^(?:\d+|[1-9]\d{0,2}(?:,\d{3})+)(?:\.\d+)?\z"
_DECIMAL_COMMA_PATTERN = r"^(?:\d+|[1-9]\d{0,2}(?:\.\d{3})+),\d+\z"


def propose_amounts(ledger: DataFrame) -> DataFrame:
    """Return postings with a non-null but unparseable ``bal_amt``, with a ``proposed_amount`` where unambiguous.

    ``1,234.50``, ``12,5``, ``(12.50)`` and ``12.50 CR`` get the ``status`` ``proposed``. ``1,234`` is
    ``ambiguous``, since the comma could be a decimal or thousands separator. Unrecognized formats are ``unknown``.
    """
    text = upper(strip(col("bal_amt").cast("string")))
    digits = col("digits")
    candidates = {
        "with_point": when(
            digits.rlike(_DECIMAL_POINT_PATTERN), translate(digits, ",", "")
        ),
        "with_comma": when(
            digits.rlike(_DECIMAL_COMMA_PATTERN), translate(digits, ",.", ".")
        ),
    }
    is_ambiguous = isnotnull("with_point") & isnotnull("with_comma")
    sign = when(text.rlike(_CREDIT_PATTERN), "+").when(text.rlike(_DEBIT_PATTERN), "-")
    proposed = col("proposed_amount")
    return (
        with_amount(ledger)
        .filter(isnotnull("bal_amt") & isnull("amount"))
        .withColumns(
            {
                "sign": sign,
                "digits": when(sign.isNotNull(), regexp_extract(text, r"[\d.,]+", 0)),
            }
        )
        .withColumns(candidates)
        .withColumn(
            "proposed_amount",
            when(~is_ambiguous, parse_amount(concat("sign", coalesce(*candidates)))),
        )
        .select(
            "trx_id",
            *LEDGER_COLUMNS,
            when(is_ambiguous, "ambiguous")
            .when(proposed.isNull(), "unknown")
            .otherwise("proposed")
            .alias("status"),
            proposed,
        )
    )


def find_malformed_countries(ledger: DataFrame) -> DataFrame:
    """Return accounts that get separate report lines because their country code is lowercase or whitespace-padded.

    Each row has the normalized code (``proper_country``), the current total under that code (``proper_total``,
    null if there is no such account), and the total across all variants of the code (``merged_total``).
    """
    normalized_country = col("proper_country")
    total = col("exact_total")
    # Each window partition holds one row per country code variant of a single account.
    account_window = Window.partitionBy(normalized_country, DISTRIBUTOR, BALANCE_TYPE)
    return (
        with_amount(ledger.filter(isnotnull(COUNTRY)))
        .groupBy(*ACCOUNT_KEYS)
        .agg(count("*").alias("row_count"), sum_or_zero("amount").alias("exact_total"))
        .withColumn("proper_country", upper(strip(col(COUNTRY))))
        .withColumns(
            {
                "proper_total": F.sum(
                    when(col(COUNTRY) == normalized_country, total)
                ).over(account_window),
                "merged_total": F.sum(total).over(account_window),
            }
        )
        .filter(col(COUNTRY) != normalized_country)
    )
