"""Match postings with their reversals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tallybook.columns import ACCOUNT_KEYS
from tallybook.frames import spread
from tallybook.operators.postings import dated_postings
from tallybook.operators.running import with_running_sums
from tallybook.skew import BUSY_ROWS, is_hot_key, look_up
from tallybook.storage.scratch import materialize

# A posting and its reversal have the same account and absolute amount.
_MATCH_KEYS = (*ACCOUNT_KEYS, "amount")

# Exact duplicates get consecutive sequence numbers. Long ranges are distributed across tasks in chunks of this size.
_NUMBERS_PER_PIECE = 10_000


def match_reversals(ledger: DataFrame) -> DataFrame:
    """Pair the k-th credit with the k-th debit of the same account and absolute amount, ordered by date and id.

    Each posting is matched at most once, and the rest stay unmatched. Pairs are matched on sequence number rather
    than by joining every credit to every debit, so this scales to groups of any size.
    """
    amount = col("amount")
    is_credit = col("is_credit")
    copies = col("copies")
    postings = (
        dated_postings(ledger)
        .filter(amount != 0)
        .select(
            *ACCOUNT_KEYS,
            F.abs(amount).alias("amount"),
            (amount > 0).alias("is_credit"),
            "trx_date",
            "trx_id",
        )
    )
    # Most amounts are never reversed, so filter them out before the sort.
    group_counts = materialize(
        postings.groupBy(*_MATCH_KEYS)
        .agg(
            least(count_if(is_credit), count_if(~is_credit)).alias("pair_count"),
            count("*").alias("size"),
        )
        .filter((col("pair_count") > 0) | (col("size") >= BUSY_ROWS))
    )
    is_hot = is_hot_key(group_counts, _MATCH_KEYS, weight="size")
    candidates = (
        look_up(
            postings,
            group_counts.filter(col("pair_count") > 0),
            _MATCH_KEYS,
            busy=is_hot,
        )
        .groupBy(*_MATCH_KEYS, "pair_count", "is_credit", "trx_date", "trx_id")
        .agg(count("*").alias("copies"))
    )
    order_by = ["trx_date", asc_nulls_last("trx_id")]
    numbered = with_running_sums(
        candidates, [*_MATCH_KEYS, "is_credit"], order_by, {"last_no": copies}
    )

    first_no = col("first_no")
    last_no = col("last_no")
    chunk_start = col("piece")
    chunks = (
        numbered.withColumns(
            {"first_no": last_no - copies + 1, "last_no": least(last_no, "pair_count")}
        )
        .filter(first_no <= last_no)
        .withColumn(
            "piece", explode(sequence(first_no, last_no, lit(_NUMBERS_PER_PIECE)))
        )
    )
    pair_numbers = sequence(
        chunk_start, least(chunk_start + _NUMBERS_PER_PIECE - 1, last_no)
    )
    exploded = spread(chunks, *_MATCH_KEYS, chunk_start).withColumn(
        "pair_no", explode(pair_numbers)
    )
    return exploded.groupBy(*_MATCH_KEYS, "pair_no").agg(
        F.max(when(is_credit, col("trx_id"))).alias("credit_trx_id"),
        F.max(when(is_credit, col("trx_date"))).alias("credit_date"),
        F.max(when(~is_credit, col("trx_id"))).alias("debit_trx_id"),
        F.max(when(~is_credit, col("trx_date"))).alias("debit_date"),
    )
