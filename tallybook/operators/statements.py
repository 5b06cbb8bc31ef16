"""Compute distributor statements for a large table of range requests, each from that distributor's postings.

Requests are never joined directly to postings, since a high-volume distributor has many of both. Postings are
pre-aggregated by month, and each request is exploded only to its distributor's active months, so a range of centuries
costs no more than one of years. Every join spreads the requests of hot distributors across tasks to limit skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, explode, isnull, size

from tallybook.columns import BALANCE_TYPE, COUNTRY, DISTRIBUTOR
from tallybook.functions.money import format_total, sum_or_zero
from tallybook.operators.postings import dated_postings
from tallybook.operators.ranges import (
    label_of_window,
    narrow_to_window,
    parse_valid_items,
)
from tallybook.operators.running import with_running_sums
from tallybook.operators.totals import account_totals
from tallybook.skew import (
    HotKeyStats,
    bloom_prefilter,
    look_up,
    materialize_with_key_stats,
    salted_join,
)
from tallybook.storage.scratch import materialize, materialize_with_count

_WINDOW_KEYS = (DISTRIBUTOR, "lo_month", "hi_month")
_MONTH_KEYS = (DISTRIBUTOR, "month_index")

# Identifies one account in one month.
_ACCOUNT_MONTH_KEYS = (DISTRIBUTOR, "month_index", COUNTRY, BALANCE_TYPE)


def statements(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ``total`` per request, window, country and balance type. Requests with a null distributor match nothing."""
    postings = dated_postings(ledger.filter(col(DISTRIBUTOR).isNotNull()))
    monthly_totals = materialize(
        account_totals(postings, "month_index").drop("row_count")
    )
    request_months, key_stats = _requested_months(
        requests.select("request_id", DISTRIBUTOR, "range_expr"), monthly_totals
    )
    request_months = materialize(request_months)
    # Many requests share a distributor and window, so deduplicate to aggregate each combination only once.
    totals = (
        salted_join(
            request_months.select(*_WINDOW_KEYS, "month_index").distinct(),
            monthly_totals,
            _MONTH_KEYS,
            key_stats.parts,
        )
        .groupBy(*_WINDOW_KEYS, COUNTRY, BALANCE_TYPE)
        .agg(format_total(F.sum("exact_total")).alias("total"))
    )
    windows = (
        request_months.select("request_id", "freq", *_WINDOW_KEYS)
        .distinct()
        .withColumn("period", label_of_window())
    )
    request_totals = salted_join(windows, totals, _WINDOW_KEYS, key_stats.parts)
    return request_totals.select("request_id", "period", COUNTRY, BALANCE_TYPE, "total")


class LedgerHistory:
    """A ledger pre-aggregated for point-in-time statements, which use only the postings loaded by request time.

    The full ledger is shuffled once, to aggregate by month. Each request batch shuffles little beyond the data it needs.
    """

    def __init__(self, ledger: DataFrame):
        postings = dated_postings(ledger.filter(col(DISTRIBUTOR).isNotNull()))
        self.arrivals = materialize(
            postings.select(*_ACCOUNT_MONTH_KEYS, "loaded_at", "amount")
        )
        self.cells = materialize(
            self.arrivals.groupBy(*_ACCOUNT_MONTH_KEYS).agg(
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
                sum_or_zero("amount").alias("known_total"),
            )
        )

    def statements(self, requests: DataFrame) -> DataFrame:
        """Return ``exact_total`` per request, window, country and balance type, for postings loaded by ``requested_at``."""
        requested_at = col("requested_at")
        requests = requests.select(
            "request_id", DISTRIBUTOR, "range_expr", "requested_at"
        )
        months, key_stats = _requested_months(requests, self.cells)
        months, month_count = materialize_with_count(months.distinct())
        joined = salted_join(
            months,
            bloom_prefilter(self.cells, months, _MONTH_KEYS, month_count),
            _MONTH_KEYS,
            key_stats.parts,
        )
        account_months = materialize(
            joined.filter(col("first_loaded_at") <= requested_at)
        )
        # Most months were fully loaded at request time. Only the rest need a point-in-time lookup.
        is_complete = col("last_loaded_at") <= requested_at
        as_of_totals = account_months.filter(is_complete).unionByName(
            self._as_known(account_months.filter(~is_complete))
        )
        return (
            as_of_totals.groupBy(
                "request_id", "freq", "lo_month", "hi_month", COUNTRY, BALANCE_TYPE
            )
            .agg(F.sum("known_total").alias("exact_total"))
            .select(
                "request_id", label_of_window(), COUNTRY, BALANCE_TYPE, "exact_total"
            )
        )

    def _as_known(self, account_months: DataFrame) -> DataFrame:
        """Compute each account-month's total as of request time, using a running sum over postings and requests."""
        # Bloom filter false positives belong to other account-months, so they do not affect any request's sum.
        arrivals = bloom_prefilter(self.arrivals, account_months, _ACCOUNT_MONTH_KEYS)
        arrivals = arrivals.groupBy(*_ACCOUNT_MONTH_KEYS, "loaded_at").agg(
            sum_or_zero("amount").alias("amount")
        )
        events = account_months.withColumn(
            "loaded_at", col("requested_at")
        ).unionByName(arrivals, allowMissingColumns=True)
        # Postings have a null request_id, so they sort before requests with the same timestamp.
        summed = with_running_sums(
            events,
            _ACCOUNT_MONTH_KEYS,
            ["loaded_at", "request_id"],
            {"known_total": col("amount")},
        )
        return summed.filter(col("request_id").isNotNull()).select(
            *account_months.columns
        )


def _requested_months(
    requests: DataFrame, activity: DataFrame
) -> tuple[DataFrame, HotKeyStats]:
    """Explode each valid range item to its distributor's months in ``activity``, adding each month's window.

    Also return hot key statistics for the distributors with the most requests.
    """
    active_months, key_stats = materialize_with_key_stats(
        requests, [DISTRIBUTOR], lambda df: _collect_active_months(df, activity)
    )
    months_in_range = F.filter(
        "months", lambda month: month.between(col("lo_month"), col("hi_month"))
    )
    items = parse_valid_items(
        look_up(requests, active_months, [DISTRIBUTOR], busy=key_stats.is_busy)
    )
    months = items.withColumn("month_index", explode(months_in_range))
    return narrow_to_window(months).drop("pos", "item", "form", "months"), key_stats


def _collect_active_months(requests: DataFrame, activity: DataFrame) -> DataFrame:
    """Collect the active ``months`` of each distributor in both inputs. Array size is bounded by the calendar."""
    return (
        requests.select(DISTRIBUTOR)
        .unionByName(activity.select(*_MONTH_KEYS), allowMissingColumns=True)
        .groupBy(DISTRIBUTOR)
        .agg(
            collect_set("month_index").alias("months"),
            bool_or(isnull("month_index")).alias("asks"),
        )
        .filter(col("asks") & (size("months") > 0))
        .drop("asks")
    )
