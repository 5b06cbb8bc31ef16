"""Incrementally update totals from a stream of corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from tallybook.columns import ACCOUNT_KEYS, LEDGER_COLUMNS
from tallybook.functions.money import coalesce_zero
from tallybook.functions.periods import QUARTER, period_start
from tallybook.operators.corrections import (
    PRECEDENCE_COLUMNS,
    split_by_corrections,
    get_upsert_rows,
    winning_corrections,
)
from tallybook.operators.postings import dated_postings
from tallybook.operators.totals import with_period_label
from tallybook.skew import look_up, bloom_might_contain
from tallybook.storage.batch_tables import AppendTable, KeyedTable
from tallybook.storage.clustering import cluster_by_keys, prune_by_keys
from tallybook.storage.scratch import materialize
from tallybook.streaming.job import StreamJob

_LINE_KEYS = ("month_index", *ACCOUNT_KEYS)


class CorrectedTotals(StreamJob):
    """Maintain quarterly totals of a static ``ledger`` from corrections that may arrive out of order or duplicated.

    The active correction for each posting is stored. A correction with higher precedence retracts the previous
    contribution (the active correction, or else the original ledger rows) and adds its own values. Others are ignored.

    The first batch copies the ledger into a table clustered by ``trx_id``, so later batches can skip unaffected rows.
    """

    def __init__(self, spark: SparkSession, state_dir: str, ledger: DataFrame):
        super().__init__(spark, state_dir)
        self.ledger = ledger.select("trx_id", *LEDGER_COLUMNS)
        self.totals = KeyedTable(
            spark, f"{self.state_dir}/totals", _LINE_KEYS, indexed=True
        )
        self.in_force = KeyedTable(
            spark, f"{self.state_dir}/in_force", ["trx_id"], indexed=True
        )
        self.postings = AppendTable(spark, f"{self.state_dir}/postings")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(winning_corrections(batch_df))
        if self.in_force.batch_ids(before=batch_id):
            existing_df = materialize(
                self.in_force.lookup(incoming_df, before=batch_id)
            )
            precedence_df = existing_df.select(
                "trx_id", struct(*PRECEDENCE_COLUMNS).alias("bar")
            )
            stale_df = incoming_df.join(precedence_df, "trx_id").filter(
                struct(*PRECEDENCE_COLUMNS) <= col("bar")
            )
            accepted_df = materialize(incoming_df.join(stale_df, "trx_id", "left_anti"))
            first_corrections_df = incoming_df.join(existing_df, "trx_id", "left_anti")
            pruned_df = prune_by_keys(
                self.postings.read(), incoming_df, ["trx_id"]
            ).filter(bloom_might_contain(incoming_df, "trx_id"))
            originals_df = look_up(
                materialize(pruned_df),
                first_corrections_df.select("trx_id"),
                ["trx_id"],
            )
            retracted_df = originals_df.unionByName(
                get_upsert_rows(existing_df.join(accepted_df, "trx_id", "left_semi"))
            )
            signed_df = _with_sign(retracted_df, -1)
        else:
            accepted_df = incoming_df
            self.postings.append(
                0, cluster_by_keys(self.ledger.filter(isnotnull("trx_id")), ["trx_id"])
            )
            unchanged_df, joined_df = split_by_corrections(
                self.ledger, accepted_df.select("trx_id", "change_kind")
            )
            signed_df = _with_sign(
                unchanged_df.unionByName(
                    joined_df.filter(isnull("change_kind")).drop("change_kind")
                ),
                1,
            )

        sign = col("sign")
        deltas_df = (
            dated_postings(
                signed_df.unionByName(_with_sign(get_upsert_rows(accepted_df), 1))
            )
            .groupBy(
                period_start(col("month_index"), QUARTER).alias("month_index"),
                *ACCOUNT_KEYS,
            )
            .agg(
                F.sum(sign).alias("row_count"),
                F.sum(coalesce_zero("amount") * sign).alias("exact_total"),
            )
        )
        self.totals.merge(
            batch_id, deltas_df, {"row_count": F.sum, "exact_total": F.sum}
        )
        self.in_force.upsert(batch_id, accepted_df)

    def result(self) -> DataFrame:
        return with_period_label(
            self.totals.read().filter(col("row_count") > 0), QUARTER
        )


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn("sign", lit(sign))
