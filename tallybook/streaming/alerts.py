"""Streaming alerts for account balances that turn negative."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from tallybook.columns import ACCOUNT_KEYS
from tallybook.frames import join_on_keys
from tallybook.functions.money import sum_or_zero
from tallybook.operators.postings import with_amount
from tallybook.operators.running import with_running_sums
from tallybook.storage.batch_tables import AppendTable, KeyedTable
from tallybook.storage.scratch import materialize
from tallybook.streaming.job import StreamJob

_STEP_KEYS = (*ACCOUNT_KEYS, "loaded_at")


class NegativeBalanceAlerts(StreamJob):
    """Emit an alert whenever an account's balance goes from non-negative to negative, in ``loaded_at`` order.

    Rows with the same account and ``loaded_at`` are aggregated into one *step*. A micro-batch may contain only some
    of the rows for its latest timestamp, so those steps are deferred to the next batch. Balances are stored in a table
    rather than in per-key streaming state, which would route all the steps of a hot account through a single task.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.alerts = AppendTable(spark, f"{self.state_dir}/alerts")
        self.balances = KeyedTable(spark, f"{self.state_dir}/balances", ACCOUNT_KEYS)
        self.held = AppendTable(spark, f"{self.state_dir}/held")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_amount(stream_df).select(*_STEP_KEYS, "amount")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if previous_batch_ids := self.held.batch_ids(before=batch_id):
            batch_df = batch_df.unionByName(
                self.held.read_batch(previous_batch_ids[-1])
            )
        steps_df = materialize(
            batch_df.groupBy(*_STEP_KEYS).agg(sum_or_zero("amount").alias("amount"))
        )
        is_deferred = col("loaded_at") == steps_df.agg(F.max("loaded_at")).scalar()
        complete_df = steps_df.filter(~is_deferred)

        events_df = complete_df
        if previous_batch_ids:
            # The stored balance has a null loaded_at, so it sorts before all of the account's steps.
            balances_df = materialize(
                self.balances.lookup(
                    steps_df.select(*ACCOUNT_KEYS).distinct(), before=batch_id
                )
            )
            events_df = complete_df.unionByName(balances_df, allowMissingColumns=True)
        running_df = with_running_sums(
            events_df, ACCOUNT_KEYS, ["loaded_at"], {"balance_after": col("amount")}
        )
        self.alerts.append(
            batch_id,
            _find_negative_crossings(running_df.filter(isnotnull("loaded_at"))),
        )
        self.balances.upsert(
            batch_id,
            events_df.groupBy(*ACCOUNT_KEYS).agg(F.sum("amount").alias("amount")),
        )
        self.held.append(batch_id, steps_df.filter(is_deferred))

    def result(self) -> DataFrame:
        """Return the stored alerts, plus provisional alerts from the rows received so far for the latest timestamp."""
        last_batch_id = max(self.held.batch_ids(), default=0)
        deferred_df = self.held.read_batch(last_batch_id)
        balances_df = self.balances.lookup(
            deferred_df, before=last_batch_id + 1
        ).withColumnRenamed("amount", "stored")
        pending_df = join_on_keys(
            deferred_df, balances_df, ACCOUNT_KEYS, "left"
        ).withColumn("balance_after", coalesce(col("stored") + col("amount"), "amount"))
        return self.alerts.read(before=last_batch_id + 1).unionByName(
            _find_negative_crossings(pending_df)
        )


def _find_negative_crossings(steps_df: DataFrame) -> DataFrame:
    after = col("balance_after")
    before = after - col("amount")
    return steps_df.filter((before >= 0) & (after < 0)).select(
        *_STEP_KEYS, before.alias("balance_before"), after
    )
