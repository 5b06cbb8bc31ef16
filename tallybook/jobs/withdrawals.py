"""Withdraw deliveries from a stored ledger, for example because they were duplicates."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from tallybook.columns import ACCOUNT_KEYS
from tallybook.functions.money import sum_or_zero
from tallybook.functions.periods import period_start
from tallybook.jobs.loads import LEDGER, LOADED_FILES, WITHDRAWN_FILES, WITHDRAWN_LINES
from tallybook.operators.postings import dated_postings
from tallybook.operators.totals import with_period_label
from tallybook.skew import is_hot_key, look_up, bloom_might_contain
from tallybook.storage.batch_tables import AppendTable
from tallybook.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


class WithdrawalManager:
    """Manage withdrawals from the ledger an :class:`~tallybook.jobs.loads.IncrementalLoader` stores in ``store_dir``.

    A withdrawal records its files in ``withdrawn_files``, copies their lines to ``withdrawn_lines``, and then rewrites
    only the affected loads. Each step is atomic and idempotent, so an interruption loses no data and the next
    withdrawal completes the remaining steps. Loads and withdrawals must not run concurrently.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.ledger, self.loaded, self.files, self.lines = (
            AppendTable(spark, f"{store_dir}/{name}")
            for name in (LEDGER, LOADED_FILES, WITHDRAWN_FILES, WITHDRAWN_LINES)
        )

    @scratch_scope()
    def withdraw(self, deliveries: DataFrame | Iterable[str]) -> None:
        """Permanently move all lines of ``deliveries``, identified by ``file_path``, out of the ledger.

        Files that were already withdrawn are skipped. Files that have not been loaded yet are excluded from future
        loads. Raises ``RuntimeError`` if a load's remaining and withdrawn lines would not sum to its original count.
        """
        load_ids = self.loaded.batch_ids()
        if not load_ids:
            raise FileNotFoundError(f"nothing has been loaded into {self.ledger.path}")
        if self.ledger.needs(load_ids[-1]):
            raise ValueError(
                f"load {load_ids[-1]} of {self.ledger.path} is unfinished; load again first"
            )
        if not isinstance(deliveries, DataFrame):
            deliveries = self.spark.createDataFrame(
                [(path,) for path in deliveries], "file_path string"
            )

        new_files = deliveries.select("file_path").dropna().distinct()
        withdrawal_no = 1
        if previous_ids := self.files.batch_ids():
            self._move_lines(previous_ids[-1])
            new_files = new_files.join(self.files.read(), "file_path", "left_anti")
            withdrawal_no = previous_ids[-1] + 1
        new_files = materialize(
            new_files.join(
                self.loaded.read().select("file_path", "load_no", "size"),
                "file_path",
                "left",
            )
        )
        requested_count, loaded_count = new_files.agg(
            count("*"), count("load_no")
        ).first()
        if requested_count > loaded_count:
            log.warning(
                "%d of the files to withdraw were never loaded; they will not be",
                requested_count - loaded_count,
            )
        if requested_count:
            self.files.append(
                withdrawal_no, new_files.withColumn("withdrawal_no", lit(withdrawal_no))
            )
            self._move_lines(withdrawal_no)

    def distortions(self, freq: str) -> DataFrame:
        """Return the report lines affected by withdrawn postings, computed from the stored tables.

        ``removed_lines`` and ``removed_total`` cover the withdrawn postings; ``kept_lines`` and ``kept_total`` cover
        the remaining ones. Unparseable amounts count as zero.
        """
        remaining_lines = self.ledger.read().withColumn("removed", lit(False))
        withdrawn_lines = (
            self.lines.read() if self.lines.batch_ids() else remaining_lines.limit(0)
        )
        all_lines = remaining_lines.unionByName(
            withdrawn_lines.withColumn("removed", lit(True)).select(
                *remaining_lines.columns
            )
        )
        is_removed = col("removed")
        period = period_start(col("month_index"), freq).alias("month_index")
        totals = (
            dated_postings(all_lines)
            .groupBy(period, *ACCOUNT_KEYS)
            .agg(
                count_if(is_removed).alias("removed_lines"),
                sum_or_zero("amount", is_removed).alias("removed_total"),
                count_if(~is_removed).alias("kept_lines"),
                sum_or_zero("amount", ~is_removed).alias("kept_total"),
            )
        )
        return with_period_label(totals.filter(col("removed_lines") > 0), freq)

    def _move_lines(self, withdrawal_no: int) -> None:
        """Complete any outstanding steps of a recorded withdrawal."""
        files = self.files.read_batch(withdrawal_no).filter(isnotnull("load_no"))
        load_ids = sorted(
            row.load_no for row in files.select("load_no").distinct().collect()
        )
        if not load_ids:
            return
        # The Bloom filter keeps nearly all unrelated lines out of the shuffle. The largest files are treated as hot
        # keys, so their lines are not shuffled either.
        is_candidate = bloom_might_contain(files, "file_path")
        join_on_path = partial(
            look_up,
            keys=["file_path"],
            busy=is_hot_key(files, ["file_path"], weight="size"),
        )

        def drop_withdrawn(lines: DataFrame) -> DataFrame:
            return lines.filter(~is_candidate).unionByName(
                join_on_path(lines.filter(is_candidate), files, how="left_anti")
            )

        self.lines.append(
            withdrawal_no,
            join_on_path(
                self.ledger.read_batch(*load_ids).filter(is_candidate),
                files.drop("size"),
            ),
        )
        for load_no, removed_count in sorted(
            self.lines.read_batch(withdrawal_no).groupBy("load_no").count().collect()
        ):
            self.ledger.revise(load_no, withdrawal_no, drop_withdrawn, removed_count)
