"""Jobs that load and maintain ledger tables. None of them modifies its input, so each is safe to rerun."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallybook.columns import ACCOUNT_KEYS, MONTH_PARTITION, SUM_TYPE
from tallybook.functions.money import coalesce_zero, sum_or_zero
from tallybook.functions.periods import MONTH, period_label
from tallybook.operators.archive import BROUGHT_FORWARD, POSTING, ROW_KIND
from tallybook.operators.corrections import (
    apply_corrections,
    get_rejected_corrections,
    winning_corrections,
)
from tallybook.operators.postings import (
    to_postings,
    dated_postings,
    undated_rows,
    with_amount,
    with_date,
)
from tallybook.operators.totals import period_totals, with_period_label
from tallybook.sinks.tables import replace_table
from tallybook.sources.landing import Deliveries, build_file_manifest
from tallybook.sources.ledger import as_ledger
from tallybook.storage.batch_tables import AppendTable, KeyedTable
from tallybook.storage.scratch import materialize_with_count, scratch_scope

QUARANTINE = "quarantine"

# Table names under the output directory of an incrementally loaded ledger.
LEDGER = "ledger"
LOADED_FILES = "loaded_files"
WITHDRAWN_FILES = "withdrawn_files"
WITHDRAWN_LINES = "withdrawn_lines"


def load_typed_ledger(
    ledger: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite a typed, month-partitioned table and a quarantine table of undated rows, and return control totals.

    The table keeps the ledger's column names, so reports can read it and skip the files of other months.
    Returns ``row_count``, ``null_amounts`` and ``amount_sum`` per ``destination``, computed from the written data.
    """
    ledger = as_ledger(ledger)
    month_label = period_label(col("month_index"), MONTH)
    typed_df = dated_postings(ledger).withColumns(
        {
            "trx_dt": col("trx_date"),
            "bal_amt": col("amount"),
            MONTH_PARTITION: month_label,
        }
    )
    # Rebalance to write few files per month, while still letting Spark split a month that is too large for one task.
    typed_df = typed_df.drop("trx_date", "month_index", "amount").hint(
        "rebalance", MONTH_PARTITION
    )
    table_df = replace_table(typed_df, table_path, partition_by=[MONTH_PARTITION])
    quarantine_df = replace_table(undated_rows(ledger).drop("reason"), quarantine_path)
    written_df = with_amount(table_df).select(
        col(MONTH_PARTITION).alias("destination"), "amount"
    )
    written_df = written_df.union(
        with_amount(quarantine_df).select(lit(QUARANTINE), "amount")
    )
    return written_df.groupBy("destination").agg(
        count("*").alias("row_count"),
        count_if(col("amount").isNull()).alias("null_amounts"),
        sum_or_zero("amount").alias("amount_sum"),
    )


def archive_postings(
    ledger: DataFrame, cutoff_date: date, archive_path: str, live_path: str
) -> DataFrame:
    """Archive rows dated on or before ``cutoff_date``, then write and return the live table without them.

    In the live table, one ``brought_forward`` row per account summarizes the archived rows, so cumulative reports
    are unchanged. Raises ``RuntimeError`` if the two tables' combined posting count differs from the ledger's.
    """
    ledger = as_ledger(ledger)
    should_archive = (col("trx_date") <= lit(cutoff_date)).eqNullSafe(True)
    archive_df = replace_table(
        with_date(ledger).filter(should_archive).select(*ledger.columns), archive_path
    )

    brought_forward_df = (
        with_amount(archive_df)
        .groupBy(*ACCOUNT_KEYS)
        .agg(F.sum("amount").alias("amount"))
    )
    brought_forward_df = brought_forward_df.withColumns(
        {ROW_KIND: lit(BROUGHT_FORWARD), "trx_date": lit(cutoff_date)}
    )
    retained_df = to_postings(ledger).filter(~should_archive)
    retained_df = retained_df.select(
        lit(POSTING).alias(ROW_KIND),
        "trx_id",
        "trx_date",
        *ACCOUNT_KEYS,
        col("amount").cast(SUM_TYPE),
    )
    live_df = replace_table(
        retained_df.unionByName(brought_forward_df, allowMissingColumns=True), live_path
    )

    actual_count = archive_df.count() + live_df.filter(col(ROW_KIND) == POSTING).count()
    expected_count = ledger.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"archive and live table hold {actual_count} postings, but the ledger has {expected_count}"
        )
    return live_df


def merge_corrections(
    ledger: DataFrame, corrections: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write and return the corrected ledger, and write rejected corrections to a quarantine table."""
    replace_table(get_rejected_corrections(corrections), quarantine_path)
    with scratch_scope():
        effective_corrections, correction_count = materialize_with_count(
            winning_corrections(corrections)
        )
        return replace_table(
            apply_corrections(
                as_ledger(ledger), effective_corrections, correction_count
            ),
            table_path,
        )


class MonthlyTotalsTable:
    """Persisted totals per month and account, updated incrementally by merging batches of new ledger rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["period", *ACCOUNT_KEYS], indexed=True)

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        """Merge a batch, including any late-arriving postings. Replaying an already merged batch is a no-op."""
        totals_df = with_period_label(
            period_totals(dated_postings(as_ledger(batch_df)), MONTH), MONTH
        )
        updates_df = totals_df.withColumn("last_batch", lit(batch_id))
        self.table.merge(
            batch_id,
            updates_df,
            {"row_count": F.sum, "exact_total": F.sum, "last_batch": F.max},
        )

    def read(self) -> DataFrame:
        return self.table.read()


class IncrementalLoader:
    """Appends each delivery in a landing directory to a ledger table exactly once, as it becomes ready.

    A load first records its files in the load log and then appends their lines. If it fails in between, the next
    load completes it from the log. Withdrawn files are never loaded.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, output_dir: str):
        self.spark = spark
        self.landing_dir = landing_dir
        self.output_dir = output_dir
        self.record = AppendTable(spark, f"{output_dir}/{LOADED_FILES}")
        self.ledger = AppendTable(spark, f"{output_dir}/{LEDGER}")
        self.withdrawn = AppendTable(spark, f"{output_dir}/{WITHDRAWN_FILES}")

    @scratch_scope()
    def load(self) -> int:
        """Load the ready files that are not yet in the load log, and return the load number.

        File age is ignored, so a marker may arrive arbitrarily late. Previously loaded files are not opened.
        """
        manifest_df = build_file_manifest(self.spark, self.landing_dir)
        load_no = 1
        if previous_loads := self.record.batch_ids():
            self.finish()
            manifest_df = manifest_df.join(self.record.read(), "file_path", "left_anti")
            load_no = previous_loads[-1] + 1
        if self.withdrawn.batch_ids():
            manifest_df = manifest_df.join(
                self.withdrawn.read(), "file_path", "left_anti"
            )
        deliveries = Deliveries.inspect(manifest_df, self.landing_dir)
        deliveries.name_ignored(f"{self.output_dir}/ignored_files/load-{load_no}")
        self.record.append(
            load_no, deliveries.usable.withColumn("load_no", lit(load_no))
        )
        self.ledger.append(load_no, deliveries.ledger())
        return load_no

    def finish(self) -> None:
        """Complete the last load if it was interrupted between logging its files and appending their lines."""
        for load_no in filter(self.ledger.needs, self.record.batch_ids()[-1:]):
            self.ledger.append(
                load_no,
                Deliveries.inspect(
                    self.record.read_batch(load_no), self.landing_dir
                ).ledger(),
            )

    def loaded_files(self) -> DataFrame:
        """Return each loaded file's ``load_no``, with its ``line_count`` and ``amount_sum`` from the ledger table."""
        lines_by_file = with_amount(self.ledger.read()).groupBy("file_path")
        file_stats_df = lines_by_file.agg(
            count("*").alias("line_count"), F.sum("amount").alias("amount_sum")
        )
        return (
            self.record.read(before=self.ledger.batch_ids()[-1] + 1)
            .join(file_stats_df, "file_path", "left")
            .select(
                "file_path",
                "load_no",
                *(
                    coalesce_zero(name).alias(name)
                    for name in ("line_count", "amount_sum")
                ),
            )
        )
