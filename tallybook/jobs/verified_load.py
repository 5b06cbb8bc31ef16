"""Load deliveries sent over unreliable links, accepting only exports that pass trailer validation."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybook.functions.csv_fields import split_fields
from tallybook.functions.money import sum_or_zero
from tallybook.jobs.report_run import ReportOptions, ReportSet, compute_reports
from tallybook.operators.deliveries import select_ledger_columns
from tallybook.operators.trailers import COMPLETE, split_at_trailers, judged_postings
from tallybook.sinks.tables import replace_table
from tallybook.sources.landing import read_ready_deliveries
from tallybook.sources.task_reader import BLOCK_BYTES
from tallybook.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VerifiedLoad:
    """The two output tables of a load. Every input posting ends up in one of them."""

    ledger: DataFrame
    quarantine: DataFrame


@scratch_scope()
def load_verified(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    block_bytes: int = BLOCK_BYTES,
) -> VerifiedLoad:
    """Read the deliveries marked ready in ``landing_dir`` once, and overwrite two tables under ``output_dir``.

    ``ledger`` holds the postings of complete exports as string columns, including undated postings. ``quarantine``
    holds the raw ``line`` of every other posting, with its ``file_path``, ``line_no`` and rejection ``reason``, plus
    its export's ``declared`` and actual posting counts. Files without a marker or a ledger column are listed under
    ``ignored_files``.

    Raises ``RuntimeError`` if the combined row count of the two tables differs from the number of postings read.
    """
    deliveries = read_ready_deliveries(spark, landing_dir)
    deliveries.name_ignored(f"{output_dir}/ignored_files")
    blocks = materialize(split_at_trailers(deliveries.blocks(block_bytes)))
    postings = judged_postings(blocks)
    is_complete = col("verdict") == COMPLETE

    accepted = select_ledger_columns(
        postings.filter(is_complete).withColumn("fields", split_fields(col("line")))
    )
    ledger = replace_table(accepted, f"{output_dir}/ledger")
    rejected = (
        postings.filter(~is_complete)
        .withColumnRenamed("verdict", "reason")
        .drop("positions")
    )
    quarantine = replace_table(rejected, f"{output_dir}/quarantine")

    read_count = blocks.agg(sum_or_zero("posting_count")).first()[0]
    loaded_count = ledger.count()
    quarantined_count = quarantine.count()
    if loaded_count + quarantined_count != read_count:
        raise RuntimeError(
            f"{read_count} postings were read, but {loaded_count} were accepted and {quarantined_count} quarantined"
        )
    log.info(
        "of %d postings, %d were accepted and %d quarantined",
        read_count,
        loaded_count,
        quarantined_count,
    )
    return VerifiedLoad(ledger, quarantine)


def run_verified_report(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    options: ReportOptions,
    resume: bool = False,
) -> ReportSet:
    """Run a verified load and, only if its row counts reconcile, publish its reports to ``output_dir/reports``."""
    reports = compute_reports(
        load_verified(spark, landing_dir, output_dir).ledger, options
    )
    reports.write(f"{output_dir}/reports", resume)
    return reports
