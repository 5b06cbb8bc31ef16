"""Incremental totals over a landing directory, updated as deliveries become ready."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallybook.columns import COUNTRY
from tallybook.functions.money import sum_or_zero
from tallybook.functions.periods import MONTH
from tallybook.operators.deliveries import build_manifest
from tallybook.operators.postings import dated_postings
from tallybook.operators.totals import with_period_label
from tallybook.sources.file_tree import list_files
from tallybook.sources.landing import Deliveries
from tallybook.storage.batch_tables import KeyedTable
from tallybook.storage.scratch import scratch_scope
from tallybook.streaming.job import StreamJob, drain
from tallybook.streaming.replay import feed_new_rows


class LandingTotals(StreamJob):
    """Aggregates the deliveries under ``landing_dir`` by month and country.

    The input stream identifies files by ``file_path``. Paths are deduplicated, so it can carry either storage event
    notifications or repeated directory listings. A delivery is read once both its data file and its marker file
    have been seen, in either order and however far apart. Only file names are kept in the state store.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, state_dir: str, landing_dir: str):
        super().__init__(spark, state_dir)
        self.landing_dir = landing_dir
        self.table = KeyedTable(
            spark, f"{self.state_dir}/totals", ["month_index", COUNTRY]
        )

    def poll(self) -> None:
        """List the directory once, feed new paths and ingest ready deliveries. Use when notifications are unavailable."""
        with scratch_scope():
            feed_new_rows(self, list_files(self.spark, self.landing_dir))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # After deduplication, a delivery's group is updated at most twice and becomes ready only once.
        return build_manifest(stream_df.select("file_path").distinct())

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.needs(batch_id):
            drain(batch_df)
            return
        deliveries = Deliveries.inspect(batch_df.filter("ready"), self.landing_dir)
        deliveries.name_ignored(f"{self.state_dir}/ignored_files/batch-{batch_id}")
        batch_totals_df = (
            dated_postings(deliveries.ledger())
            .groupBy(*self.table.keys)
            .agg(
                count("*").alias("row_count"),
                sum_or_zero("amount").alias("exact_total"),
            )
        )
        self.table.merge(
            batch_id, batch_totals_df, {"row_count": F.sum, "exact_total": F.sum}
        )

    def result(self) -> DataFrame:
        return with_period_label(self.table.read(), MONTH)
