"""Generate statements for a stream of range requests."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators.statements import LedgerHistory
from tallybook.storage.batch_tables import AppendTable
from tallybook.streaming.job import StreamJob


class StatementRequests(StreamJob):
    """Builds point-in-time statements from a static ``ledger``, using the postings loaded as of each request."""

    def __init__(self, spark: SparkSession, state_dir: str, ledger: DataFrame):
        super().__init__(spark, state_dir)
        self.history = LedgerHistory(ledger)
        self.answers = AppendTable(spark, f"{self.state_dir}/answers")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.answers.needs(batch_id):
            self.answers.append(batch_id, self.history.statements(batch_df))

    def result(self) -> DataFrame:
        return self.answers.read()
