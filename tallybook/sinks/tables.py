"""Result table sink. Tables are overwritten so that an interrupted write always leaves a readable version."""

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallybook.storage.files import get_storage
from tallybook.storage.paths import is_within, qualify_path

# Suffix of the sibling directory that holds a table's previous versions.
BACKUP_SUFFIX = ".earlier"


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows``, and return the written table.

    An existing table stays in place until the new one is fully written. The two are then swapped with two renames, and
    the old one is backed up under ``<path>.earlier``. Raises ``ValueError`` if ``rows`` are read from ``path``.
    """
    spark = rows.sparkSession
    path = qualify_path(spark, path)
    storage = get_storage(spark, path)

    def write_parquet(target_path: str) -> None:
        rows.write.partitionBy(*partition_by).parquet(target_path)
        # An empty partitioned table has no data files, so write an empty one to preserve the schema.
        if (
            partition_by
            and spark.read.schema(rows.schema).parquet(target_path).isEmpty()
        ):
            rows.limit(0).write.parquet(target_path, "append")

    if not storage.exists(path) and not storage.exists(path + BACKUP_SUFFIX):
        write_parquet(path)
    elif any(is_within(unquote(file), path) for file in rows.inputFiles()):
        raise ValueError(f"{path} is an input of this job, and so cannot be its output")
    else:
        staging_path = f"{path}.new-{uuid.uuid4().hex}"
        try:
            write_parquet(staging_path)
            if storage.exists(path):
                storage.move(
                    path,
                    f"{path}{BACKUP_SUFFIX}/{datetime.now(timezone.utc):%Y%m%d-%H%M%S-%f}",
                )
            storage.move(staging_path, path)
        finally:
            storage.remove(staging_path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def resolve_table_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or its latest backup if a swap was interrupted between its two renames."""
    qualified_path = qualify_path(spark, path)
    storage = get_storage(spark, qualified_path)
    backups = (
        []
        if storage.exists(qualified_path)
        else storage.names(qualified_path + BACKUP_SUFFIX)
    )
    return f"{qualified_path}{BACKUP_SUFFIX}/{max(backups)}" if backups else path
