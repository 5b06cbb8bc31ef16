"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``."""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallybook.session import is_local
from tallybook.storage.files import get_storage
from tallybook.storage.paths import qualify_path

log = logging.getLogger(__name__)

# The current scope's scratch directories and their sessions. Those created outside any scope last until process exit.
_Folders = list[tuple[SparkSession, str]]
_process_folders: _Folders = []
_scope_folders: ContextVar[_Folders] = ContextVar(
    "scratch_folders", default=_process_folders
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = f"file:{tempfile.mkdtemp(prefix='tallybook-')}"
        sc.setCheckpointDir(checkpoint_dir)
    return qualify_path(spark, checkpoint_dir)


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under the shared directory."""
    return f"{shared_folder(spark)}/tallybook/{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique directory path that is cleaned up with the current scope's scratch tables."""
    return _reserve_folder(spark, _scope_folders.get())


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it is computed only once.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it gives Spark accurate size statistics,
    which Spark uses to decide whether to broadcast one side of a join.
    """
    return _materialize_in_scope(rows, _scope_folders.get())


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, observed during the write to avoid an extra job."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, count("*").alias("rows")))
    # The metric is missing when Spark optimizes away a plan that it finds to be empty.
    return materialized_df, observation.get.get("rows", 0)


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate scratch tables that it created."""
    outer_scope = _scope_folders.get()
    with scratch_scope():
        return _materialize_in_scope(compute(), outer_scope)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created within this context. Streaming jobs use one scope per micro-batch."""
    folders: _Folders = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        _remove_folders(folders)


def _reserve_folder(spark: SparkSession, scope: _Folders) -> str:
    path = new_temp_path(spark, "scratch")
    scope.append((spark, path))
    return path


def _materialize_in_scope(rows: DataFrame, scope: _Folders) -> DataFrame:
    spark = rows.sparkSession
    path = _reserve_folder(spark, scope)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def _remove_folders(folders: _Folders) -> None:
    """Delete scratch directories on a best-effort basis. A leftover table only wastes space, so it never fails a job."""
    for spark, path in folders:
        try:
            get_storage(spark, path).remove(path)
        except (OSError, Py4JError, PySparkException) as error:
            log.warning("could not remove the scratch table %s: %s", path, error)


atexit.register(_remove_folders, _process_folders)
