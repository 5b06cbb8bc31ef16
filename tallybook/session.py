"""SparkSession helpers and default configuration. Every job also accepts a caller-provided session."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    # One distributor can account for a large share of postings, so joins rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression costs more than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For single-job sessions. Jobs materialize any data they reuse, so shuffle files are never read twice.
_SINGLE_JOB_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("tallybook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_job_session() -> SparkSession:
    """Return the active session unchanged, or build one configured for a single-job application."""
    return SparkSession.getActiveSession() or build_session(
        settings=_SINGLE_JOB_SETTINGS
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that adaptive query execution cannot size.

    On a cluster this is at least ``spark.sql.shuffle.partitions``, since executors may be added later.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return (
        parallelism
        if is_local(spark)
        else max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def copy_to_new_session(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Return ``df`` in a new session that copies its session's configuration, using ``defaults`` for unset keys.

    Other threads may be planning queries in the caller's session, so the library never modifies its configuration.
    """
    spark = df.sparkSession
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    # Calling getOrCreate() on a running session can leave Spark core configs in it, and those must be copied too.
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    view_name = f"tallybook_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
