"""Session settings and the shared work folder of a run."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from roteiro.sinks.files import delete_folder

# Settings the jobs are written for: adaptive execution re-plans joins and shuffle sizes at
# run time, splits skewed join partitions, and keeps times in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

#: Has Spark delete a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that this run has made and not deleted yet, and which of them hold a stored table.
_made: set[str] = set()
_stored: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, table versions and stream checkpoints below it.
    On a local master with no setting, a fresh folder is made and registered; on a cluster
    the setting is required, since a machine-local folder is not visible to executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="roteiro-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of job ``name``."""
    path = f"{shared_dir(spark)}/roteiro/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def stored(df: DataFrame, name: str, parts: tuple[str, ...] = (), **options: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read again.

    Later steps then start from files that every executor can reach, and Spark plans them
    with the table's real size, and the shuffles behind the table are deleted at once. Filters on
    the columns ``parts`` skip files; ``options`` are those of the Parquet writer. ``discard`` removes the files early, ``discard_work`` in the end.
    """
    spark = df.sparkSession
    path, before = new_work_dir(spark, name), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**options).partitionBy(*parts).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    read = spark.read.schema(df.schema).parquet(path)
    _stored[read] = path
    return read


def _delete(spark: SparkSession, path: str) -> None:
    delete_folder(spark, path)
    _made.discard(path)


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` returned, once no result reads them any more."""
    for table in tables:
        _delete(table.sparkSession, _stored.pop(table))


def discard_part(table: DataFrame, column: str, value: object) -> None:
    """Delete the files of one part of a stored table; only results that filter on ``column`` may still read the others."""
    delete_folder(table.sparkSession, f"{_stored[table]}/{column}={value}")


def discard_work(spark: SparkSession) -> int:
    """Delete all folders that this run made below the shared folder; returns how many there were.

    Call it when the results have been used or written elsewhere: those of most jobs are read
    from these folders. Folders of other runs, and those that a caller named, stay.
    """
    paths = sorted(_made)
    for path in paths:
        _delete(spark, path)
    return len(paths)
