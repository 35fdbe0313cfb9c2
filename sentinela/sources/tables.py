"""Reading the stored tables of a notice data folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``. Column pruning and filter pushdown
    are left to the optimizer, so callers simply select what they use."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh temporary folder, since on a cluster a
    machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running writing jobs")
    folder = tempfile.mkdtemp(prefix="sentinela-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared work folder."""
    return f"{shared_work_dir(spark)}/sentinela/{purpose}/{uuid.uuid4().hex}"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of its files, in file order.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one file is streamed from its parent folder with a name
    filter. The file source tracks the files it has read in the query's
    checkpoint, so a restarted query neither skips nor repeats a file.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(data_dir)


def write_by_year(df: DataFrame, path: str, column: str = "year") -> None:
    """Write a table partitioned by year. Rows without a year land in the
    default (null) partition, so later year filters prune folders.

    The rebalance hint lets adaptive execution group rows by year into
    evenly sized tasks, splitting a dominant year, so each year folder gets
    few, large files.
    """
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)


def read_by_year(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a year-partitioned table back with its columns in order."""
    return spark.read.parquet(path).select(*columns)


def scan_table(
    spark: SparkSession,
    source: str,
    columns=None,
    jdbc_url: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Full or projected scan of a stored table, with no row cap.

    ``source`` is a Parquet path, a catalog table name, or (with
    ``jdbc_url``) a database table. A JDBC scan given a numeric
    ``partition_column``, its ``bounds`` and a number of ``partitions`` is
    split into parallel range reads instead of one serial cursor.
    """
    if jdbc_url is not None:
        props = dict(properties or {})
        if partition_column and bounds and partitions:
            df = spark.read.jdbc(
                jdbc_url, source, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
                numPartitions=partitions, properties=props,
            )
        else:
            df = spark.read.jdbc(jdbc_url, source, properties=props)
    elif "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return df.select(*columns) if columns else df


def count_rows(df: DataFrame) -> int:
    """Row count of a table (Parquet answers it from file footers)."""
    return df.count()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the actions run inside the block, then restore
    the previous values."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage
    (a lost executor re-reads the files instead of recomputing)."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Tables stored while a ``settled`` step of this thread runs.
_open_step = threading.local()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back, so
    that later steps, and tasks run anew after an executor is lost, read files
    instead of repeating the work."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    if getattr(_open_step, "made", None) is not None:
        _open_step.made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, step: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Store the result of a step and delete the tables that the step itself
    stored on its way, which nothing needs any more."""
    outer, _open_step.made = getattr(_open_step, "made", None), []
    try:
        result = step()
        made, _open_step.made = _open_step.made, outer
        result = stored(result, purpose)
    finally:
        _open_step.made = outer
    for path in made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result
