"""Stored tables: a namespace of Parquet folders under the session's warehouse.

Marts and raw loads are replaced in full. Every replacement goes to a folder of
its own inside the table's folder, and the table's name then leads there, so
jobs that replace or read the same table side by side don't disturb each other.
The root is the session's ``spark.sql.warehouse.dir`` unless one is given, so on
a cluster everything lands on the shared storage the cluster is configured
with, never on a machine-local folder.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_path(spark: SparkSession, namespace: str, name: str, root: str | None = None) -> str:
    """The folder that holds all copies of a table."""
    return f"{(root or warehouse_root(spark)).rstrip('/')}/{namespace}.db/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one under the warehouse if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


#: Halves the room that ids of hexadecimal digits take, which the default codec cannot compress.
_CODEC = "zstd"


#: One writer at a time for each table of this process.
_writers: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)


#: Copies of tables that this process has stored, by the table's folder.
_copies: defaultdict[str, list[str]] = defaultdict(list)


def store_table(
    df: DataFrame,
    namespace: str,
    name: str,
    root: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Replace the table's rows and schema in full, register it as ``namespace.name`` and return the new copy's folder.

    Earlier copies stay for jobs that still read them; see ``remove_replaced``.
    """
    spark = df.sparkSession
    path = table_path(spark, namespace, name, root)
    copy = f"{path}/{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("overwrite").option("compression", _CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    with _writers[path]:
        writer.option("path", copy).saveAsTable(f"`{namespace}`.`{name}`")
        _copies[path].append(copy)
    return copy


def write_table(
    df: DataFrame,
    namespace: str,
    name: str,
    root: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Replace the table as ``store_table`` does and return it read back."""
    return df.sparkSession.read.parquet(store_table(df, namespace, name, root, partition_by))


def remove_replaced(spark: SparkSession, namespace: str, name: str, root: str | None = None) -> None:
    """Delete the copies of a table that this process has stored and replaced since.

    For data that must not outlive its replacement. Copies of earlier runs are
    left to whoever owns the warehouse.
    """
    path = table_path(spark, namespace, name, root)
    with _writers[path]:
        while len(_copies[path]) > 1:
            _delete(spark, _copies[path].pop(0))


def store_by_key(df: DataFrame, key: str, name: str, namespace: str = "by_key") -> DataFrame:
    """Replace the stored table ``name`` by these rows, split and sorted by ``key``, and read it back.

    Joins on the key then shuffle only their other side, however often they run.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    path = table_path(spark, namespace, name)
    with _writers[path]:
        writer = df.repartition(parts, key).write.mode("overwrite").bucketBy(parts, key).sortBy(key)
        writer.option("path", path).saveAsTable(f"`{namespace}`.`{name}`")
    return spark.table(f"`{namespace}`.`{name}`")


def read_table(spark: SparkSession, namespace: str, name: str, root: str | None = None) -> DataFrame:
    """The newest complete copy of a stored table, also without a catalog that knows its name."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path(spark, namespace, name, root)}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
    if not found:
        raise FileNotFoundError(f"no stored table {namespace}.{name}")
    return spark.read.parquet(max(status.getPath().getParent().toString() for status in found))


#: Folders written by ``materialize`` in this process and the session that wrote them, by the frame that reads them.
_materialized: dict[int, tuple[SparkSession, str]] = {}
#: What the innermost ``temporary_tables`` block of this thread has stored so far.
_block: ContextVar[list[int] | None] = ContextVar("_block", default=None)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once, store it in the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, in a single job: the
    plan runs once and writes Parquet (an eager ``checkpoint()`` would run it
    twice unless cached). Later reads scan the stored files, so a lost
    executor never forces a recomputation from the raw tables. ``discard``
    deletes the files once nothing reads them any more.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/materialized/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=_CODEC)
    read = spark.read.schema(df.schema).parquet(path)
    key = read.semanticHash()
    _materialized[key] = spark, path
    block = _block.get()
    if block is not None:
        block.append(key)
    return read


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def discard(df: DataFrame) -> None:
    """Delete the files behind a frame that ``materialize`` returned in this process."""
    _discard(df.semanticHash())


def _discard(key: int) -> None:
    stored = _materialized.pop(key, None)
    if stored:
        _delete(*stored)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete what ``materialize`` stored inside the block, or the decorated job, when it ends.

    For jobs that have written their result by then, not for those that return
    a frame still to be computed. Jobs in other threads keep their tables.
    """
    own: list[int] = []
    outer = _block.set(own)
    try:
        yield
    finally:
        _block.reset(outer)
        for key in own:
            _discard(key)
