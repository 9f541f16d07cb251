"""Whole-table replacement and single-writer guards on a Hadoop-compatible file system.

Written tables are Parquet folders.  A replacement is written in full beside
the target and only then moved into place; the previous version is kept
under a dated name instead of being deleted.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def replace_table(df: DataFrame, path: str, keep_previous: bool = True) -> str | None:
    """Write ``df`` as a Parquet table at ``path``, swapping it in only when complete.

    Returns the name the previous table was kept under, or None if there was none.
    A caller that wrote the previous table itself can let it go with ``keep_previous=False``.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    df.write.parquet(staging)
    fs, target, jvm = _fs(spark, path)
    kept = None
    if fs.exists(target):
        kept = f"{path.rstrip('/')}.replaced-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        if not fs.rename(target, jvm.org.apache.hadoop.fs.Path(kept)):
            raise OSError(f"could not move {path} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        raise OSError(f"could not move the new table into {path}")
    if kept and not keep_previous:
        fs.delete(jvm.org.apache.hadoop.fs.Path(kept), True)
        return None
    return kept


@contextmanager
def single_writer(spark: SparkSession, table_path: str, wait_seconds: float = 0):
    """Hold an exclusive lock file beside ``table_path`` while writing to it.

    If another writer holds it, this waits up to ``wait_seconds`` and then fails,
    naming the application in the lock.  The lock is removed on exit, since this
    run created it; a killed job leaves its lock, to be deleted by hand.
    """
    fs, _, jvm = _fs(spark, table_path)
    lock = jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}.writer-lock")
    give_up = time.monotonic() + wait_seconds
    while True:
        try:
            stream = fs.create(lock, False)
            break
        except Py4JJavaError as error:
            if not fs.exists(lock):
                raise
            if time.monotonic() >= give_up:
                owner = spark.read.text(lock.toString()).first()
                raise RuntimeError(
                    f"{owner.value if owner else 'another writer'} holds {table_path}; if it has ended, delete {lock}"
                ) from error
            time.sleep(min(5.0, max(0.1, wait_seconds / 10)))
    stream.writeBytes(f"application {spark.sparkContext.applicationId}")
    stream.close()
    try:
        yield
    finally:
        fs.delete(lock, False)
