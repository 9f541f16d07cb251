"""Parquet tables whose readers always see one complete version.

A table starts as a plain Parquet folder.  The first replacement adds ``_versions``, with
one small file per version that lists the folders holding its rows (``.`` stands for
the files in the table's own folder), and ``_rows`` with the new folders.  Readers look up
the latest version and read only its folders.  A writer completes its rows before it
lists them, so a reader finds the old version or the new one, and a reader that has
begun keeps its files.  Writers must hold the table's lock.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfflow.sources.store import _fs

VERSIONS, ROWS, OWN_FILES = "_versions", "_rows", "."
# Folders that this process has written; only these may be removed by it.
_made: set[str] = set()


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, folder, _ = _fs(spark, f"{path}/{VERSIONS}")
    if not fs.exists(folder):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(folder) if s.getPath().getName().isdigit())


def _listed(spark: SparkSession, path: str, version: int) -> list[str]:
    fs, file, jvm = _fs(spark, f"{path}/{VERSIONS}/{version}")
    stream = fs.open(file)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
    finally:
        stream.close()


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold the latest version's rows, relative to the table."""
    versions = _versions(spark, path)
    return _listed(spark, path, versions[-1]) if versions else [OWN_FILES]


def read_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The latest version of a table."""
    places = [path if name == OWN_FILES else f"{path}/{name}" for name in current_folders(spark, path)]
    return spark.read.schema(schema).parquet(*places)


def _publish(spark: SparkSession, path: str, folders: list[str]) -> None:
    number = max(_versions(spark, path), default=0) + 1
    fs, draft, jvm = _fs(spark, f"{path}/{VERSIONS}/draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.writeBytes("\n".join(folders))
    stream.close()
    if not fs.rename(draft, jvm.org.apache.hadoop.fs.Path(f"{path}/{VERSIONS}/{number}")):
        raise OSError(f"could not publish version {number} of {path}")


def _written(rows: DataFrame, path: str) -> str:
    name = f"{ROWS}/{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/{name}")
    _made.add(f"{path}/{name}")
    return name


def create_table(rows: DataFrame, path: str) -> None:
    """Write a new table."""
    rows.write.parquet(path)
    _made.add(f"{path}/{OWN_FILES}")


def append_rows(rows: DataFrame, path: str) -> None:
    """Add rows; readers see all of them or none once the table has versions."""
    spark = rows.sparkSession
    if _versions(spark, path):
        _publish(spark, path, [*current_folders(spark, path), _written(rows, path)])
    else:
        rows.write.mode("append").parquet(path)


def replace_rows(rows: DataFrame, path: str) -> None:
    """Publish ``rows`` as the whole table.  Folders of earlier versions stay, for readers that have begun."""
    _publish(rows.sparkSession, path, [_written(rows, path)])


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders with rows that the latest version no longer uses."""
    current = set(current_folders(spark, path))
    listed = {name for version in _versions(spark, path) for name in _listed(spark, path, version)}
    old = sorted(({OWN_FILES} | listed) - current)
    return [f"{path}/{name}" for name in old if _has_rows(spark, f"{path}/{name}")]


def _has_rows(spark: SparkSession, folder: str) -> bool:
    fs, place, _ = _fs(spark, folder)
    return bool(fs.exists(place)) and any(s.isFile() for s in fs.listStatus(place))


def remove_superseded(spark: SparkSession, path: str) -> list[str]:
    """Delete superseded rows that this process wrote; returns the folders that others have to delete."""
    left = []
    for folder in superseded_folders(spark, path):
        if folder not in _made:
            left.append(folder)
            continue
        fs, place, _ = _fs(spark, folder)
        for status in fs.listStatus(place):
            if status.isFile():
                fs.delete(status.getPath(), False)
    return left
