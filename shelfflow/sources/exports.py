"""CSV exports: one file with a header row, replacing any previous file of that name.

Quoting doubles embedded quotes and keeps leading and trailing spaces, so a
spreadsheet reads back exactly the values the report holds.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def _jvm_fs(df: DataFrame, path: str):
    sc = df.sparkSession.sparkContext
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), jvm


def _move_over(df: DataFrame, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, replacing ``target`` in one step if it exists."""
    sc = df.sparkSession.sparkContext
    jvm = sc._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(Path(target).toUri(), sc._jsc.hadoopConfiguration())
    options = sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(Path(source), Path(target), options)


def write_single_csv(df: DataFrame, target_file: str, sort_by: list[str] | None = None) -> str:
    """Write ``df`` as one CSV file at ``target_file``, replacing a previous export.

    Reports are small aggregates, so one task writes the file.  Rows are sorted
    by ``sort_by`` (default: all columns) so reruns give the same bytes.
    """
    fs, _ = _jvm_fs(df, target_file)
    staging = f"{target_file}.staging-{uuid.uuid4().hex}"
    ordered = df.orderBy(*(sort_by or df.columns)) if sort_by != [] else df
    ordered.coalesce(1).write.options(**CSV_OPTIONS).csv(staging)
    part = _single_part(df, staging)
    _move_over(df, part, target_file)
    fs.delete(df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(staging), True)
    return target_file


def _single_part(df: DataFrame, folder: str) -> str:
    fs, jvm = _jvm_fs(df, folder)
    parts = [
        s.getPath().toString()
        for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder))
        if s.getPath().getName().startswith("part-")
    ]
    if len(parts) != 1:
        raise OSError(f"expected one part file in {folder}, found {len(parts)}")
    return parts[0]


def write_csv_per_group(df: DataFrame, folder: str, name_column: str) -> list[str]:
    """Write one CSV file per distinct ``name_column`` value, named ``<value>`` inside ``folder``.

    One shuffle places each group's rows in one partition; Spark writes one
    file per group, and each is then renamed to its report name.
    """
    staging = os.path.join(folder, f".staging-{uuid.uuid4().hex}")
    data_columns = [c for c in df.columns if c != name_column]
    (
        df.repartition(name_column)
        .sortWithinPartitions(name_column, *data_columns)
        .write.partitionBy(name_column)
        .options(**CSV_OPTIONS)
        .csv(staging)
    )
    fs, jvm = _jvm_fs(df, staging)
    Path = jvm.org.apache.hadoop.fs.Path
    written = []
    for status in fs.listStatus(Path(staging)):
        name = status.getPath().getName()
        if not status.isDirectory() or "=" not in name:
            continue
        value = name.split("=", 1)[1]
        target = os.path.join(folder, value)
        _move_over(df, _single_part(df, status.getPath().toString()), target)
        written.append(target)
    fs.delete(Path(staging), True)
    return sorted(written)

