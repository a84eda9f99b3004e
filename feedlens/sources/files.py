"""Readers for the job's inputs kept as plain files.

Subscription lists are JSON files (one array each) and word lists are text files,
one name per line, in a directory. These readers turn them into the same tables the
rest of the library reads: ``subscription_files`` and ``dictionary_lines``. Each
file is read whole by one task (``wholetext``), since lists and word lists are small
files; many files are read in parallel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _file_name(path_col: str = "_metadata.file_path") -> F.Column:
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def _whole_files(spark: SparkSession, path: str) -> DataFrame | None:
    """The files at ``path``, one row each; None when there are none."""
    try:
        return spark.read.text(path, wholetext=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_subscription_lists(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Subscription list files as rows of (file_id, file_name, uploaded_at, content).

    ``file_name`` is the file's full path, ``uploaded_at`` its modification time and
    ``file_id`` a stable hash of the path and that time, so a re-uploaded file gets a
    new id. A path without a file gives one row with NULL content, which the issues table
    lists as ``file_not_found``.
    """

    def listed(path: str) -> DataFrame:
        files = _whole_files(spark, path)
        if files is None:
            columns = "file_name string, uploaded_at timestamp, content string"
            return spark.createDataFrame([(path, None, None)], columns)
        return files.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("uploaded_at"),
            F.col("value").alias("content"),
        )

    raw = reduce(DataFrame.unionByName, map(listed, [paths] if isinstance(paths, str) else paths))
    return raw.select(
        F.xxhash64("file_name", "uploaded_at").alias("file_id"), "file_name", "uploaded_at", "content"
    )


def read_word_lists(spark: SparkSession, directory: str, dir_name: str | None = None) -> DataFrame:
    """Word-list files of ``directory`` as rows of (line_id, dir_name, file_name, line_no, line).

    Lines keep their text untrimmed (a carriage return of a CRLF file stays, and the
    scan trims it). ``dir_name`` defaults to the directory's last path component.
    A missing or empty directory gives no rows.
    """
    name = dir_name if dir_name is not None else directory.rstrip("/").split("/")[-1]
    found = _whole_files(spark, directory.rstrip("/") + "/*")
    if found is None:
        columns = "line_id long, dir_name string, file_name string, line_no int, line string"
        return spark.createDataFrame([], columns)
    files = found.select(_file_name().alias("file_name"), F.col("value").alias("content"))
    # A final newline ends the last line rather than starting an empty one.
    body = F.regexp_replace("content", r"\n$", "")
    lines = files.select("file_name", F.posexplode(F.split(body, "\n")).alias("pos", "line"))
    return lines.select(
        F.xxhash64("file_name", "pos").alias("line_id"),
        F.lit(name).alias("dir_name"),
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
    )
