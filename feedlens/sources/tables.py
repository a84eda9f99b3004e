"""Typed readers for the four input tables.

Each table is read with its declared schema, so nothing is inferred and Spark's
column pruning and filter pushdown reach the Parquet scan. ``tables_dir`` is any
folder (local, HDFS, object store) holding ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedlens.functions.sizing import is_small

# Repeated fetches that may be broadcast, at three numbers each.
MAX_REPEATED = 4_000_000

FEED_FETCHES = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("feed_url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("error", StringType()),
        StructField("body", StringType()),
    ]
)

SUBSCRIPTION_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("uploaded_at", TimestampType()),
        StructField("content", StringType()),
    ]
)

DICTIONARY_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("dir_name", StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

ENTITY_KINDS = StructType(
    [
        StructField("entity_type", StringType()),
        StructField("parent_type", StringType()),
        StructField("file_name", StringType()),
        StructField("report_order", IntegerType()),
    ]
)

SCHEMAS = {
    "feed_fetches": FEED_FETCHES,
    "subscription_files": SUBSCRIPTION_FILES,
    "dictionary_lines": DICTIONARY_LINES,
    "entity_kinds": ENTITY_KINDS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch log: one row per delivered log row (a fetch may be delivered twice)."""
    return read_table(spark, tables_dir, "feed_fetches")


def distinct_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetch log with one row per fetch, however often it was delivered.

    Copies are told apart by where they are stored. Which fetches repeat, and where their first
    copy is, is found from ids and places alone; then the log drops the other copies where it is
    read, so bodies stay out of shuffles. Only if more fetches repeat than a broadcast may hold
    are whole rows compared instead.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    log = fetch_log(spark, tables_dir)
    copies = log.select("fetch_id", place.alias("place")).groupBy("fetch_id")
    repeated = copies.agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    if not is_small(repeated, MAX_REPEATED):
        return log.dropDuplicates(["fetch_id"])
    placed = log.withColumn("_place", place).join(F.broadcast(repeated), "fetch_id", "left")
    return placed.filter("first IS NULL OR first = _place").select(*log.columns)


def subscription_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscription_files")


def dictionary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dictionary_lines")


def entity_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "entity_kinds")
