"""Tables kept in parts - days, or buckets of keys - of which a write replaces only some.

A part is a value of one column. A write stores the parts it renews as new files, then records
which version each of them now has; readers take every part in its newest recorded version. So
a write that stops halfway changes nothing, a repeated one leaves the same table, parts that a
write does not name stay as they are, and no file is deleted. One writer at a time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.storage import new_run_id


class PartTable(NamedTuple):
    """A table under ``path`` with the columns ``schema`` (DDL), of which ``part`` tells the parts."""

    path: str
    schema: str
    part: str

    def versions(self, spark: SparkSession) -> dict[str, str]:
        """The newest version of each part ever written, by the part's text."""
        try:
            recorded = spark.read.schema("part string, version string").parquet(f"{self.path}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return dict(recorded.groupBy("part").agg(F.max("version")).collect())

    def read(self, spark: SparkSession, only: list | None = None) -> DataFrame:
        """The current rows of all parts, or of the parts in ``only``; other parts are not opened."""
        current = self.versions(spark)
        if only is not None:
            current = {p: v for p, v in current.items() if p in set(map(str, only))}
        if not current:
            return spark.createDataFrame([], self.schema)
        # Both are folder names, so Spark chooses the files by them.
        stored = spark.read.schema(f"{self.schema}, _version string, _part string").parquet(f"{self.path}/data")
        wanted = [f"{v}/{p}" for p, v in current.items()]
        return stored.filter(F.concat_ws("/", "_version", "_part").isin(wanted)).drop("_version", "_part")

    def replace(self, rows: DataFrame, parts: list) -> DataFrame:
        """Make ``rows`` the whole content of ``parts``, which may thus end up empty; return these."""
        spark, version = rows.sparkSession, new_run_id()
        columns = [field.name for field in spark.createDataFrame([], self.schema).schema]
        stored = rows.select(*columns, F.lit(version).alias("_version"), F.col(self.part).cast("string").alias("_part"))
        stored.write.mode("append").partitionBy("_version", "_part").parquet(f"{self.path}/data")
        record = spark.createDataFrame([(str(p), version) for p in parts], "part string, version string")
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/_commits")
        return self.read(spark, parts)


def bucket(key: Column | str, buckets: int) -> Column:
    """The bucket of a key, for tables whose parts are buckets."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
