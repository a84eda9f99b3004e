"""Checks on the dictionary for entries that distort or can never produce counts.

Over the dictionary, ``name_key`` is the lowercased name (the form matching uses):

* ``repeated`` - one exact spelling on several lines of a type: each line counts,
  so the entity's count is multiplied.
* ``case_variants`` - several spellings of one key under a type: counts split
  across rows.
* ``multi_type`` - one key under several types: every post counts under each.
* ``unmatchable`` - a name holding white space, which no token can equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import TOKEN_SEPARATORS, lowercase


def dictionary_issues(dictionary: DataFrame) -> DataFrame:
    """Columns: issue, entity_type, name_key, lines."""
    keyed = dictionary.select("entity_type", "entity_name", lowercase(F.col("entity_name")).alias("name_key"))
    spellings = keyed.groupBy("entity_type", "name_key", "entity_name").agg(F.count("*").alias("n"))
    per_key = spellings.groupBy("entity_type", "name_key").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count("*").alias("spellings"),
        F.max("n").alias("max_repeat"),
    )
    flags = [
        ("repeated", F.col("max_repeat") > 1),
        ("case_variants", F.col("spellings") >= 2),
        ("unmatchable", F.col("name_key").rlike(TOKEN_SEPARATORS)),
    ]
    typed = [
        per_key.filter(cond).select(F.lit(name).alias("issue"), "entity_type", "name_key", "lines")
        for name, cond in flags
    ]
    multi = (
        per_key.groupBy("name_key")
        .agg(F.count("*").alias("types"), F.sum("lines").cast("bigint").alias("lines"))
        .filter(F.col("types") >= 2)
        .select(F.lit("multi_type").alias("issue"), F.lit(None).cast("string").alias("entity_type"), "name_key", "lines")
    )
    out = multi
    for part in typed:
        out = out.unionByName(part)
    return out
