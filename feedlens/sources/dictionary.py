"""Word lists: scan, tag with entity types, and union into the dictionary.

Word-list files arrive as rows of ``dictionary_lines`` (dir_name, file_name, line_no,
line). ``entity_kinds`` names the six entity types, their parents and which file
holds each type. The dictionary is a bag: a name listed twice, or under two types,
gives two rows, and each row matches on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.sizing import broadcast_when, is_small
from feedlens.functions.text import jvm_trim

DEFAULT_DIR = "main"
# Type given to names from a file that no entity type claims.
FALLBACK_TYPE = "Person"
DICTIONARY_COLUMNS = ["line_id", "entity_type", "parent_type", "entity_name"]


def dictionary_scan(lines: DataFrame, dir_name: str = DEFAULT_DIR) -> DataFrame:
    """Trimmed names of one directory; blank and ``#`` comment lines dropped, repeats kept.

    Columns: line_id, file_name, entity_name.
    """
    scanned = lines.filter(F.col("dir_name") == dir_name).select(
        "line_id", "file_name", jvm_trim(F.col("line")).alias("entity_name")
    )
    name = F.col("entity_name")
    return scanned.filter((name != "") & ~name.startswith("#"))


def _typed(scanned: DataFrame, kinds: DataFrame, how: str, kinds_small: bool | None) -> DataFrame:
    """Scanned names joined to the type whose file they come from (one broadcast join).

    ``kinds_small`` is the outcome of a size check on the type table, made here when
    not given.
    """
    by_file = broadcast_when(
        kinds.filter(F.col("file_name").isNotNull()).select(
            "file_name", F.col("entity_type").alias("file_type"), F.col("parent_type").alias("file_parent")
        ),
        is_small(kinds) if kinds_small is None else kinds_small,
    )
    return scanned.join(by_file, "file_name", how)


def dictionary_tag(scanned: DataFrame, kinds: DataFrame, kinds_small: bool | None = None) -> DataFrame:
    """Give each scanned name the type whose word-list file it came from, and that type's parent.

    Names from a file no type claims get the fallback type and its parent. Columns:
    line_id, file_name, entity_type, parent_type, entity_name.
    """
    fallback_parent = kinds.filter(F.col("entity_type") == FALLBACK_TYPE).select(F.max("parent_type")).scalar()
    claimed = F.col("file_type").isNotNull()
    return _typed(scanned, kinds, "left", kinds_small).select(
        "line_id",
        "file_name",
        F.when(claimed, F.col("file_type")).otherwise(F.lit(FALLBACK_TYPE)).alias("entity_type"),
        F.when(claimed, F.col("file_parent")).otherwise(fallback_parent).alias("parent_type"),
        "entity_name",
    )


def dictionary_union(
    lines: DataFrame, kinds: DataFrame, dir_name: str = DEFAULT_DIR, kinds_small: bool | None = None
) -> DataFrame:
    """The dictionary: tagged names from the word-list files named in ``kinds``, as a bag.

    Other files of the directory (read-me files, lists no type claims) are ignored, so
    only names whose file a type claims remain. Columns: line_id, entity_type,
    parent_type, entity_name.
    """
    return _typed(dictionary_scan(lines, dir_name), kinds, "inner", kinds_small).select(
        "line_id",
        F.col("file_type").alias("entity_type"),
        F.col("file_parent").alias("parent_type"),
        "entity_name",
    )


def dictionary_load_issues(lines: DataFrame, kinds: DataFrame, dir_name: str = DEFAULT_DIR) -> DataFrame:
    """Issue rows for word lists that could not be loaded.

    ``directory_not_found`` when the directory has no lines at all; otherwise one
    ``file_not_loaded`` per word-list file named in ``kinds`` without lines there.
    Columns: stage, reason, source_id, subject, pos.
    """
    present = lines.filter(F.col("dir_name") == dir_name).select("file_name").distinct()
    wanted = kinds.filter(F.col("file_name").isNotNull()).select("file_name").distinct()
    # One row per file name seen in either table; file names are few, so the
    # directory-wide count over them is a small single-partition window.
    files = (
        wanted.select("file_name", F.lit(1).alias("wanted"), F.lit(0).alias("present"))
        .unionByName(present.select("file_name", F.lit(0).alias("wanted"), F.lit(1).alias("present")))
        .groupBy("file_name")
        .agg(F.max("wanted").alias("wanted"), F.max("present").alias("present"))
        .withColumn("dir_files", F.sum("present").over(Window.partitionBy()))
    )
    missing = files.filter((F.col("wanted") == 1) & (F.col("present") == 0) & (F.col("dir_files") > 0)).select(
        F.col("file_name").alias("subject"), F.lit("file_not_loaded").alias("reason")
    )
    no_dir = (
        present.agg(F.count("*").alias("n_files"))
        .filter(F.col("n_files") == 0)
        .select(F.lit(dir_name).alias("subject"), F.lit("directory_not_found").alias("reason"))
    )
    return missing.unionByName(no_dir).select(
        F.lit("dictionary").alias("stage"),
        "reason",
        F.lit(None).cast("bigint").alias("source_id"),
        "subject",
        F.lit(None).cast("int").alias("pos"),
    )
