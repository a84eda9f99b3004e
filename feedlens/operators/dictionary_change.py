"""What another dictionary would change in the entity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import entities as ent


def changed_entities(old: DataFrame, new: DataFrame) -> DataFrame:
    """Entities listed a different number of times: line_id (made here), entity_type, entity_name, old_lines, new_lines."""
    both = old.select(*ent.ENTITY, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        new.select(*ent.ENTITY, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    counted = both.groupBy(*ent.ENTITY).agg(F.sum("old").alias("old_lines"), F.sum("new").alias("new_lines"))
    return counted.filter("old_lines != new_lines").withColumn("line_id", F.xxhash64(*ent.ENTITY))


def change_impact(valid_posts: DataFrame, old: DataFrame, new: DataFrame, small: bool | None = None) -> DataFrame:
    """Entities whose mentions differ between two dictionaries: entity_type, entity_name, old_mentions, new_mentions.

    An entity's mentions are the posts that name it times the lines that list it. So only entities
    listed a different number of times are looked for, and each post is matched once for both.
    Equal dictionaries give no rows, swapped ones swap the columns, and an empty one counts 0.
    """
    changed = changed_entities(old, new)
    per_entity = ent.mention_ids(valid_posts, changed, small=small).groupBy("line_id").agg(F.count("*").alias("posts"))
    return changed.join(per_entity, "line_id").select(
        *ent.ENTITY,
        (F.col("posts") * F.col("old_lines")).alias("old_mentions"),
        (F.col("posts") * F.col("new_lines")).alias("new_mentions"),
    )
