"""Token statistics over valid posts, and dictionary candidates mined from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.sizing import broadcast_when, is_small
from feedlens.functions.text import lowercase, pieces, post_text
from feedlens.operators.entities import report_order, top_k
from feedlens.operators.posts import POST_KEY


def token_document_frequency(post_tokens: DataFrame) -> DataFrame:
    """Valid posts containing each token (input: one row per post and distinct token)."""
    return post_tokens.groupBy("token").agg(F.count("*").alias("posts"))


def token_top_k(frequency: DataFrame, k: int = 100) -> DataFrame:
    return top_k(frequency, k, report_order("posts", "token"), ["token", "posts"])


def entity_candidates(
    valid_posts: DataFrame, dictionary: DataFrame, min_posts: int = 10, small: bool | None = None
) -> DataFrame:
    """Frequent capitalized words that no dictionary name matches.

    Per post, the case-kept pieces are lowercased; a lowercased piece is marked
    capitalized when some piece producing it starts with an uppercase letter
    (category Lu). Both sets are built inside each post row, so only one row per
    (post, distinct piece) leaves the row.
    """
    raw = pieces(post_text(F.col("title"), F.col("selftext")))
    per_post = valid_posts.select(
        *POST_KEY,
        F.array_distinct(F.transform(raw, lowercase)).alias("all_t"),
        F.array_distinct(F.transform(F.filter(raw, lambda p: p.rlike(r"^\p{Lu}")), lowercase)).alias("cap_t"),
    )
    flagged = per_post.select(
        *POST_KEY,
        F.explode("all_t").alias("token"),
        "cap_t",
    ).select(*POST_KEY, "token", F.array_contains("cap_t", F.col("token")).alias("cap"))
    flagged = flagged.dropDuplicates([*POST_KEY, "token"])
    names = dictionary.select(lowercase(F.col("entity_name")).alias("token")).distinct()
    names = broadcast_when(names, is_small(dictionary) if small is None else small)
    counted = (
        flagged.join(names, "token", "left_anti")
        .groupBy("token")
        .agg(F.count("*").alias("posts"), F.count_if("cap").cast("bigint").alias("capitalized_posts"))
    )
    return counted.filter((F.col("capitalized_posts") >= min_posts) & (2 * F.col("capitalized_posts") > F.col("posts")))
