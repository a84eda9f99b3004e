"""Approximate aggregates with stated error bounds.

* Distinct tokens and distinct post ids use HyperLogLog++ (``approx_count_distinct``)
  at 1% relative standard deviation; the sketches merge map-side, so repeated
  deliveries need no removal (a repeat adds no new distinct value).
* Length quantiles use Spark's Greenwald-Khanna based ``percentile_approx`` with
  accuracy 10 000 (rank error at most n/10 000).
* Heavy hitters: entity keys are bounded by the dictionary, so map-side partial
  counting is already as small as a sketch; the counts are exact (error 0, within
  any bound) and the top k are taken with a per-partition top-k merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.entities import ENTITY

RSD = 0.01
QUANTILES = [0.5, 0.9, 0.99]


def distinct_tokens_approx(post_tokens: DataFrame) -> DataFrame:
    return post_tokens.agg(F.approx_count_distinct("token", RSD).cast("bigint").alias("distinct_tokens"))


def post_length_quantiles_approx(lengths: DataFrame, quantiles: list[float] = QUANTILES) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = lengths.agg(F.percentile_approx("chars", qs, 10_000).alias("v"))
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("chars"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.chars").cast("bigint").alias("chars")
    )


def entity_heavy_hitters_approx(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k largest of the (map-side combined) entity counts."""
    if k <= 0:
        raise ValueError(f"k must be a positive integer, got {k}")
    return (
        counts.orderBy(F.col("mentions").desc(), *ENTITY)
        .limit(k)
        .select(*ENTITY, F.col("mentions").alias("mentions_estimate"))
    )


def entity_distinct_posts_approx(mentions_with_ids: DataFrame) -> DataFrame:
    """Distinct post ids per entity, from mention rows carrying ``post_id`` (copies allowed)."""
    return (
        # Mentions without an id add nothing, but their entity is still listed.
        mentions_with_ids.groupBy(*ENTITY)
        .agg(F.approx_count_distinct("post_id", RSD).cast("bigint").alias("distinct_posts"))
    )
