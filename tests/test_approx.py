"""Approximate queries stay within their stated bounds of the exact answers."""

import os

from pyspark.sql import functions as F

from feedlens.plans import queries as q


def test_approximations_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact_tokens = q.posts_tokenize(spark, folder).select("token").distinct().count()
    approx_tokens = q.distinct_tokens_approx(spark, folder).first().distinct_tokens
    assert abs(approx_tokens - exact_tokens) <= 0.05 * exact_tokens

    chars = sorted(r.chars for r in q.post_lengths(spark, folder).collect())
    n = len(chars)
    for row in q.post_length_quantiles_approx(spark, folder).collect():
        ranks = [i + 1 for i, c in enumerate(chars) if c == row.chars]
        assert ranks and any(abs(r - row.q * n) <= 0.01 * n for r in ranks), row

    counts = {(r.entity_type, r.entity_name): r.mentions for r in q.entity_counts(spark, folder).collect()}
    total = sum(counts.values())
    hitters = q.entity_heavy_hitters_approx(spark, folder, 10).collect()
    assert len(hitters) == 10
    for r in hitters:
        assert abs(r.mentions_estimate - counts[(r.entity_type, r.entity_name)]) <= 0.001 * total
    kth = sorted(counts.values(), reverse=True)[9]
    chosen = {(r.entity_type, r.entity_name) for r in hitters}
    assert all(k in chosen for k, v in counts.items() if v > kth + 0.002 * total)

    ids = q.entities_detect(spark, folder)  # exact distinct post ids per entity, via the merge of copies
    posts = q.posts_ingest(spark, folder).select("fetch_id", "post_pos", "post_id")
    exact = (
        ids.join(posts, ["fetch_id", "post_pos"])
        .filter(F.col("post_id").isNotNull())
        .groupBy("entity_type", "entity_name")
        .agg(F.count_distinct("post_id").alias("n"))
    )
    got = q.entity_distinct_posts_approx(spark, folder)
    joined = exact.join(got, ["entity_type", "entity_name"]).collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert abs(r.distinct_posts - r.n) <= max(0.05 * r.n, 2)
