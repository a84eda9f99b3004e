"""Results do not depend on how the fetch log is partitioned, including when the two
copies of a repeated delivery land in different partitions."""

import os

from pyspark.sql import functions as F

from feedlens.operators import entities as ent
from feedlens.operators import posts as po
from feedlens.operators import stats as st
from feedlens.plans import queries as q
from feedlens.plans.inputs import FeedInputs


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_copies_in_different_partitions_count_once(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    t = FeedInputs(spark, folder)
    raw = t.log
    # Round-robin over many partitions, ordered so that copies are split apart.
    scattered = raw.withColumn("r", F.rand(7)).orderBy("r").drop("r").repartition(13)
    d = t.dictionary
    counts = ent.count_mentions(ent.mention_ids(po.valid_post_rows(scattered), d), d)
    assert _rows(counts) == _rows(q.entity_counts(spark, folder))
    assert _rows(st.processing_stats(po.fetch_summary(scattered))) == _rows(q.processing_stats(spark, folder))
    assert po.posts_parse(scattered).count() == q.posts_parse(spark, folder).count()


def test_shuffle_partition_count_does_not_change_results(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = (_rows(q.entity_ranking(spark, folder)), _rows(q.feed_health(spark, folder)))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = (_rows(q.entity_ranking(spark, folder)), _rows(q.feed_health(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
