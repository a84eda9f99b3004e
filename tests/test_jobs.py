"""Jobs write their tables, and a rerun replaces them instead of adding rows."""

import os

from feedlens.plans import jobs
from feedlens.plans import queries as q
from feedlens.plans.storage import read_latest


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_entity_report_writes_tables_and_reruns_cleanly(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    first = _rows(jobs.run_entity_report(spark, folder, scratch))
    again = _rows(jobs.run_entity_report(spark, folder, scratch))
    assert first == again == _rows(q.entity_top_k(spark, folder))
    assert _rows(read_latest(spark, f"{scratch}/entity_counts")) == _rows(q.entity_counts(spark, folder))
    summary = read_latest(spark, f"{scratch}/type_summary")
    assert summary.count() == 7


def test_posts_ingest_job(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    posts = jobs.run_posts_ingest(spark, folder, scratch)
    posts = jobs.run_posts_ingest(spark, folder, scratch)
    assert posts.count() == posts.select("fetch_id", "post_pos").distinct().count()
    assert _rows(read_latest(spark, f"{scratch}/processing_stats")) == _rows(q.processing_stats(spark, folder))


def test_feed_entity_report_job(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    ranking = jobs.run_feed_entity_report(spark, folder, scratch)
    assert _rows(ranking) == _rows(q.feed_entity_report(spark, folder))
    stats = read_latest(spark, f"{scratch}/processing_stats_by_file")
    assert _rows(stats) == _rows(q.processing_stats_by_file(spark, folder))
    issues = read_latest(spark, f"{scratch}/issues")
    reasons = {r.reason for r in issues.select("reason").distinct().collect()}
    assert {"invalid_json", "download_failed"} <= reasons
    # A list with no valid post stops after its statistics: it has no ranking rows.
    empty = {r.source_id for r in issues.filter("reason in ('no_valid_posts', 'no_valid_subscriptions')").collect()}
    ranked = {r.file_id for r in ranking.select("file_id").distinct().collect()}
    assert not (empty & ranked)


def test_processing_invariants(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    stats = q.processing_stats(spark, folder).first()
    assert stats.posts_success - stats.posts_filtered == q.posts_filter_empty(spark, folder).count()
    assert stats.feeds_success + stats.feeds_failed == q.fetch_log_quality(spark, folder).groupBy().sum(
        "fetches").first()[0]
    types = {r.entity_type: r.mentions for r in q.entity_type_counts(spark, folder).collect()}
    assert types.pop("total") == sum(types.values())
    ranking = _rows(q.entity_ranking(spark, folder))
    assert _rows(q.entity_top_k(spark, folder, 5)) == ranking[:5]


def test_rerun_keeps_earlier_versions_and_reads_the_newest(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    first = _rows(jobs.run_posts_merge(spark, folder, scratch))
    latest = jobs.run_posts_merge(spark, folder, scratch)
    versions = [n for n in os.listdir(os.path.join(scratch, "posts", "data")) if n.startswith("_version=")]
    assert len(versions) == 2
    assert _rows(latest) == first == _rows(q.posts_merge(spark, folder))
    assert latest.count() == latest.select("post_id").distinct().count()


def test_entity_report_on_an_empty_dictionary(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    ranking = jobs.run_entity_report(spark, folder, scratch, dir_name="absent")
    assert ranking.count() == 0
    assert ranking.columns == ["rank_no", "entity_type", "entity_name", "mentions"]
    assert read_latest(spark, f"{scratch}/entity_counts").count() == 0
    summary = read_latest(spark, f"{scratch}/type_summary").collect()
    assert len(summary) == 7 and all(r.mentions == 0 for r in summary)
    issues = [(r.reason, r.subject) for r in read_latest(spark, f"{scratch}/issues").collect()]
    assert issues == [("directory_not_found", "absent")]
