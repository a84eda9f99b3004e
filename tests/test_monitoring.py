"""Delivery latency and trending entities against plain-Python versions."""

import os
from collections import defaultdict
from datetime import timedelta

import duckdb

from feedlens.plans import queries as q


def test_delivery_latency(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = duckdb.sql(
        f"SELECT DISTINCT fetch_id, feed_url, fetched_at AT TIME ZONE 'UTC' AS f, received_at AT TIME ZONE 'UTC' AS r "
        f"FROM '{folder}/feed_fetches.parquet'"
    ).fetchall()
    groups = defaultdict(list)
    for _, url, f, r in rows:
        groups[(url, f.date())].append((r - f).total_seconds())
    got = {(r.feed_url, r.fetch_date): r for r in q.feed_delivery_latency(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, lags in groups.items():
        row = got[key]
        lags.sort()
        assert row.fetches == len(lags)
        assert abs(row.max_seconds - lags[-1]) < 1e-6
        assert row.late_fetches == sum(1 for x in lags if x > 3600)
        assert row.p50_seconds in lags and row.p90_seconds in lags


def test_trending_entities(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    daily = q.entity_counts_daily(spark, folder).collect()
    last = max(r.fetch_date for r in daily)
    today, before = defaultdict(int), defaultdict(int)
    for r in daily:
        key = (r.entity_type, r.entity_name)
        if r.fetch_date == last:
            today[key] += r.mentions
        elif last - timedelta(days=7) <= r.fetch_date < last:
            before[key] += r.mentions
    want = {k for k, n in today.items() if n >= 2.0 * before[k] / 7}
    got = {(r.entity_type, r.entity_name): r for r in q.entity_trending(spark, folder).collect()}
    assert set(got) == want
    for k, r in got.items():
        assert r.last_day_mentions == today[k] and abs(r.trailing_mean - before[k] / 7) < 1e-12
        assert r.fetch_date == last
