"""Daily reports, feed gaps and dictionary changes against row-by-row versions."""

from collections import Counter, defaultdict

import pytest

from feedlens.operators.gaps import feed_gaps
from feedlens.plans import jobs, queries
from feedlens.plans.inputs import FeedInputs
from feedlens.sources.tables import FEED_FETCHES
from tests import plain
from tests.helpers import fetch_rows, listing, log_df, post


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    t = FeedInputs(spark, f"{data_dir}/sf0.001")
    dictionary = {d: [(r.entity_type, r.entity_name) for r in queries.dictionary_union(spark, t.tables_dir, d).collect()] for d in ("main", "partial", "none")}
    return t.tables_dir, plain.rows_of(t.subscription_files), plain.once(plain.rows_of(t.log)), dictionary


def test_daily_report_is_each_days_own_count(spark, tables):
    tables_dir, files, log, dictionary = tables
    found = {f["fetch_id"]: plain.mentions(f, dictionary["main"]) for f in log}
    want, before = set(), {}
    for day in sorted({plain.utc_day(f["fetched_at"]) for f in log}):
        lists = plain.current_uploads([f for f in files if plain.utc_day(f["uploaded_at"]) <= day])
        feeds = plain.latest_fetches([f for f in log if plain.utc_day(f["fetched_at"]) <= day])
        counts = Counter()
        for upload in lists.values():
            for element in plain.subscriptions(upload["content"]) or []:
                if len(element) > 1 and element[2] in feeds:
                    counts.update(found[feeds[element[2]]["fetch_id"]])
        ranking = plain.ranked(counts)
        want |= {(day, i, *r, before.get(r[:2])) for i, r in enumerate(ranking[:10], 1)}
        before = {r[:2]: i for i, r in enumerate(ranking, 1)}
    rows = queries.daily_report_backfill(spark, tables_dir).collect()
    assert len(rows) == len(want) > 100
    assert {tuple(r) for r in rows} == want


def test_one_days_rerun_replaces_only_that_day(spark, tables, scratch):
    tables_dir = tables[0]
    everything = jobs.run_daily_report(spark, tables_dir, scratch).collect()
    day = max(r.run_date for r in everything)
    again = jobs.run_daily_report(spark, tables_dir, scratch, days=[day], k=3).collect()
    assert {r.run_date for r in again} == {day} and len(again) == 3
    table = jobs.PartTable(f"{scratch}/daily_report", jobs.DAILY_REPORT, "run_date")
    kept = {tuple(r) for r in everything if r.run_date != day or r.rank_no <= 3}
    assert {tuple(r) for r in table.read(spark).collect()} == kept


def gaps_of(log):
    feeds = defaultdict(list)
    for fetch in sorted(plain.once(log), key=lambda f: (f["fetched_at"], f["fetch_id"])):
        ids = {p[1] for p in plain.posts(fetch) if len(p) > 1 and p[1] is not None}
        if ids:
            feeds[fetch["feed_url"]].append((ids, fetch))
    return {
        (url, b["fetch_id"], b["fetched_at"], a["fetch_id"], a["fetched_at"])
        for url, found in feeds.items()
        for (x, a), (y, b) in zip(found, found[1:])
        if not x & y
    }


def test_feed_gaps(spark, tables):
    tables_dir, _, log, _ = tables
    rows = queries.feed_gaps(spark, tables_dir).collect()
    assert {tuple(r) for r in rows} == gaps_of(log) and len(rows) == len(gaps_of(log))


def test_gaps_span_failures_and_days_in_any_order(spark):
    bodies = [listing(post("t", "x", "a"), post("t", "x", "b")), None, listing(post("t", "x")), "{}", listing(post("t", "x", "b")),
              listing(post("t", "x", "c")), listing({"data": {"id": "c"}}), listing(post(None, None, "c"), post("t", "x", "a"))]
    rows = fetch_rows(bodies, hours_apart=9)
    found = feed_gaps(log_df(spark, [*reversed(rows), rows[5]])).collect()
    assert [(r.previous_fetch_id, r.fetch_id) for r in found] == [(5, 6)]
    assert feed_gaps(spark.createDataFrame([], FEED_FETCHES)).collect() == []


@pytest.mark.parametrize(("old", "new"), [("partial", "main"), ("main", "partial"), ("main", "none"), ("main", "main")])
def test_dictionary_change_impact(spark, tables, old, new):
    tables_dir, _, log, dictionary = tables
    counts = [sum((plain.mentions(f, dictionary[d]) for f in log), Counter()) for d in (old, new)]
    want = {(*e, counts[0][e], counts[1][e]) for e in counts[0] | counts[1] if counts[0][e] != counts[1][e]}
    rows = queries.dictionary_change_impact(spark, tables_dir, old, new).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_ranges_of_days_from_daily_summaries(spark, tables):
    tables_dir, _, log, _ = tables
    days = defaultdict(list)
    for fetch in log:
        for _, post_id, title, selftext in plain.valid_posts(fetch):
            days[plain.utc_day(fetch["fetched_at"])].append((post_id, len(f"{title}{selftext}".encode("utf-16-le")) // 2))
    rows = queries.post_profile_by_range(spark, tables_dir).collect()
    assert {(r.from_date, r.to_date) for r in rows} == {(a, b) for a in days for b in days if a <= b} and len(rows) > 100
    for r in rows:
        posts = [p for day, found in days.items() if r.from_date <= day <= r.to_date for p in found]
        ids, chars = {p[0] for p in posts} - {None}, sorted(p[1] for p in posts)
        assert r.valid_posts == len(posts) and abs(r.distinct_posts - len(ids)) <= max(2, 0.05 * len(ids))
        for share, value in ((0.5, r.median_chars), (0.9, r.p90_chars)):
            first, last = chars.index(value) + 1, len(chars) - chars[::-1].index(value)
            slack = max(1, 0.02 * len(posts))
            assert first - slack <= share * len(posts) <= last + slack


def test_late_rows_renew_only_their_own_days_summary(spark, tables, scratch):
    tables_dir = tables[0]
    table = jobs.run_daily_summaries(spark, tables_dir, scratch)
    before = table.versions(spark)
    day = max(r.day for r in table.read(spark).collect())
    again = jobs.run_daily_summaries(spark, tables_dir, scratch, [day])
    assert {p for p, v in again.versions(spark).items() if before[p] != v} == {str(day)}
    assert again.read(spark).count() == table.read(spark).count()
