"""Parsing, filtering and counting on hand-made fetch logs, including broken rows."""

import json

from feedlens.operators import issues as iss
from feedlens.operators import posts as po
from feedlens.operators import stats as st
from tests.helpers import fetch_rows, listing, log_df, post


def test_bad_children_spare_their_siblings(spark):
    body = listing(
        post("ok", "body"),
        5,  # a scalar child
        {"kind": "more", "data": {"count": 3}},  # a stub without title
        post("num", 42),
        post(None, "null title"),
        post({"x": 1}, "object title"),
        post("no body", ...),
        post(True, "boolean title"),
        post("arr", [1]),
    )
    log = log_df(spark, fetch_rows([body]))
    posts = {r.post_pos: r for r in po.posts_parse(log).collect()}
    assert sorted(posts) == [0, 3, 4]
    assert posts[3].selftext == "42"
    assert posts[4].title is None
    rejected = sorted(r.pos for r in iss.post_issues(log).collect())
    assert rejected == [1, 2, 5, 6, 7, 8]


def test_unusable_bodies_give_no_posts_and_an_issue(spark):
    bodies = ["{}", "<html><body>x</body></html>", '{"kind": "Listing", "data": {"children": [', "[]",
              json.dumps({"data": {"children": []}}), json.dumps({"data": {"children": "x"}}), None]
    log = log_df(spark, fetch_rows(bodies))
    assert po.posts_parse(log).count() == 0
    summary = po.fetch_summary(log)
    reasons = sorted((r.reason, r.source_id) for r in iss.fetch_issues(summary).collect())
    # The empty children array is a valid listing without posts.
    assert reasons == [("download_failed", 7), ("invalid_feed", 1), ("invalid_feed", 2), ("invalid_feed", 3),
                       ("invalid_feed", 4), ("invalid_feed", 6)]
    stats = st.processing_stats(summary).first().asDict()
    assert stats == dict(feeds_success=6, feeds_failed=1, posts_success=0, posts_failed=1, posts_filtered=0,
                         avg_chars=0)


def test_hand_checked_statistics(spark):
    # Feed a holds six children (one without selftext), b one post, c is not JSON, d failed.
    a = listing(
        post("Scala and scala", "SCALA beats javascript"),
        post("Python, anyone?", "I like C++ in New York"),
        post("Berkeley", "Stockholm\tgo"),
        post("", "Scala"),
        post("Scala", " \t\n"),
        post("Scala", ...),
    )
    b = listing(post(" ", "scala \U0001F600"))
    log = log_df(spark, fetch_rows([a, b, "not json", None]))
    stats = st.processing_stats(po.fetch_summary(log)).first().asDict()
    assert stats == dict(feeds_success=3, feeds_failed=1, posts_success=6, posts_failed=1, posts_filtered=2,
                         avg_chars=25)
    lengths = sorted(r.chars for r in po.post_lengths(log).collect())
    assert lengths == [9, 20, 37, 37]


def test_repeated_delivery_counts_once(spark):
    body = listing(post("t", "x y"), post("u", "z"))
    rows = fetch_rows([body, None])
    log = log_df(spark, rows + rows[:1] + rows[1:])  # both fetches delivered twice
    assert po.posts_parse(log).count() == 2
    stats = st.processing_stats(po.fetch_summary(log)).first()
    assert (stats.feeds_success, stats.feeds_failed, stats.posts_success) == (1, 1, 2)
    assert po.posts_tokenize(log).count() == 5
    assert iss.ingest_issues_of_log(log).count() == 1


def test_text_is_kept_exactly(spark):
    body = listing(post("  Title\t", "line\r\nnext  "))
    row = po.posts_parse(log_df(spark, fetch_rows([body]))).first()
    assert (row.title, row.selftext) == ("  Title\t", "line\r\nnext  ")
