"""Post edit history against a plain-Python regrouping of the parsed copies."""

import os
from collections import defaultdict
from itertools import takewhile

from feedlens.operators import posts as po
from feedlens.plans import queries as q
from feedlens.plans.inputs import FeedInputs
from tests.helpers import fetch_rows, listing, log_df, post


def _brute(rows):
    by_post = defaultdict(dict)
    for r in rows:
        by_post[r.post_id][(r.fetch_id, r.post_pos)] = r
    out = {}
    for pid, copies in by_post.items():
        texts = {(c.title, c.selftext) for c in copies.values()}
        latest_first = sorted(copies.values(), key=lambda c: (c.fetched_at, c.fetch_id, -c.post_pos), reverse=True)
        newest = latest_first[0]
        current = takewhile(lambda c: (c.title, c.selftext) == (newest.title, newest.selftext), latest_first)
        since = min(c.fetched_at for c in current)
        out[pid] = (len(copies), len(texts), min(c.fetched_at for c in copies.values()),
                    max(c.fetched_at for c in copies.values()), since, len(texts) > 1)
    return out


def test_history_matches_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = [r for r in po.post_rows(FeedInputs(spark, folder).log).collect() if r.post_id is not None]
    got = {r.post_id: tuple(r)[1:] for r in q.post_edit_history(spark, folder).collect()}
    assert got == _brute(rows)


def test_an_edit_and_a_revert(spark):
    bodies = [listing(post("t", "first", pid="p1")), listing(post("t", "second", pid="p1")),
              listing(post("t", "first", pid="p1"), post("t", None, pid="p2"))]
    log = log_df(spark, fetch_rows(bodies))
    from feedlens.plans.jobs import post_edit_history

    got = {r.post_id: r for r in post_edit_history(log).collect()}
    assert (got["p1"].copies, got["p1"].versions, got["p1"].edited) == (3, 2, True)
    # The newest copy reverted to the first text, which stands again since that fetch only.
    assert got["p1"].current_since == got["p1"].last_seen_at > got["p1"].first_seen_at
    assert (got["p2"].copies, got["p2"].versions, got["p2"].edited) == (1, 1, False)


def test_copies_of_a_post_are_shuffled_once_and_never_joined(spark):
    from feedlens.plans.jobs import post_edit_history

    log = log_df(spark, fetch_rows([listing(post("t", "first", pid="p1"))]))
    assert "Join" not in post_edit_history(log)._jdf.queryExecution().optimizedPlan().toString()
