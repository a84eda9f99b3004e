"""Listing-child classification agrees with a plain-Python reading of the same JSON,
on generated listings whose fields take every JSON type."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.operators import issues as iss
from feedlens.operators import posts as po
from tests.helpers import fetch_rows, log_df

MISSING = object()
values = st.one_of(
    st.just(MISSING),
    st.none(),
    st.booleans(),
    st.integers(-10**6, 10**6),
    st.text(alphabet=list("ab \t\n😀é\\\"{}[]"), max_size=8),
    st.lists(st.integers(0, 3), max_size=2),
    st.dictionaries(st.sampled_from(["x", "y"]), st.integers(0, 3), max_size=2),
)
children = st.one_of(
    st.tuples(values, values).map(lambda tv: ("post", tv)),
    st.sampled_from([5, "s", None, True, [1]]).map(lambda v: ("scalar", v)),
    st.just(("stub", None)),
)


def _child_json(kind, payload):
    if kind == "scalar":
        return payload
    if kind == "stub":
        return {"kind": "more", "data": {"count": 2}}
    data = {"id": "p"}
    for key, value in zip(("title", "selftext"), payload):
        if value is not MISSING:
            data[key] = value
    return {"kind": "t3", "data": data}


def _expected(child):
    """(is_post, title, selftext) by the rules: a string gives its value, an integer its
    text, null gives NULL; anything else, or a missing key, rejects the child."""
    if not isinstance(child, dict) or not isinstance(child.get("data"), dict):
        return (False, None, None)
    data = child["data"]
    out = []
    for key in ("title", "selftext"):
        if key not in data:
            return (False, None, None)
        v = data[key]
        if v is None:
            out.append(None)
        elif isinstance(v, bool) or isinstance(v, (list, dict)):
            return (False, None, None)
        elif isinstance(v, int):
            out.append(str(v))
        else:
            out.append(v)
    return (True, out[0], out[1])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(children, max_size=6), min_size=1, max_size=4))
def test_children_are_classified_like_python_reads_them(spark, feeds):
    bodies = [json.dumps({"data": {"children": [_child_json(k, p) for k, p in kids]}}, ensure_ascii=i % 2 == 0)
              for i, kids in enumerate(feeds)]
    log = log_df(spark, fetch_rows(bodies))
    posts = {(r.fetch_id, r.post_pos): (r.title, r.selftext) for r in po.posts_parse(log).collect()}
    rejected = {(r.source_id, r.pos) for r in iss.post_issues(log).collect()}
    for fetch_index, body in enumerate(bodies):
        fetch_id = fetch_index + 1
        for pos, child in enumerate(json.loads(body)["data"]["children"]):
            is_post, title, selftext = _expected(child)
            if is_post:
                assert posts[(fetch_id, pos)] == (title, selftext)
                assert (fetch_id, pos) not in rejected
            else:
                assert (fetch_id, pos) in rejected and (fetch_id, pos) not in posts
