"""Builders for small hand-made input tables used across the tests."""

import json
from datetime import datetime, timedelta

from feedlens.sources.tables import DICTIONARY_LINES, ENTITY_KINDS, FEED_FETCHES, SUBSCRIPTION_FILES

T0 = datetime(2026, 3, 1, 12, 0, 0)

KINDS = [
    ("Person", None, "people.txt", 1),
    ("Organization", None, "organizations.txt", 2),
    ("University", "Organization", "universities.txt", 3),
    ("Place", None, "places.txt", 4),
    ("Technology", None, None, 5),
    ("ProgrammingLanguage", "Technology", "languages.txt", 6),
]


def listing(*children) -> str:
    return json.dumps({"kind": "Listing", "data": {"children": list(children)}})


def post(title, selftext, pid=None, **extra) -> dict:
    data = dict(extra)
    if title is not ...:
        data["title"] = title
    if selftext is not ...:
        data["selftext"] = selftext
    if pid is not None:
        data["id"] = pid
    return {"kind": "t3", "data": data}


def fetch_rows(bodies, feed="https://feeds.example.net/r/a/.json", start_id=1, hours_apart=1):
    """One log row per body (None = failed fetch), fetched an hour apart."""
    rows = []
    for i, body in enumerate(bodies):
        at = T0 + timedelta(hours=i * hours_apart)
        rows.append((start_id + i, feed, at, at + timedelta(seconds=5), 200 if body else 503,
                     None if body else "HTTP 503", body))
    return rows


def log_df(spark, rows):
    return spark.createDataFrame(rows, FEED_FETCHES)


def kinds_df(spark):
    return spark.createDataFrame(KINDS, ENTITY_KINDS)


def lines_df(spark, files: dict, dir_name="main"):
    """files: file name -> list of raw lines."""
    rows, line_id = [], 1
    for name, lines in files.items():
        for no, line in enumerate(lines, 1):
            rows.append((line_id, dir_name, name, no, line))
            line_id += 1
    return spark.createDataFrame(rows, DICTIONARY_LINES)


def files_df(spark, contents):
    rows = [(i + 1, f"subs/u{i}/subscriptions.json", T0 + timedelta(minutes=i), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, SUBSCRIPTION_FILES)
