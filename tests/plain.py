"""The rules of the library in plain Python, row by row, to compare queries with."""

import json
import re
from collections import Counter
from datetime import UTC, datetime

SPACE = "[\t-\r ]+"


def rows_of(df):
    return [row.asDict() for row in df.collect()]


def utc_day(moment):
    return moment.astimezone(UTC).date() if moment.tzinfo else datetime.fromtimestamp(moment.timestamp(), UTC).date()


def once(log):
    """Each fetch once, however often it was delivered."""
    return list({row["fetch_id"]: row for row in log}.values())


def children(body):
    """The children of a listing, None where ``body`` is none."""
    try:
        found = json.loads(body)["data"]["children"]
    except (ValueError, KeyError, TypeError):
        return None
    return found if isinstance(found, list) else None


def text(value):
    return value if value is None or isinstance(value, str) else str(value)


def usable(value):
    return value is None or isinstance(value, (str, int, float)) and not isinstance(value, bool)


def posts(fetch):
    """(position, id, title, selftext) of each post; rejected children as (position,)."""
    found = []
    for i, child in enumerate(children(fetch["body"]) or []):
        data = child.get("data") if isinstance(child, dict) else None
        if isinstance(data, dict) and {"title", "selftext"} <= data.keys() and usable(data["title"]) and usable(data["selftext"]):
            pid = data.get("id")
            found.append((i, pid if isinstance(pid, str) else None, text(data["title"]), text(data["selftext"])))
        else:
            found.append((i,))
    return found


def valid_posts(fetch):
    return [p for p in posts(fetch) if len(p) > 1 and p[2] and p[3] and any(c > " " for c in p[3])]


def mentions(fetch, dictionary):
    """Mentions of each (entity_type, entity_name) in a fetch; ``dictionary`` lists such pairs, repeats included."""
    found = Counter()
    for _, _, title, selftext in valid_posts(fetch):
        tokens = set(re.split(SPACE, f"{title} {selftext}".lower()))
        found.update(entity for entity in dictionary if entity[1].lower() in tokens)
    return found


def ranked(counts):
    return sorted(((t, n, c) for (t, n), c in counts.items() if c), key=lambda r: (-r[2], r[0], r[1]))


def subscriptions(content):
    """(position, name, url) of the valid elements of a list; rejected ones as (position,); None if it is no array."""
    try:
        found = json.loads(content)
    except ValueError:
        return None
    if not isinstance(found, list):
        return None
    rows = []
    for i, element in enumerate(found):
        fields = [element.get(k) if isinstance(element, dict) else None for k in ("name", "url")]
        fields = [re.sub("^[\x00-\x20]+|[\x00-\x20]+$", "", text(f)) if usable(f) and f is not None else "" for f in fields]
        rows.append((i, *fields) if all(fields) else (i,))
    return rows


def current_uploads(files):
    newest = {}
    for file in sorted(files, key=lambda f: (f["uploaded_at"], f["file_id"])):
        newest[file["file_name"]] = file
    return newest


def latest_fetches(log):
    newest = {}
    for fetch in sorted(log, key=lambda f: (f["fetched_at"], f["fetch_id"])):
        newest[fetch["feed_url"]] = fetch
    return newest
