"""Allow and block lists for URLs, matched in a trie.

A rule names a host and a path prefix. It fits the host, its subdomains, and every path
that starts with its path. The trie runs over host labels from the right, then over path
segments; it is sent to every task, so URLs are judged where they are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The trie is held by every Python worker: at this many rules it takes a few hundred megabytes.
MAX_RULES = 500_000


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = ""


def _segments(path: str) -> list[str]:
    """Whole segments with their slash, then what follows the last slash."""
    return re.findall("[^/]*/|[^/]+$", path)


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nodes hold child labels under ``next``; a host's node holds the root of its paths
    under ``paths``; a path node holds rules that end there or inside the next segment
    under ``ends``, keyed by the part of that segment they need."""
    root: dict = {"next": {}}
    for n, rule in enumerate(rules):
        if n >= MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules: join them to the URLs' prefixes instead")
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"verdict must be allow or block: {rule}")
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node["next"].setdefault(label, {"next": {}})
        node = node.setdefault("paths", {"next": {}})
        parts = _segments(rule.path)
        rest = parts.pop() if parts and not parts[-1].endswith("/") else ""
        for part in parts:
            node = node["next"].setdefault(part, {"next": {}})
        ends = node.setdefault("ends", {})
        if rest not in ends or rule.verdict == "block":  # a block entry beats an equal allow entry
            ends[rest] = rule
    return root


def longest_match(trie: dict, host: str, path: str) -> Rule | None:
    """The fitting rule with the longest host and path together, then the longest host."""
    best, size, parts = None, -1, _segments(path)
    node = trie
    for label in reversed(host.split(".")):
        node = node["next"].get(label)
        if node is None:
            break
        at = node.get("paths")
        for part in [*parts, ""]:
            if at is None:
                break
            for start, rule in at.get("ends", {}).items():
                if part.startswith(start) and len(rule.host) + len(rule.path) >= size:
                    best, size = rule, len(rule.host) + len(rule.path)
            at = at["next"].get(part)
    return best


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """The verdict on every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    ``rule`` is host and path of the longest fitting rule; where none fits it is null and
    the verdict is ``default``. A null url, or one without ``://``, has an empty host and
    path. Repeated rows are judged alike, other columns are not read.
    """
    trie = build_trie(rules)

    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [longest_match(trie, h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(
                {
                    "rule": pd.Series([r and r.host + r.path for r in found], dtype=object),
                    "verdict": [r.verdict if r else default for r in found],
                }
            )

    verdict = F.pandas_udf(judge, "rule string, verdict string")
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return parts.withColumn("found", verdict("host", "path")).select("page_id", "host", "path", "found.*")
