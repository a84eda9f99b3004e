"""Runs for requested lists and directories, against following each run by itself."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.operators.run_issues import ReportRuns
from feedlens.plans import jobs, queries
from feedlens.plans.inputs import FeedInputs
from feedlens.plans.storage import read_latest
from tests import plain
from tests.helpers import fetch_rows, files_df, kinds_df, lines_df, listing, log_df, post


def follow(name, dir_name, uploads, feeds, loaded, wanted):
    """The issues of one run: (reason, subject, sub_pos, post_pos)."""
    found = []
    elements = plain.subscriptions(uploads[name]["content"]) if name in uploads else []
    if name not in uploads:
        found.append(("file_not_found", None, None, None))
    elif elements is None:
        found.append(("invalid_json", None, None, None))
    found += [("malformed_subscription", None, e[0], None) for e in elements or [] if len(e) == 1]
    valid = [e for e in elements or [] if len(e) > 1]
    if not valid:
        return [*found, ("no_valid_subscriptions", None, None, None)]
    posts = 0
    for at, _, url in valid:
        fetch = feeds.get(url)
        if not fetch or fetch["body"] is None:
            found.append(("download_failed", url, at, None))
        elif plain.children(fetch["body"]) is None:
            found.append(("invalid_feed", url, at, None))
        else:
            found += [("invalid_post", url, at, p[0]) for p in plain.posts(fetch) if len(p) == 1]
            posts += len(plain.valid_posts(fetch))
    if not posts:
        return [*found, ("no_valid_posts", None, None, None)]
    if dir_name not in loaded:
        return [*found, ("directory_not_found", dir_name, None, None)]
    return found + [("file_not_loaded", f, None, None) for f in wanted - loaded[dir_name]]


def followed(runs, files, log, lines, kinds):
    uploads = plain.current_uploads(plain.rows_of(files))
    feeds = plain.latest_fetches(plain.rows_of(log))
    loaded = {}
    for line in plain.rows_of(lines):
        loaded.setdefault(line["dir_name"], set()).add(line["file_name"])
    wanted = {k["file_name"] for k in plain.rows_of(kinds)} - {None}
    return Counter((*run, *issue) for run in runs for issue in follow(*run, uploads, feeds, loaded, wanted))


def test_runs_over_the_log(spark, data_dir, scratch):
    t = FeedInputs(spark, f"{data_dir}/sf0.001")
    names = [r.file_name for r in t.subscription_files.select("file_name").distinct().collect()]
    runs = [(name, d) for name in [*names, "absent.json"] for d in ("main", "partial", "absent")]
    asked = spark.createDataFrame([*runs, runs[0]], "list_name string, dir_name string")
    written = jobs.run_reports(spark, t.tables_dir, asked, scratch)
    assert Counter(map(tuple, written.collect())) == followed(runs, t.subscription_files, t.log, t.lines, t.kinds)

    # Rankings and statistics: those of the list's current upload in the job for each upload.
    uploads = {u["file_id"]: name for name, u in plain.current_uploads(plain.rows_of(t.subscription_files)).items()}
    for table, directory, one in [("run_rankings", "partial", "feed_entity_report"), ("run_statistics", "main", "processing_stats_by_file")]:
        found = read_latest(spark, f"{scratch}/{table}").filter(F.col("dir_name") == directory).drop("dir_name")
        by_upload = getattr(queries, one)(spark, t.tables_dir, *([directory] if one == "feed_entity_report" else [])).collect()
        want = Counter((uploads[r.file_id], *r[1:]) for r in by_upload if r.file_id in uploads)
        assert Counter(map(tuple, found.collect())) == want and want


CONTENTS = [json.dumps([{"name": "a", "url": url} for url in urls]) for urls in (["u1"], ["u1", "u1", "never"], ["u2"], ["u3"])]


@pytest.mark.parametrize("directory", ["main", "absent"])
def test_each_kind_of_issue(spark, directory):
    files = files_df(spark, [*CONTENTS, "not json", "[]", '[{"name": "x"}, 5]', '{"a": []}'])
    log = log_df(
        spark,
        [
            *fetch_rows([None, listing(post("t", "x"), 7, post("t", ...))], feed="u1"),
            *fetch_rows([listing(post("t", " ")), "<html>"], feed="u2", start_id=5),
            *fetch_rows([listing(post("t", " "))], feed="u3", start_id=9),
        ],
    )
    lines, kinds = lines_df(spark, {"people.txt": ["a"]}), kinds_df(spark)
    runs = [(r.file_name, directory) for r in files.collect()] + [("gone.json", directory)]
    asked = spark.createDataFrame(runs, "list_name string, dir_name string")
    found = ReportRuns(asked, files, log, lines, kinds, lambda df, name: df).issues().collect()
    assert Counter(map(tuple, found)) == followed(runs, files, log, lines, kinds)
    assert len({r.reason for r in found}) == 9
    nothing = ReportRuns(asked.limit(0), files, log, lines, kinds, lambda df, name: df)
    assert nothing.issues().collect() == nothing.statistics().collect() == nothing.ranking().collect() == []
