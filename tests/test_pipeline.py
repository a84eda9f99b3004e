"""The job on live feeds, with feeds, lists and word lists kept as files (read through
file: URLs, so no server is needed)."""

import json
import os

from pyspark.sql import functions as F

from feedlens.plans import jobs
from feedlens.plans.storage import read_latest
from feedlens.sources.files import read_subscription_lists, read_word_lists
from tests.helpers import kinds_df, listing, post


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_pipeline_on_files(spark, scratch):
    feeds = os.path.join(scratch, "feeds")
    _write(os.path.join(feeds, "a.json"), listing(
        post("Scala and scala", "SCALA beats javascript"),
        post("Python, anyone?", "I like C++ in New York"),
        post("Berkeley", "Stockholm\tgo"),
        post("", "Scala"),
        post("Scala", " \t\n"),
        post("Scala", ...),
    ))
    _write(os.path.join(feeds, "b.json"), listing(post(" ", "scala \U0001F600")))
    _write(os.path.join(feeds, "c.json"), "not json")
    def url(name):
        return "file://" + os.path.join(feeds, name)

    lists = os.path.join(scratch, "lists")
    _write(os.path.join(lists, "one.json"), json.dumps([
        {"name": "a", "url": url("a.json")}, {"name": "b", "url": url("b.json")},
        {"name": "c", "url": url("c.json")}, {"name": "d", "url": url("d.json")},
    ]))
    _write(os.path.join(lists, "broken.json"), "name,url\n")
    words = os.path.join(scratch, "main")
    _write(os.path.join(words, "languages.txt"), "# languages\nScala\nPython\nJava\nJavaScript\nGo\nC++\n")
    _write(os.path.join(words, "universities.txt"), "Berkeley\r\n")
    _write(os.path.join(words, "places.txt"), "New York\nStockholm\n  Stockholm\nBerkeley\n")
    _write(os.path.join(words, "people.txt"), "   # nobody yet\n")

    list_files = read_subscription_lists(spark, lists)
    out = os.path.join(scratch, "out")
    ranking = jobs.run_pipeline(spark, list_files, read_word_lists(spark, words), kinds_df(spark), out,
                                allow_file=True)
    got = [tuple(r)[1:] for r in ranking.orderBy("rank_no").collect()]
    assert got == [
        (1, "Place", "Stockholm", 2), (2, "ProgrammingLanguage", "Scala", 2), (3, "Place", "Berkeley", 1),
        (4, "ProgrammingLanguage", "C++", 1), (5, "ProgrammingLanguage", "Go", 1),
        (6, "ProgrammingLanguage", "JavaScript", 1), (7, "University", "Berkeley", 1),
    ]
    stats = read_latest(spark, f"{out}/processing_stats_by_file").first().asDict()
    assert {k: v for k, v in stats.items() if k != "file_id"} == dict(
        feeds_success=3, feeds_failed=1, posts_success=6, posts_failed=1, posts_filtered=2, avg_chars=25)
    issues = read_latest(spark, f"{out}/issues")
    reasons = sorted(r.reason for r in issues.collect())
    assert reasons == ["download_failed", "file_not_loaded", "invalid_feed", "invalid_json", "invalid_post",
                       "no_valid_subscriptions"]
    assert issues.filter(F.col("reason") == "file_not_loaded").first().subject == "organizations.txt"
