import os

from feedlens.sources.fetch import feeds_fetch


def test_fetch_reads_files_once_and_isolates_failures(spark, scratch):
    good = os.path.join(scratch, "feed.json")
    with open(good, "w", encoding="utf-8") as f:
        f.write('{"data": {"children": []}} é')
    subs = spark.createDataFrame(
        [("a", "file://" + good), ("b", "file://" + os.path.join(scratch, "missing.json")), ("c", "ftp://x/y"),
         ("d", "not a url")],
        "feed_name string, url string",
    )
    got = {r.feed_name: r for r in feeds_fetch(subs, allow_file=True, partitions=2).collect()}
    assert got["a"].fetched and got["a"].body == '{"data": {"children": []}} é' and got["a"].error is None
    for name in "bcd":
        assert not got[name].fetched and got[name].body is None and got[name].error


def test_file_urls_need_opting_in(spark, scratch):
    path = os.path.join(scratch, "feed.json")
    with open(path, "w") as f:
        f.write("{}")
    row = feeds_fetch(spark.createDataFrame([("a", "file://" + path)], "feed_name string, url string")).first()
    assert not row.fetched and "not allowed" in row.error


def test_unreadable_urls_fail_alone(spark, scratch):
    good = os.path.join(scratch, "feed.json")
    with open(good, "w") as f:
        f.write("{}")
    urls = ["http://[foo/x", "http://exa mple/feed json", "file://" + good]
    rows = feeds_fetch(spark.createDataFrame([(u,) for u in urls], "url string"), allow_file=True, partitions=1).collect()
    assert sorted((r.url, r.fetched) for r in rows) == sorted(zip(urls, [False, False, True], strict=True))
