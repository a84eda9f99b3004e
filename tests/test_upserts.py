import os
from datetime import timedelta

from feedlens.plans import queries as q
from feedlens.plans.inputs import FeedInputs
from feedlens.plans.upserts import post_tables, subscription_table, upsert_history, upsert_posts, upsert_subscriptions
from tests import plain
from tests.helpers import T0, fetch_rows, listing, log_df, post


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, scratch):
    first = [listing(*[post("t", f"text {i}", f"p{i}") for i in range(50)])]
    upsert_posts(log_df(spark, fetch_rows(first)), scratch)
    table = post_tables(scratch)[0]
    before = table.versions(spark)
    log = log_df(spark, fetch_rows([listing(post("t", "newer", "p7"))], start_id=5))
    after = {r.post_id: (r.selftext, r.copies) for r in upsert_posts(log, scratch).collect()}
    assert len([p for p, v in table.versions(spark).items() if before[p] != v]) == 1
    assert after == {f"p{i}": (f"text {i}", 1) for i in range(50)} | {"p7": ("newer", 2)}
    assert {r.post_id: (r.selftext, r.copies) for r in upsert_posts(log, scratch).collect()} == after
    # Rows of a write that never got to its record are not read.
    part = next(iter(before))
    path = f"{table.path}/data/_version={before[part]}x/_part={part}"
    os.makedirs(path)
    spark.createDataFrame([("ghost",)], "post_id string").write.mode("append").parquet(path)
    assert table.read(spark).count() == 50


def test_an_older_upload_changes_nothing_and_an_unusable_one_empties_its_list(spark, scratch):
    def upload(number, minutes, content):
        columns = "file_id long, file_name string, uploaded_at timestamp, content string"
        return upsert_subscriptions(spark.createDataFrame([(number, "a", T0 + timedelta(minutes=minutes), content)], columns), scratch)

    one = '[{"name": "n%d", "url": "u"}]'
    assert [r.feed_name for r in upload(1, 10, one % 1).collect()] == ["n1"]
    assert [r.feed_name for r in upload(2, 5, one % 2).collect()] == ["n1"]
    assert upload(3, 20, "no list").collect() == []
    assert upload(4, 15, one % 4).collect() == []
    assert subscription_table(scratch).read(spark).count() == 1


def test_history_is_the_same_whatever_order_uploads_come_in(spark, data_dir, scratch):
    t = FeedInputs(spark, f"{data_dir}/sf0.001")
    lists = {}
    for file in sorted(plain.rows_of(t.subscription_files), key=lambda f: (f["uploaded_at"], f["file_id"])):
        urls = {e[2] for e in plain.subscriptions(file["content"]) or [] if len(e) > 1}
        lists.setdefault(file["file_name"], {})[file["uploaded_at"]] = urls
    want = set()
    for name, versions in lists.items():
        for url in set().union(*versions.values()):
            start = None
            for at, urls in [*versions.items(), (None, set())]:
                if url in urls and start is None:
                    start = at
                elif url not in urls and start is not None:
                    want.add((name, url, start, at))
                    start = None
    for part in (1, 0, 1):
        found = upsert_history(t.subscription_files.filter(f"file_id % 2 = {part}"), scratch)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert any(r[3] for r in want) and any(r[3] is None for r in want)
    assert rows(q.subscriptions_history(spark, t.tables_dir)) == rows(found)
