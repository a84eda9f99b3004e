"""Tables that keep one current state per key and take in new input bit by bit.

Keys are dealt into buckets, and taking in a batch rewrites only the buckets of its keys. What is
newest decides, not what came last, so batches may come late, twice or in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import posts as po
from feedlens.plans.part_tables import PartTable, bucket
from feedlens.plans.storage import stage
from feedlens.sources import subscriptions as subs

# Buckets of a table; they stay the same for all its life.
BUCKETS = 64
CURRENT = "post_id string, fetch_id long, post_pos int, feed_url string, fetched_at timestamp, title string, selftext string"


def post_tables(out_dir: str) -> tuple[PartTable, PartTable]:
    """The table of current posts, and that of all copies seen, which counts each copy once."""
    return (
        PartTable(f"{out_dir}/posts", f"{CURRENT}, copies long, bucket int", "bucket"),
        PartTable(f"{out_dir}/post_copies", "post_id string, fetch_id long, post_pos int, bucket int", "bucket"),
    )


def _touched(rows: DataFrame) -> list[int]:
    return [row.bucket for row in rows.select("bucket").distinct().collect()]


def upsert_posts(log: DataFrame, out_dir: str) -> DataFrame:
    """Take the posts of ``log`` into the tables under ``out_dir``; return the table of all current posts.

    Per post id, the copy from the latest fetch stays (by fetched_at, then larger fetch_id, then
    smaller post_pos), with the number of copies ever seen. Posts without an id are left out.
    """
    spark = log.sparkSession
    posts, copies = post_tables(out_dir)
    rows = po.post_rows(log).filter("post_id IS NOT NULL").select(
        *[name.split()[0] for name in CURRENT.split(", ")], bucket("post_id", BUCKETS).alias("bucket")
    )
    batch = stage(rows, "posts-to-merge")
    touched = _touched(batch)
    key = ["post_id", "fetch_id", "post_pos", "bucket"]
    seen = copies.replace(copies.read(spark, touched).unionByName(batch.select(*key)).distinct(), touched)
    counted = seen.groupBy("post_id").agg(F.count("*").alias("copies"))
    newest = F.struct("fetched_at", "fetch_id", (-F.col("post_pos")).alias("from_end"))
    current = (
        posts.read(spark, touched)
        .drop("copies")
        .unionByName(batch)
        .groupBy("post_id")
        .agg(F.max_by(F.struct(*[c for c in batch.columns if c != "post_id"]), newest).alias("post"))
    )
    posts.replace(current.select("post_id", "post.*").join(counted, "post_id"), touched)
    return posts.read(spark).drop("bucket")


def subscription_table(out_dir: str) -> PartTable:
    columns = "file_name string, file_id long, uploaded_at timestamp, sub_pos int, feed_name string, url string, bucket int"
    return PartTable(f"{out_dir}/subscriptions", columns, "bucket")


def upsert_subscriptions(files: DataFrame, out_dir: str) -> DataFrame:
    """Take uploaded lists into the table under ``out_dir``; return all current subscriptions.

    The newest upload of a list replaces all rows of its name, also when it has no valid element;
    an older one changes nothing.
    """
    spark, table = files.sparkSession, subscription_table(out_dir)
    keyed = lambda rows: rows.withColumn("bucket", bucket("file_name", BUCKETS))
    touched = _touched(keyed(files.select("file_name")))
    merged = subs.merge_latest(table.read(spark, touched).drop("bucket"), subs.subscription_versions(files))
    table.replace(keyed(merged), touched)
    return subs.subscriptions_latest(table.read(spark))


def history_tables(out_dir: str) -> tuple[PartTable, PartTable]:
    """The table of subscription periods, and that of all uploads with the feeds they name."""
    return (
        PartTable(f"{out_dir}/subscription_periods", "file_name string, url string, valid_from timestamp, valid_to timestamp, bucket int", "bucket"),
        PartTable(f"{out_dir}/uploads", "file_name string, uploaded_at timestamp, file_id long, urls array<string>, bucket int", "bucket"),
    )


def upsert_history(files: DataFrame, out_dir: str) -> DataFrame:
    """Take uploaded lists into the history under ``out_dir``; return the periods of all subscriptions.

    An older upload that comes late corrects the periods around it; one taken in twice changes nothing.
    """
    spark, (periods, uploads) = files.sparkSession, history_tables(out_dir)
    keyed = lambda rows: rows.withColumn("bucket", bucket("file_name", BUCKETS))
    touched = _touched(keyed(files.select("file_name")))
    known = uploads.read(spark, touched).unionByName(keyed(subs.named_feeds(files))).dropDuplicates(["file_id"])
    stored = uploads.replace(known, touched)
    periods.replace(keyed(subs.subscription_periods(stored)), touched)
    return periods.read(spark).drop("bucket")
