"""Runs of the whole job for requested lists and word-list directories, and all that went wrong in each.

A run is a pair (list_name, dir_name). Many runs share lists, feeds and directories, so each list
is read once, each chosen response is parsed once, and the runs only look up what was found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.sizing import broadcast_if_small
from feedlens.operators import entities as ent
from feedlens.operators import posts as po
from feedlens.operators.resolve import resolve_fetch_ids
from feedlens.sources import dictionary as dic
from feedlens.sources import subscriptions as subs

RUN = ["list_name", "dir_name"]
RUN_ISSUES = "list_name string, dir_name string, reason string, subject string, sub_pos int, post_pos int"
_DETAIL = {"subject": "string", "sub_pos": "int", "post_pos": "int"}


def current_uploads(files: DataFrame) -> DataFrame:
    """The newest upload of each list name (by uploaded_at, then file_id)."""
    newest = files.groupBy("file_name").agg(F.max(F.struct("uploaded_at", "file_id"))["file_id"].alias("file_id"))
    return files.join(newest.select("file_id"), "file_id", "left_semi")


class ReportRuns:
    """The requested ``runs`` (list_name, dir_name) over the job's input tables.

    ``log`` holds each fetch once. ``materialize`` stores, under a name, what several results read.
    """

    def __init__(self, runs: DataFrame, files: DataFrame, log: DataFrame, lines: DataFrame, kinds: DataFrame, materialize):
        self.runs, self.lines, self.kinds = runs.select(*RUN).distinct(), lines, kinds
        self.lists = self.runs.select("list_name").distinct()
        wanted = files.join(self.lists, files["file_name"] == F.col("list_name"), "left_semi")
        self.uploads = current_uploads(wanted)
        self.scanned = subs.subscriptions_scan(self.uploads)
        names = self.uploads.select("file_id", F.col("file_name").alias("list_name"))
        valid = subs.subscriptions_validate(self.scanned).join(names, "file_id")
        resolved = resolve_fetch_ids(valid, log)
        chosen = broadcast_if_small(resolved.select("fetch_id").filter("fetch_id IS NOT NULL").distinct())
        self.responses = materialize(po.parsed_responses(log.join(chosen, "fetch_id", "left_semi")), "run_responses")
        # One row a subscription, with what its feed's latest response held.
        held = self.responses.drop("feed_url", "posts")
        self.feeds = materialize(resolved.join(held, "fetch_id", "left"), "run_feeds")
        self.with_posts = self.feeds.groupBy("list_name").agg(F.sum("posts_valid").alias("n")).filter("n > 0").select("list_name")

    def _list_issues(self) -> DataFrame:
        """Issues of each list whatever the directory: list_name, reason, subject, sub_pos, post_pos."""

        def issues(reason: str, rows: DataFrame, **detail) -> DataFrame:
            columns = [detail.get(c, F.lit(None)).cast(t).alias(c) for c, t in _DETAIL.items()]
            return rows.select("list_name", F.lit(reason).alias("reason"), *columns)

        named = self.uploads.withColumnRenamed("file_name", "list_name")
        subscribed = self.feeds.select("list_name").distinct()
        rejected = subs.subscription_issues(self.uploads, self.scanned).filter("reason = 'malformed_subscription'")
        url, pos = F.col("url"), F.col("sub_pos")
        bad_posts = self.feeds.select("list_name", "url", "sub_pos", F.explode("rejected").alias("post_pos"))
        found = [
            issues("file_not_found", self.lists.join(named, "list_name", "left_anti")),
            issues("invalid_json", named.filter(subs.list_elements(F.col("content")).isNull())),
            issues("malformed_subscription", rejected.withColumnRenamed("subject", "list_name"), sub_pos=F.col("pos")),
            issues("no_valid_subscriptions", self.lists.join(subscribed, "list_name", "left_anti")),
            issues("download_failed", self.feeds.filter("has_body IS NOT TRUE"), subject=url, sub_pos=pos),
            issues("invalid_feed", self.feeds.filter("has_body AND NOT is_listing"), subject=url, sub_pos=pos),
            issues("invalid_post", bad_posts, subject=url, sub_pos=pos, post_pos=F.col("post_pos")),
            issues("no_valid_posts", subscribed.join(self.with_posts, "list_name", "left_anti")),
        ]
        return reduce(DataFrame.unionByName, found)

    def _directory_issues(self) -> DataFrame:
        """Issues of each directory: dir_name, reason, subject."""
        present = self.lines.groupBy("dir_name").agg(F.collect_set("file_name").alias("present"))
        wanted = self.kinds.select(F.collect_set("file_name")).scalar()
        loaded = self.runs.select("dir_name").distinct().join(present, "dir_name", "left")
        missing = loaded.filter("present IS NOT NULL").select(
            "dir_name", F.lit("file_not_loaded").alias("reason"), F.explode(F.array_except(wanted, "present")).alias("subject")
        )
        absent = loaded.filter("present IS NULL").select("dir_name", F.lit("directory_not_found").alias("reason"), F.col("dir_name").alias("subject"))
        return missing.unionByName(absent)

    def issues(self) -> DataFrame:
        """Everything that stopped or spoiled a run: list_name, dir_name, reason, subject, sub_pos, post_pos.

        A run without a valid subscription, or without a valid post, ends there and does not get to
        its word lists. A missing list, word list or directory is an issue of its runs only.
        """
        by_list = self.runs.join(self._list_issues(), "list_name")
        going_on = self.runs.join(self.with_posts, "list_name", "left_semi")
        by_dir = going_on.join(self._directory_issues(), "dir_name")
        by_dir = by_dir.select("*", F.lit(None).cast("int").alias("sub_pos"), F.lit(None).cast("int").alias("post_pos"))
        return by_list.select(*RUN, "reason", *_DETAIL).unionByName(by_dir)

    def statistics(self) -> DataFrame:
        """The processing report of each run that has subscriptions; a feed listed twice counts twice."""
        total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
        failed = F.count_if(~F.coalesce("has_body", F.lit(False)))
        report = self.feeds.groupBy("list_name").agg(
            F.count_if("has_body").alias("feeds_success"),
            failed.alias("feeds_failed"),
            total("posts_parsed").alias("posts_success"),
            failed.alias("posts_failed"),
            (total("posts_parsed") - total("posts_valid")).alias("posts_filtered"),
            F.coalesce(F.try_divide(total("valid_chars"), total("posts_valid")), F.lit(0)).cast("long").alias("avg_chars"),
        )
        return self.runs.join(report, "list_name")

    def ranking(self, k: int = 10) -> DataFrame:
        """The ``k`` most mentioned entities of each run: list_name, dir_name, rank_no, entity_type, entity_name, mentions."""
        asked = self.runs.select("dir_name").distinct()
        together = self.lines.join(asked, "dir_name", "left_semi").withColumn("dir_name", F.lit(dic.DEFAULT_DIR))
        dictionary = dic.dictionary_union(together, self.kinds)
        ids = ent.detect(po.response_posts(self.responses), dictionary)
        per_fetch = ids.groupBy("fetch_id", "line_id").agg(F.count("*").alias("n"))
        listed = self.feeds.groupBy("list_name", "fetch_id").agg(F.count("*").alias("times"))
        named = per_fetch.join(broadcast_if_small(dictionary.join(self.lines.select("line_id", "dir_name"), "line_id")), "line_id")
        counts = (
            listed.join(named, "fetch_id")
            .join(self.runs, RUN, "left_semi")
            .groupBy(*RUN, *ent.ENTITY)
            .agg(F.sum(F.col("n") * F.col("times")).cast("long").alias("mentions"))
            .withColumn("run", F.struct(*RUN))
        )
        best = ent.top_k_per(counts, k, "run", ent.report_order("mentions", *ent.ENTITY), [*ent.ENTITY, "mentions"])
        return best.select("run.*", "rank_no", *ent.ENTITY, "mentions")
