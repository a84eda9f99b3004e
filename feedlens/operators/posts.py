"""From logged feed bodies to posts.

A feed body is a JSON listing whose ``data.children`` array holds the posts. Each
log row is parsed on its own (a narrow step: no shuffle), so a bad child only loses
itself and a bad body only loses its own posts.

Repeated deliveries. The fetch log may deliver a fetch twice; the copies are
identical rows. Rather than removing copies from the log, which would shuffle every
body, the operators here parse every log row and remove copies on the small rows they
derive, keyed by ``fetch_id`` plus the derived key. Copies derive identical rows, so
this is exact, and the shuffle carries ids and counters instead of text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.json import json_kind, json_string, json_text, strict_json, text_like
from feedlens.functions.text import token_count, token_set, utf16_length, valid_post

POST_KEY = ["fetch_id", "post_pos"]
POST_COLUMNS = ["fetch_id", "post_pos", "feed_url", "fetched_at", "title", "selftext"]
TITLE = "$.data.title"
SELFTEXT = "$.data.selftext"
POST_ID = "$.data.id"


def listing_children(body: Column) -> Column:
    """The ``data.children`` array of a JSON body; NULL when the body is not JSON or has none."""
    return F.try_variant_get(strict_json(body), "$.data.children", "array<variant>")


def is_post_child(child: Column) -> Column:
    """A child is a post when ``data.title`` and ``data.selftext`` are strings, numbers or nulls."""
    return F.coalesce(
        text_like(json_kind(child, TITLE)) & text_like(json_kind(child, SELFTEXT)), F.lit(False)
    )


def child_rows(log: DataFrame) -> DataFrame:
    """One row per listing child of every log row, with its parse outcome.

    Columns: fetch_id, feed_url, fetched_at, post_pos, is_post, post_id, title, selftext.
    Narrow: copies of a fetch give copies of its children.
    """
    exploded = log.select(
        "fetch_id",
        "feed_url",
        "fetched_at",
        F.posexplode(listing_children(F.col("body"))).alias("post_pos", "child"),
    )
    child = F.col("child")
    return exploded.select(
        "fetch_id",
        "feed_url",
        "fetched_at",
        F.col("post_pos").cast("int").alias("post_pos"),
        is_post_child(child).alias("is_post"),
        json_string(child, POST_ID).alias("post_id"),
        json_text(child, TITLE).alias("title"),
        json_text(child, SELFTEXT).alias("selftext"),
    )


def post_rows(log: DataFrame) -> DataFrame:
    """Parsed posts of every log row (copies of a fetch repeat), with ``post_id``."""
    return child_rows(log).filter("is_post").drop("is_post")


def posts_parse(log: DataFrame) -> DataFrame:
    """One row per post of each fetch: fetch_id, post_pos, feed_url, fetched_at, title, selftext."""
    # Copies of a fetch parse to identical rows, so removing identical rows is exact and
    # runs as a hash aggregate.
    return post_rows(log).select(*POST_COLUMNS).distinct()


def posts_filter_empty(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-empty title and a body holding a character above U+0020."""
    return posts.filter(valid_post(F.col("title"), F.col("selftext")))


def valid_post_rows(log: DataFrame) -> DataFrame:
    """Valid posts of every log row, copies not removed (for operators that dedup later)."""
    return posts_filter_empty(post_rows(log))


def post_tokens(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per (post, distinct lowercase token), carrying ``keep`` columns along."""
    tokens = posts.select(
        *POST_KEY,
        *keep,
        F.explode(token_set(F.col("title"), F.col("selftext"))).alias("token"),
    )
    return tokens.filter(F.col("token") != "")


def posts_tokenize(log: DataFrame) -> DataFrame:
    """Distinct tokens of each valid post: fetch_id, post_pos, token."""
    return post_tokens(valid_post_rows(log)).dropDuplicates([*POST_KEY, "token"])


def post_lengths(log: DataFrame) -> DataFrame:
    """Per valid post: UTF-16 lengths of title and body, their sum and the token count."""
    rows = valid_post_rows(log).select(
        *POST_KEY,
        utf16_length(F.col("title")).alias("title_chars"),
        utf16_length(F.col("selftext")).alias("selftext_chars"),
        token_count(F.col("title"), F.col("selftext")).cast("bigint").alias("tokens"),
    )
    return rows.dropDuplicates(POST_KEY).select(
        *POST_KEY,
        "title_chars",
        "selftext_chars",
        (F.col("title_chars") + F.col("selftext_chars")).alias("chars"),
        "tokens",
    )


def fetch_counters(log: DataFrame) -> DataFrame:
    """Parse counters of every log row, computed inside the row (copies repeat).

    The children array is examined with higher-order functions, so nothing is
    exploded. Columns: fetch_id, feed_url, fetched_at, received_at, http_status,
    error, has_body, is_listing, children, posts_parsed, posts_valid, valid_chars,
    invalid_posts.
    """
    kids = listing_children(F.col("body"))

    def assess(c: Column) -> Column:
        title, selftext = json_text(c, TITLE), json_text(c, SELFTEXT)
        post = is_post_child(c)
        ok = post & valid_post(title, selftext)
        chars = F.when(ok, utf16_length(title) + utf16_length(selftext)).otherwise(F.lit(0).cast("bigint"))
        return F.struct(post.alias("post"), ok.alias("ok"), chars.alias("chars"))

    assessed = log.select(
        "fetch_id",
        "feed_url",
        "fetched_at",
        "received_at",
        "http_status",
        "error",
        F.col("body").isNotNull().alias("has_body"),
        F.transform(kids, assess).alias("assessed"),
    )
    j = F.col("assessed")
    summary = assessed.select(
        "fetch_id",
        "feed_url",
        "fetched_at",
        "received_at",
        "http_status",
        "error",
        "has_body",
        j.isNotNull().alias("is_listing"),
        F.coalesce(F.size(j), F.lit(0)).cast("bigint").alias("children"),
        F.coalesce(F.size(F.filter(j, lambda x: x["post"])), F.lit(0)).cast("bigint").alias("posts_parsed"),
        F.coalesce(F.size(F.filter(j, lambda x: x["ok"])), F.lit(0)).cast("bigint").alias("posts_valid"),
        F.coalesce(
            F.aggregate(j, F.lit(0).cast("bigint"), lambda acc, x: acc + x["chars"]), F.lit(0).cast("bigint")
        ).alias("valid_chars"),
    )
    return summary.withColumn("invalid_posts", F.col("children") - F.col("posts_parsed"))


def fetch_summary(log: DataFrame) -> DataFrame:
    """One row per distinct fetch with its parse counters; copies are removed on these
    narrow rows, never on the bodies."""
    # Deduplicating on the key (not on whole rows) lets queries that use only some
    # counters prune the other columns from the scan.
    return fetch_counters(log).dropDuplicates(["fetch_id"])


def parsed_responses(log: DataFrame) -> DataFrame:
    """Everything later steps need of each fetch, from one parse of its body.

    Columns: fetch_id, feed_url, has_body, is_listing, posts_parsed, posts_valid, valid_chars, rejected
    (positions of children that are no posts), posts (the valid ones: post_pos, title, selftext).
    ``log`` holds each fetch once. Stored by column, each step reads only what it uses.
    """

    def assess(child: Column, position: Column) -> Column:
        title, selftext = json_text(child, TITLE), json_text(child, SELFTEXT)
        post = is_post_child(child)
        return F.struct(
            position.alias("post_pos"), title.alias("title"), selftext.alias("selftext"),
            post.alias("post"), (post & valid_post(title, selftext)).alias("valid"),
        )

    opened = log.select(
        "fetch_id", "feed_url", F.col("body").isNotNull().alias("has_body"), F.transform(listing_children(F.col("body")), assess).alias("kids")
    )
    text = lambda k: F.struct(k["post_pos"].alias("post_pos"), k["title"].alias("title"), k["selftext"].alias("selftext"))
    sorted_out = opened.select(
        "fetch_id",
        "feed_url",
        "has_body",
        F.col("kids").isNotNull().alias("is_listing"),
        F.size("kids").alias("children"),
        F.transform(F.filter("kids", lambda k: ~k["post"]), lambda k: k["post_pos"]).alias("rejected"),
        F.transform(F.filter("kids", lambda k: k["valid"]), text).alias("posts"),
    )
    none = F.lit(0).cast("bigint")
    length = lambda total, post: total + utf16_length(post["title"]) + utf16_length(post["selftext"])
    return sorted_out.select(
        "fetch_id",
        "feed_url",
        "has_body",
        "is_listing",
        F.coalesce(F.col("children") - F.size("rejected"), none).alias("posts_parsed"),
        F.coalesce(F.size("posts"), none).cast("bigint").alias("posts_valid"),
        F.coalesce(F.aggregate("posts", none, length), none).alias("valid_chars"),
        "rejected",
        "posts",
    )


def response_posts(responses: DataFrame) -> DataFrame:
    """The valid posts of parsed responses: fetch_id, feed_url, post_pos, title, selftext."""
    return responses.select("fetch_id", "feed_url", F.inline("posts"))
