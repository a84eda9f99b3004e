"""One function per named query: ``(spark, tables_dir) -> DataFrame``.

Each reads the input tables from ``tables_dir`` and returns an unevaluated
DataFrame; callers decide whether to collect, show or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import annotations as an
from feedlens.operators import approx as ap
from feedlens.operators import crawl_plan as cp
from feedlens.operators import dictionary_change as dch
from feedlens.operators import dictionary_quality as dq
from feedlens.operators import disambiguation as dis
from feedlens.operators import entities as ent
from feedlens.operators import gaps
from feedlens.operators import graph as gr
from feedlens.operators import issues as iss
from feedlens.operators import learn as ln
from feedlens.operators import posts as po
from feedlens.operators import profiles as pf
from feedlens.operators import resolve as rs
from feedlens.operators import stats as st
from feedlens.operators import tokens as tk
from feedlens.plans import jobs
from feedlens.plans.inputs import FeedInputs
from feedlens.plans.storage import cut_lineage, scratch_path
from feedlens.plans.upserts import upsert_history
from feedlens.sources import dictionary as dic


# ---- posts -------------------------------------------------------------------------


def posts_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post of each fetch (copies of a delivery removed); bad children skipped."""
    return po.post_rows(FeedInputs(spark, tables_dir).log).select(*po.POST_COLUMNS)


def posts_filter_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed posts with a non-empty title and a body that is not blank."""
    return FeedInputs(spark, tables_dir).valid_rows.select(*po.POST_COLUMNS)


def posts_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lowercase tokens of each valid post."""
    return po.post_tokens(FeedInputs(spark, tables_dir).valid_rows)


def post_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid post: UTF-16 lengths of title and body, their sum, and its token count."""
    return po.post_lengths(FeedInputs(spark, tables_dir).log)


def post_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts per power-of-two length bucket."""
    return st.post_length_histogram(po.post_lengths(FeedInputs(spark, tables_dir).log))


# ---- dictionary ----------------------------------------------------------------------


def dictionary_scan(spark: SparkSession, tables_dir: str, dir_name: str = dic.DEFAULT_DIR) -> DataFrame:
    """Trimmed word-list names of one directory, comments and blank lines dropped."""
    return dic.dictionary_scan(FeedInputs(spark, tables_dir).lines, dir_name)


def dictionary_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned names of the default directory with their entity type and parent type."""
    t = FeedInputs(spark, tables_dir)
    return dic.dictionary_tag(dic.dictionary_scan(t.lines), t.kinds, t.kinds_small)


def dictionary_union(spark: SparkSession, tables_dir: str, dir_name: str = dic.DEFAULT_DIR) -> DataFrame:
    """The dictionary: tagged names of the word-list files that entity types claim."""
    return FeedInputs(spark, tables_dir, dir_name).dictionary


def dictionary_load_issues(spark: SparkSession, tables_dir: str, dir_name: str = dic.DEFAULT_DIR) -> DataFrame:
    """Word-list files that could not be loaded from a directory (missing files or directory)."""
    t = FeedInputs(spark, tables_dir, dir_name)
    return dic.dictionary_load_issues(t.lines, t.kinds, dir_name)


# ---- entities --------------------------------------------------------------------------


def entities_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (valid post, dictionary line) whose name is one of the post's tokens."""
    return FeedInputs(spark, tables_dir).mentions()


def entity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per (entity_type, entity_name) over all valid posts."""
    return FeedInputs(spark, tables_dir).counts


def entity_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per observed entity type plus a grand total."""
    return ent.entity_type_counts(FeedInputs(spark, tables_dir).counts)


def entity_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The total, then every entity type in report order with zeros filled in."""
    t = FeedInputs(spark, tables_dir)
    return ent.entity_type_summary(t.counts, t.kinds)


def entity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All entity counts numbered by mentions descending, then type, then name."""
    return ent.entity_ranking(FeedInputs(spark, tables_dir).counts)


def entity_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most mentioned entities in report order; ties at the cut are cut."""
    return ent.entity_top_k(FeedInputs(spark, tables_dir).counts, k)


def entity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity counts with the report's display strings."""
    return ent.entity_labels(FeedInputs(spark, tables_dir).counts)


def entity_counts_dedup_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity counts after keeping one dictionary line per (type, exact name)."""
    t = FeedInputs(spark, tables_dir)
    return t.count_by(dictionary=ent.distinct_dictionary(t.dictionary))


def entity_counts_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per feed URL and entity."""
    return FeedInputs(spark, tables_dir).count_by("feed_url")


def entity_top_k_by_feed(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most mentioned entities of each feed URL."""
    by_feed = entity_counts_by_feed(spark, tables_dir)
    return ent.top_k_per(
        by_feed, k, "feed_url", ent.report_order("mentions", *ent.ENTITY), [*ent.ENTITY, "mentions"]
    )


def entity_type_counts_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per entity type for each feed with valid posts, all types listed."""
    t = FeedInputs(spark, tables_dir)
    feeds = st.avg_post_length_by_feed(t.summary).select("feed_url")
    per = t.count_by("feed_url").groupBy("feed_url", "entity_type").agg(F.sum("mentions").alias("mentions"))
    # Every feed gets every type: the type names come from a scalar subquery over the
    # small type table, exploded per feed row.
    all_types = t.kinds.select(F.collect_list("entity_type")).scalar()
    grid = feeds.select("feed_url", F.explode(all_types).alias("entity_type"))
    return grid.join(per, ["feed_url", "entity_type"], "left").select(
        "feed_url", "entity_type", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions")
    )


def feed_entity_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the share of valid posts that mention at least one entity."""
    t = FeedInputs(spark, tables_dir)
    valid = st.avg_post_length_by_feed(t.summary).select("feed_url", "valid_posts")
    hit = (
        t.mention_ids("feed_url")
        .select("feed_url", *po.POST_KEY)
        .distinct()
        .groupBy("feed_url")
        .agg(F.count("*").alias("posts_with_entity"))
    )
    return valid.join(hit, "feed_url", "left").select(
        "feed_url",
        "valid_posts",
        F.coalesce("posts_with_entity", F.lit(0)).cast("bigint").alias("posts_with_entity"),
        (F.coalesce("posts_with_entity", F.lit(0)) / F.col("valid_posts")).alias("share"),
    )


def entity_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per UTC day of fetch and entity."""
    t = FeedInputs(spark, tables_dir)
    ids = t.mention_ids("fetched_at").select(*po.POST_KEY, "line_id", st.utc_date(F.col("fetched_at")).alias("fetch_date"))
    return ent.count_mentions(ids, t.dictionary, "fetch_date", small=t.dictionary_small)


def entity_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each entity was first and last mentioned, and on how many days."""
    t = FeedInputs(spark, tables_dir)
    days = t.mention_ids("fetched_at").groupBy("line_id", st.utc_date(F.col("fetched_at")).alias("day")).agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
    )
    named = ent.with_names(days, t.dictionary, t.dictionary_small)
    return named.groupBy(*ent.ENTITY).agg(
        F.min("first").alias("first_seen_at"),
        F.max("last").alias("last_seen_at"),
        F.count_distinct("day").alias("days_seen"),
    )


def entity_share_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's share of its type's mentions."""
    return ent.entity_share_by_type(FeedInputs(spark, tables_dir).counts)


def entity_type_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per type, own and including descendant types."""
    t = FeedInputs(spark, tables_dir)
    return ent.entity_type_rollup(ent.entity_type_summary(t.counts, t.kinds), t.kinds)


def post_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid post, its distinct entities and its number of mentions."""
    return ent.post_entities(FeedInputs(spark, tables_dir).mentions())


def entity_post_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, the sorted posts that mention it."""
    return ent.entity_post_index(FeedInputs(spark, tables_dir).mentions())


def entity_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of entities mentioned in the same post, with the number of posts."""
    t = FeedInputs(spark, tables_dir)
    return ent.entity_cooccurrence(t.mention_ids(), t.dictionary, t.dictionary_small)


def entity_cooccurrence_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k entity pairs found together in the most posts."""
    t = FeedInputs(spark, tables_dir)
    return ent.entity_cooccurrence_top_k_from_ids(
        t.mention_ids(), t.dictionary, k, t.dictionary_small, materialize=cut_lineage
    )


# ---- statistics ------------------------------------------------------------------------


def feed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched and failed fetches in the log."""
    return st.feed_stats(FeedInputs(spark, tables_dir).summary)


def post_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed posts and posts dropped by the emptiness filter."""
    return st.post_stats(FeedInputs(spark, tables_dir).summary)


def avg_post_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer mean UTF-16 length of valid posts."""
    return st.avg_post_length(FeedInputs(spark, tables_dir).summary)


def processing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-figure processing report over the whole log."""
    return st.processing_stats(FeedInputs(spark, tables_dir).summary)


def avg_post_length_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts and their integer mean length per feed URL."""
    return st.avg_post_length_by_feed(FeedInputs(spark, tables_dir).summary)


def fetch_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: log rows, distinct fetches, copies, late and failed fetches, bad bodies."""
    t = FeedInputs(spark, tables_dir)
    return st.fetch_log_quality(t.deliveries, t.summary)


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed URL: attempts, failures, unusable bodies, posts parsed and kept, last success."""
    return st.feed_health(FeedInputs(spark, tables_dir).summary)


def feeds_failing_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feeds whose latest fetch failed, with their current failure streak."""
    return st.feeds_failing_latest(FeedInputs(spark, tables_dir).summary)


# ---- subscriptions -----------------------------------------------------------------------


def subscriptions_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all uploads into a new history: from when until when each list named each feed."""
    return upsert_history(FeedInputs(spark, tables_dir).subscription_files, scratch_path(spark, "history"))


def processing_stats_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processing report per subscription list over its resolved feeds."""
    t = FeedInputs(spark, tables_dir)
    resolved, chosen = jobs.resolved_fetches(t.subscription_files, t.log)
    return jobs.processing_stats_by_file(resolved, po.fetch_counters(chosen))


def feed_entity_report(spark: SparkSession, tables_dir: str, dir_name: str = dic.DEFAULT_DIR, k: int = 10) -> DataFrame:
    """Run the whole job per subscription list, with all its tables; return each list's top-k entities."""
    return jobs.run_feed_entity_report(spark, tables_dir, scratch_path(spark, "feed-report"), dir_name, k)


def entity_report(spark: SparkSession, tables_dir: str, dir_name: str = dic.DEFAULT_DIR, k: int | None = 10) -> DataFrame:
    """The counting job's main table: the top-k ranking, or all of it where ``k`` is None
    (``run_entity_report`` writes the rest)."""
    counts = FeedInputs(spark, tables_dir, dir_name).counts
    return ent.entity_ranking(counts) if k is None else ent.entity_top_k(counts, k)


def posts_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log's valid posts, issues and statistics; return the posts with their string id."""
    return jobs.run_posts_ingest(spark, tables_dir, scratch_path(spark, "ingest"))


def posts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the log into a new table of posts: per post id, the newest copy and the number of copies."""
    return jobs.run_posts_merge(spark, tables_dir, scratch_path(spark, "merged-posts"))


def post_edit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post id: copies, distinct texts, first and last sighting, current text's start."""
    return jobs.post_edit_history(FeedInputs(spark, tables_dir).log)


def dictionary_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary entries that repeat, split by case, span types or can never match."""
    return dq.dictionary_issues(FeedInputs(spark, tables_dir).dictionary)


def entity_disambiguation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest meaning of each ambiguous name in the posts, by the words near it."""
    t = FeedInputs(spark, tables_dir)
    return dis.entity_disambiguation(t.valid_rows, t.dictionary)


def dictionary_change_impact(
    spark: SparkSession, tables_dir: str, old_dir: str = "partial", new_dir: str = dic.DEFAULT_DIR
) -> DataFrame:
    """Entities whose mentions would change if ``new_dir`` replaced ``old_dir``, from what to what."""
    old, new = FeedInputs(spark, tables_dir, old_dir), FeedInputs(spark, tables_dir, new_dir)
    return dch.change_impact(new.valid_rows, old.dictionary, new.dictionary, new.dictionary_small)


def entity_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole-word occurrence of a dictionary name in the running text of the posts."""
    t = FeedInputs(spark, tables_dir)
    return an.entity_annotations(t.valid_rows, t.dictionary)


def report_run_issues(spark: SparkSession, tables_dir: str, runs: DataFrame) -> DataFrame:
    """Do all ``runs`` (list_name, dir_name) with their tables; return all that stopped or spoiled one."""
    return jobs.run_reports(spark, tables_dir, runs, scratch_path(spark, "runs"))


# ---- tokens and approximate aggregates ------------------------------------------------------


def token_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts containing each token."""
    return tk.token_document_frequency(posts_tokenize(spark, tables_dir))


def token_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k tokens found in the most valid posts."""
    return tk.token_top_k(token_document_frequency(spark, tables_dir), k)


def entity_candidates(spark: SparkSession, tables_dir: str, min_posts: int = 10) -> DataFrame:
    """Frequent capitalized words that no dictionary name matches."""
    t = FeedInputs(spark, tables_dir)
    return tk.entity_candidates(t.valid_rows, t.dictionary, min_posts, t.dictionary_small)


def distinct_tokens_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct tokens over all valid posts."""
    return ap.distinct_tokens_approx(po.post_tokens(FeedInputs(spark, tables_dir).valid_rows))


def post_length_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid-post length."""
    return ap.post_length_quantiles_approx(po.post_lengths(FeedInputs(spark, tables_dir).log))


def entity_heavy_hitters_approx(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most mentioned entities with their counts."""
    return ap.entity_heavy_hitters_approx(FeedInputs(spark, tables_dir).counts, k)


def entity_distinct_posts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct post ids mentioning each entity."""
    t = FeedInputs(spark, tables_dir)
    ids = ent.detect(t.valid_rows, t.dictionary, "post_id", small=t.dictionary_small)
    return ap.entity_distinct_posts_approx(ent.with_names(ids, t.dictionary, t.dictionary_small))


def entity_counts_unique_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity counts over the newest copy of each post id."""
    t = FeedInputs(spark, tables_dir)
    current = po.posts_filter_empty(jobs.posts_merge(t.log))
    # Post ids are unique after the merge, so no copies remain to remove.
    ids = ent.detect(current, t.dictionary, small=t.dictionary_small)
    return ent.count_mentions(ids, t.dictionary, small=t.dictionary_small)


# ---- graph and learned operators -------------------------------------------------------------


def entity_components(spark: SparkSession, tables_dir: str, min_posts: int = 5) -> DataFrame:
    """Connected clusters of the co-occurrence graph (edges of at least min_posts posts)."""
    return gr.connected_components(entity_cooccurrence(spark, tables_dir), min_posts, materialize=cut_lineage)


def entity_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of entities on the weighted co-occurrence graph."""
    return gr.pagerank(entity_cooccurrence(spark, tables_dir), materialize=cut_lineage)


def entity_type_classifier(spark: SparkSession, tables_dir: str, min_posts: int = 10) -> DataFrame:
    """Types predicted for the dictionary candidates mined from the posts."""
    t = FeedInputs(spark, tables_dir)
    model = ln.train_type_classifier(t.dictionary)
    candidates = tk.entity_candidates(t.valid_rows, t.dictionary, min_posts, t.dictionary_small)
    return ln.predict_types(model, candidates, "token")


def entity_mention_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day mentions per entity, over the days the fetch log covers."""
    t = FeedInputs(spark, tables_dir)
    span = t.log.agg(
        st.utc_date(F.min("fetched_at")).alias("first_day"), st.utc_date(F.max("fetched_at")).alias("last_day")
    )
    first_day = span.select("first_day").scalar()
    last_day = span.select("last_day").scalar()
    return ln.mention_forecast(entity_counts_daily(spark, tables_dir), first_day, last_day)


# ---- over time ---------------------------------------------------------------------------------


def daily_report_backfill(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Write every past day's report: its k most mentioned entities, with their rank the day before."""
    return jobs.run_daily_report(spark, tables_dir, scratch_path(spark, "daily-report"), k=k)


def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that share no post with the feed's listing before: posts were probably missed."""
    return gaps.feed_gaps(FeedInputs(spark, tables_dir).log)


def post_profile_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and length of the posts of every range of days, from stored daily summaries."""
    summaries = jobs.run_daily_summaries(spark, tables_dir, scratch_path(spark, "profiles"))
    return pf.profile_by_range(summaries.read(spark))


# ---- monitoring ------------------------------------------------------------------------------


def feed_delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed URL and day: how late fetch-log rows arrived."""
    return st.feed_delivery_latency(FeedInputs(spark, tables_dir).summary)


def entity_trending(spark: SparkSession, tables_dir: str, window: int = 7, factor: float = 2.0) -> DataFrame:
    """Entities whose mentions on the log's last day reach ``factor`` times their trailing mean."""
    t = FeedInputs(spark, tables_dir)
    last_day = t.log.agg(st.utc_date(F.max("fetched_at")).alias("d")).select("d").scalar()
    return ent.entity_trending(entity_counts_daily(spark, tables_dir), last_day, window, factor)
