"""Matching dictionary names against post tokens, and everything counted from the matches.

A mention is one (valid post, dictionary line) pair where the lowercased name equals
one of the post's tokens. An entity's count is therefore matching posts times
matching dictionary lines: a repeated line counts twice, a name under two types
counts under both, and two spellings of a name are two entities.

The join is an equi-join of tokens against lowercased names. The dictionary side is
broadcast after its size is checked, so matching is a hash lookup per token inside
the scan's stage; counting then shuffles only (type, name) partial counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.sizing import broadcast_when, is_small
from feedlens.functions.text import TOKEN_SEPARATORS, lowercase
from feedlens.operators.posts import POST_KEY, post_tokens
from feedlens.plans.storage import stage

ENTITY = ["entity_type", "entity_name"]
MENTION_KEY = [*POST_KEY, "line_id"]


def match_keys(dictionary: DataFrame) -> DataFrame:
    """Dictionary line ids with their match key; names holding white space can never match."""
    key = lowercase(F.col("entity_name"))
    return dictionary.select("line_id", key.alias("name_key")).filter(~F.col("name_key").rlike(TOKEN_SEPARATORS))


def detect(valid_posts: DataFrame, dictionary: DataFrame, *keep: str, small: bool | None = None) -> DataFrame:
    """Matching (post, dictionary line) ids of every input row; copies of a post repeat.

    Only ids travel: the token join emits (fetch_id, post_pos, ``keep``..., line_id),
    and names are attached after aggregation. ``small`` is the outcome of a size check
    on the dictionary, made here when not given.
    """
    tokens = post_tokens(valid_posts, *keep)
    keys = match_keys(dictionary)
    keys = broadcast_when(keys, is_small(dictionary) if small is None else small)
    return tokens.join(keys, tokens["token"] == keys["name_key"], "inner").select(*POST_KEY, *keep, "line_id")


def mention_ids(valid_posts: DataFrame, dictionary: DataFrame, *keep: str, small: bool | None = None) -> DataFrame:
    """Distinct mentions as ids. ``keep`` columns must be fixed per post (feed, fetch time,
    post id), so removing identical rows removes exactly the repeated deliveries; the
    aggregation runs on fixed-width keys and combines map-side."""
    return detect(valid_posts, dictionary, *keep, small=small).distinct()


def with_names(df: DataFrame, dictionary: DataFrame, small: bool | None = None) -> DataFrame:
    """Attach entity_type and entity_name to rows keyed by line_id."""
    names = dictionary.select("line_id", *ENTITY)
    return df.join(broadcast_when(names, is_small(dictionary) if small is None else small), "line_id")


def entities_detect(valid_posts: DataFrame, dictionary: DataFrame, *keep: str, small: bool | None = None) -> DataFrame:
    """One row per (valid post, matching dictionary line), repeated deliveries removed.

    Columns: fetch_id, post_pos, ``keep``..., line_id, entity_type, entity_name.
    """
    if small is None:
        small = is_small(dictionary)
    ids = mention_ids(valid_posts, dictionary, *keep, small=small)
    return with_names(ids, dictionary, small).select(*POST_KEY, *keep, "line_id", *ENTITY)


def count_mentions(ids: DataFrame, dictionary: DataFrame, *keys: str, small: bool | None = None) -> DataFrame:
    """Mentions per (keys..., entity_type, entity_name) from distinct mention ids.

    Counting runs per (keys, line_id) on fixed-width keys; names are joined to that
    much smaller result, and lines sharing a name are summed last.
    """
    per_line = ids.groupBy(*keys, "line_id").agg(F.count("*").alias("n"))
    named = with_names(per_line, dictionary, small)
    return named.groupBy(*keys, *ENTITY).agg(F.sum("n").cast("bigint").alias("mentions"))


def entity_counts(mentions: DataFrame) -> DataFrame:
    """Mentions per (entity_type, entity_name) from named mention rows."""
    return mentions.groupBy(*ENTITY).agg(F.count("*").alias("mentions"))


def entity_type_counts(counts: DataFrame) -> DataFrame:
    """Mentions per observed type plus a ``total`` row, which exists (as 0) on empty input."""
    per_type = counts.groupBy("entity_type").agg(F.sum("mentions").cast("bigint").alias("mentions"))
    total = counts.agg(F.coalesce(F.sum("mentions"), F.lit(0)).cast("bigint").alias("mentions")).select(
        F.lit("total").alias("entity_type"), "mentions"
    )
    return per_type.unionByName(total)


def entity_type_summary(counts: DataFrame, kinds: DataFrame) -> DataFrame:
    """The total (type_order 0), then every type in report order with zeros filled in."""
    per_type = counts.groupBy("entity_type").agg(F.sum("mentions").cast("bigint").alias("mentions"))
    types = kinds.select(F.col("report_order").alias("type_order"), "entity_type")
    rows = types.join(per_type, "entity_type", "left").select(
        "type_order", "entity_type", F.coalesce(F.col("mentions"), F.lit(0)).cast("bigint").alias("mentions")
    )
    total = counts.agg(F.coalesce(F.sum("mentions"), F.lit(0)).cast("bigint").alias("mentions")).select(
        F.lit(0).alias("type_order"), F.lit("total").alias("entity_type"), "mentions"
    )
    return total.unionByName(rows)


def report_order(count_col: str = "mentions", *names: str) -> list[Column]:
    """Count descending, then the given columns ascending (code point order)."""
    return [F.col(count_col).desc(), *[F.col(n).asc() for n in names]]


def entity_ranking(counts: DataFrame) -> DataFrame:
    """All counts numbered 1..n by mentions desc, type, name.

    The entity set is bounded by the dictionary's size, so one ordered window over it
    is small.
    """
    w = Window.orderBy(*report_order("mentions", *ENTITY))
    return counts.select(F.row_number().over(w).alias("rank_no"), *ENTITY, "mentions")


def top_k(df: DataFrame, k: int, order: list[Column], columns: list[str]) -> DataFrame:
    """First ``k`` rows in ``order`` numbered 1..k; ties at the cut are cut.

    Planned as a per-partition top-k merged into one (``TakeOrderedAndProject``),
    so only k rows per partition move, whatever the input size.
    """
    if k is None:
        raise ValueError("k must be given")
    if k <= 0:
        raise ValueError(f"k must be a positive integer, got {k}")
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank_no"), *columns)


def entity_top_k(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned entities in report order."""
    return top_k(counts, k, report_order("mentions", *ENTITY), [*ENTITY, "mentions"])


def entity_labels(counts: DataFrame) -> DataFrame:
    """Counts with the report's display strings."""
    t, x, n = F.col("entity_type"), F.col("entity_name"), F.col("mentions").cast("string")
    short = F.concat(F.lit("["), t, F.lit("] "), x)
    return counts.select(
        *ENTITY,
        "mentions",
        short.alias("short_label"),
        F.concat(short, F.lit(": "), n, F.lit(" apariciones")).alias("report_label"),
        F.concat(F.lit("[Type="), t, F.lit("] "), x, F.lit(": "), n, F.lit(" apariciones")).alias("full_label"),
    )


def distinct_dictionary(dictionary: DataFrame) -> DataFrame:
    """One line per distinct (entity_type, entity_name), keeping the smallest line_id."""
    return dictionary.groupBy(*ENTITY).agg(F.min("line_id").alias("line_id"))


def top_k_per(df: DataFrame, k: int, group: str, order: list[Column], columns: list[str]) -> DataFrame:
    """The first ``k`` rows of each ``group`` value in ``order``, numbered 1..k."""
    if k <= 0:
        raise ValueError(f"k must be a positive integer, got {k}")
    w = Window.partitionBy(group).orderBy(*order)
    return df.select(group, F.row_number().over(w).alias("rank_no"), *columns).filter(F.col("rank_no") <= k)


def entity_share_by_type(counts: DataFrame) -> DataFrame:
    """Each entity's share of its type's mentions."""
    per_type = counts.groupBy("entity_type").agg(F.sum("mentions").cast("bigint").alias("type_mentions"))
    return counts.join(per_type, "entity_type").select(
        *ENTITY, "mentions", "type_mentions", (F.col("mentions") / F.col("type_mentions")).alias("share")
    )


def entity_type_rollup(summary: DataFrame, kinds: DataFrame) -> DataFrame:
    """Own mentions per type, and mentions including every descendant type.

    The ancestor closure of the (small) type table is built by repeated self-joins,
    one per hierarchy level, until no new pair appears; a cycle therefore ends too.
    """
    own = summary.filter(F.col("type_order") > 0).select("entity_type", F.col("mentions").alias("own"))
    edges = kinds.select(F.col("entity_type").alias("child"), F.col("parent_type").alias("ancestor"))
    closure = kinds.select(F.col("entity_type").alias("child"), F.col("entity_type").alias("ancestor"))
    frontier = edges.filter(F.col("ancestor").isNotNull())
    while not frontier.isEmpty():
        closure = closure.unionByName(frontier)
        # Each level is stored, so the plan grows by one small table a level.
        frontier = stage(
            frontier.alias("f")
            .join(edges.alias("e"), F.col("f.ancestor") == F.col("e.child"))
            .filter(F.col("e.ancestor").isNotNull())
            .select(F.col("f.child").alias("child"), F.col("e.ancestor").alias("ancestor"))
            .join(closure, ["child", "ancestor"], "left_anti")
            .distinct(),
            "type-levels",
        )
    closure = closure.distinct()
    rolled = (
        closure.join(own.withColumnRenamed("entity_type", "child"), "child")
        .groupBy("ancestor")
        .agg(F.sum("own").cast("bigint").alias("rollup_mentions"))
        .withColumnRenamed("ancestor", "entity_type")
    )
    return own.join(rolled, "entity_type", "left").select(
        "entity_type",
        F.col("own").cast("bigint").alias("own_mentions"),
        F.coalesce(F.col("rollup_mentions"), F.lit(0)).cast("bigint").alias("rollup_mentions"),
    )


def post_entities(mentions: DataFrame) -> DataFrame:
    """Per post: its distinct entities sorted by (type, name), and its mention count."""
    return mentions.groupBy(*POST_KEY).agg(
        F.array_sort(F.collect_set(F.struct(*ENTITY))).alias("entities"),
        F.count("*").alias("matches"),
    )


def entity_post_index(mentions: DataFrame) -> DataFrame:
    """Per entity: the distinct posts mentioning it, sorted by (fetch_id, post_pos)."""
    posts = mentions.select(*ENTITY, *POST_KEY).distinct()
    return posts.groupBy(*ENTITY).agg(
        F.count("*").alias("n_posts"),
        F.array_sort(F.collect_list(F.struct(*POST_KEY))).alias("posts"),
    )


def entity_ids(dictionary: DataFrame) -> DataFrame:
    """line_id -> entity_id, where an entity's id is the smallest line_id of its (type, name)."""
    ids = dictionary.groupBy(*ENTITY).agg(F.min("line_id").alias("entity_id"))
    return dictionary.join(ids, ENTITY).select("line_id", "entity_id", *ENTITY)


def _pair_counts(ids: DataFrame, lines: DataFrame) -> DataFrame:
    """(a, b, posts) over integer entity ids, a < b, from distinct mention ids."""
    per_post = ids.join(lines.select("line_id", "entity_id"), "line_id").select(*POST_KEY, "entity_id").distinct()
    sets = per_post.groupBy(*POST_KEY).agg(F.array_sort(F.collect_list("entity_id")).alias("es"))
    firsts = sets.filter(F.size("es") > 1).select("es", F.posexplode("es").alias("i", "a"))
    pairs = firsts.select("a", F.explode(F.slice("es", F.col("i") + 2, F.size("es") - F.col("i") - 1)).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("posts"))


def _named_pairs(counted: DataFrame, lines: DataFrame, small: bool) -> DataFrame:
    names = broadcast_when(lines.select("entity_id", *ENTITY).distinct(), small)
    left = names.select(F.col("entity_id").alias("a"), F.struct(*ENTITY).alias("ea"))
    right = names.select(F.col("entity_id").alias("b"), F.struct(*ENTITY).alias("eb"))
    named = counted.join(left, "a").join(right, "b")
    first, second = F.least("ea", "eb"), F.greatest("ea", "eb")
    return named.select(
        first["entity_type"].alias("type_a"),
        first["entity_name"].alias("name_a"),
        second["entity_type"].alias("type_b"),
        second["entity_name"].alias("name_b"),
        "posts",
    )


def entity_cooccurrence(ids: DataFrame, dictionary: DataFrame, small: bool | None = None) -> DataFrame:
    """Unordered pairs of distinct entities mentioned in the same post, with post counts.

    Input: distinct mention ids (fetch_id, post_pos, line_id). Lines map to integer
    entity ids, each post's distinct entity ids are gathered into one sorted array
    (one row per post), and every element is paired with the elements after it -
    a position-aware explode, then an explode of the array's tail, all generated
    code. A post's pairs are bounded by the square of its distinct entities, which
    the dictionary and the post's length bound. Pairs are counted on integer keys
    with map-side partial aggregation; names are attached to the counted pairs, and
    each pair is written with the smaller (entity_type, entity_name) first.
    """
    if small is None:
        small = is_small(dictionary)
    lines = broadcast_when(entity_ids(dictionary), small)
    return _named_pairs(_pair_counts(ids, lines), lines, small)


def entity_cooccurrence_top_k_from_ids(
    ids: DataFrame,
    dictionary: DataFrame,
    k: int = 100,
    small: bool | None = None,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The k most frequent pairs, naming only the pairs that can reach the top k.

    The k-th largest count over the integer-keyed counts is a lower bound for every
    pair of the result, ties included; only pairs at or above it get names,
    ordering and the cut. ``materialize`` (for example a checkpoint) stores the counts
    once, so the bound and the result read them instead of counting twice.
    """
    if k <= 0:
        raise ValueError(f"k must be a positive integer, got {k}")
    if small is None:
        small = is_small(dictionary)
    lines = broadcast_when(entity_ids(dictionary), small)
    counted = _pair_counts(ids, lines)
    if materialize is not None:
        counted = materialize(counted)
    kth = counted.select("posts").orderBy(F.col("posts").desc()).limit(k).agg(F.min("posts")).scalar()
    contenders = counted.filter(F.col("posts") >= F.coalesce(kth, F.lit(0)))
    return entity_cooccurrence_top_k(_named_pairs(contenders, lines, small), k)


PAIR = ["type_a", "name_a", "type_b", "name_b"]


def entity_cooccurrence_top_k(pairs: DataFrame, k: int = 100) -> DataFrame:
    return top_k(pairs, k, report_order("posts", *PAIR), [*PAIR, "posts"])


def entity_trending(daily: DataFrame, last_day: Column, window: int = 7, factor: float = 2.0) -> DataFrame:
    """Entities mentioned on ``last_day`` at least ``factor`` times their trailing mean.

    The trailing mean is over the ``window`` days before ``last_day``, days without
    mentions counting 0; an entity new on the last day has a mean of 0 and trends
    whenever it is mentioned. Aggregates per entity over its daily counts only.
    """
    start = F.date_sub(last_day, window)
    recent = daily.filter((F.col("fetch_date") >= start) & (F.col("fetch_date") <= last_day))
    per = recent.groupBy(*ENTITY).agg(
        F.coalesce(F.sum(F.when(F.col("fetch_date") == last_day, F.col("mentions"))), F.lit(0))
        .cast("bigint")
        .alias("last_day_mentions"),
        (F.coalesce(F.sum(F.when(F.col("fetch_date") < last_day, F.col("mentions"))), F.lit(0)) / F.lit(window))
        .alias("trailing_mean"),
    )
    return per.filter(
        (F.col("last_day_mentions") > 0) & (F.col("last_day_mentions") >= F.lit(factor) * F.col("trailing_mean"))
    ).select(*ENTITY, "last_day_mentions", "trailing_mean", F.date_add(start, window).alias("fetch_date"))
