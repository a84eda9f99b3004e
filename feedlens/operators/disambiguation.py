"""What an ambiguous name means in a post, by the words around it.

A name is ambiguous where several entity types list it, or where a post writes it unlike every word
list (``gleam`` for ``Gleam``), so that it may be an ordinary word. The words near names that
only one type lists, written as listed, show what company each type keeps; the posts' words as a whole
show what company an ordinary word keeps. An ambiguous name gets the meaning whose company fits
the words near it best (naive Bayes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.sizing import broadcast_if_small, is_small
from feedlens.functions.text import lowercase, pieces, post_text
from feedlens.operators.posts import POST_KEY
from feedlens.plans.storage import stage

WORD = "word"
# How many words before and after a name count as near it.
REACH = 5
EDGE_SIGNS = r"^[\p{P}\p{S}&&[^+#]]+|[\p{P}\p{S}&&[^+#]]+$"


def name_meanings(dictionary: DataFrame) -> DataFrame:
    """Each name in lower case with its types and its spellings: key, types, spellings."""
    return dictionary.groupBy(lowercase(F.col("entity_name")).alias("key")).agg(
        F.collect_set("entity_type").alias("types"), F.collect_set("entity_name").alias("spellings")
    )


def named_places(valid_posts: DataFrame, dictionary: DataFrame, reach: int = REACH) -> DataFrame:
    """Every place where a post has a name, punctuation around it aside, with the words near it.

    Columns: fetch_id, post_pos, word_no (from 0), written, near, types, spellings.
    """
    words = F.transform(pieces(post_text(F.col("title"), F.col("selftext"))), lambda w: F.regexp_replace(w, EDGE_SIGNS, ""))
    posts = valid_posts.select(*POST_KEY, words.alias("words")).withColumn("low", F.transform("words", lowercase))

    placed = posts.select(*POST_KEY, "words", "low", F.posexplode("low").alias("word_no", "key"))
    at = F.col("word_no")
    before = F.slice("low", F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach)))
    place = [*POST_KEY, "word_no", F.col("words")[at].alias("written"), F.concat(before, F.slice("low", at + 2, reach)).alias("near")]
    names = name_meanings(dictionary)
    if is_small(names):
        # Few words are names, and only those need the words near them.
        found = placed.join(F.broadcast(names), "key").select(*place, "types", "spellings")
    else:
        # A shuffle must not carry the whole post with each of its words.
        found = placed.select("key", *place).join(names, "key").drop("key")
    # Each post is one row a place, so copies of a fetch fall together here.
    return found.dropDuplicates([*POST_KEY, "word_no"])


def company(places: DataFrame, valid_posts: DataFrame) -> DataFrame:
    """How often each word stands near each meaning: word, meaning, n."""
    certain = places.filter(F.size("types") == 1).filter(F.array_contains("spellings", F.col("written")))
    near = certain.select(F.element_at("types", 1).alias("meaning"), F.explode("near").alias("word"))
    text = pieces(lowercase(post_text(F.col("title"), F.col("selftext"))))
    every = valid_posts.select(F.lit(WORD).alias("meaning"), F.explode(text).alias("word"))
    every = every.select("meaning", F.regexp_replace("word", EDGE_SIGNS, "").alias("word"))
    return near.unionByName(every).filter("word != ''").groupBy("word", "meaning").agg(F.count("*").alias("n"))


def entity_disambiguation(valid_posts: DataFrame, dictionary: DataFrame, reach: int = REACH) -> DataFrame:
    """The likeliest meaning of every ambiguous name in the posts.

    Columns: fetch_id, post_pos, word_no (place among the post's words, from 0), written, meaning (an
    entity type, or ``word`` for an ordinary word, which only unlisted spellings can be), and margin
    (how much likelier than the next meaning, as a natural logarithm). Names of several words are
    not looked at. Without any words near it, a name takes the first of its meanings.
    """
    places = stage(named_places(valid_posts, dictionary, reach), "named-places")
    known = stage(company(places, valid_posts), "company")
    sums = known.groupBy("meaning").agg(F.sum("n").alias("total"))
    totals = sums.select(F.map_from_entries(F.collect_list(F.struct("meaning", "total")))).scalar()
    size = known.select(F.count_distinct("word")).scalar()
    by_word = known.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("meaning", "n"))).alias("seen"))
    listed = F.array_contains("spellings", F.col("written"))
    meanings = F.when(listed, F.col("types")).otherwise(F.array_append("types", WORD))
    place = [*POST_KEY, "word_no", "written"]
    unclear = places.select(*place, "near", F.array_sort(meanings).alias("meanings")).filter(F.size("meanings") > 1)
    words = unclear.select(*place, "meanings", F.explode_outer("near").alias("word")).join(broadcast_if_small(by_word), "word", "left")
    seen = lambda counts: F.coalesce(counts, F.lit(0).cast("long"))
    fit = F.log(seen(F.col("seen")[F.col("meaning")]) + 1) - F.log(seen(totals[F.col("meaning")]) + size)
    scored = (
        words.select(*place, "word", "seen", F.explode("meanings").alias("meaning"))
        .groupBy(*place, "meaning")
        .agg(F.sum(fit).alias("fit"))
    )
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("fit")).alias("misfit"), "meaning")))
    return scored.groupBy(*place).agg(ranked.alias("r")).select(
        *place, F.col("r")[0]["meaning"].alias("meaning"), (F.col("r")[1]["misfit"] - F.col("r")[0]["misfit"]).alias("margin")
    )
