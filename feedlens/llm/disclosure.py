"""Find personal data, and the words beside it that would still give it away.

Emails, IP addresses, card and phone numbers are found by pattern. Removing them is not
enough when the words around them point to the same person: the corpus tells how much a word
reveals. A word near a protected value discloses it by the share of the value's information
that the word carries: pointwise mutual information over the information of the value. Words
above a threshold are generalised to what they are, those close to certainty are removed,
wherever they stand: a nickname reveals a person also in a text without the address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.sizing import broadcast_if_small
from feedlens.plans.storage import stage

# Possessive repeats and the bound on where a match starts keep the search linear on long runs.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Characters on either side of a value from which the words that disclose it are learnt.
REACH = 80
# Different surroundings in which a word must stand by a value before it counts.
LEAST_CONTEXTS = 3
GENERALISE_FROM = 0.85
REMOVE_FROM = 0.95


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _spans(text: Column, pattern: str, valid) -> Column:
    """Start, end (exclusive, in code points) and value of each match that is ``valid``.

    What lies between the matches and the matches themselves add up to the positions.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    steps = F.zip_with(between, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), x["match"].alias("value"))
        spans = F.when(x["match"].isNotNull() & valid(x["match"]), F.concat(done["spans"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(spans, done["spans"]).alias("spans"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda done: done["spans"])


def personal_spans(text: Column) -> dict[str, Column]:
    """Arrays of (start, end, value) for each kind, leftmost and not overlapping within a kind.

    IP parts are at most 255; cards have 16 to 19 digits and a right check digit; phone numbers
    have 8 to 15 digits.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    card = lambda m: F.length(_digits(m)).between(16, 19) & F.call_function("luhn_check", _digits(m))
    phone = lambda m: F.length(_digits(m)).between(8, 15)
    return {
        "email": F.when(text.contains("@"), _spans(text, EMAIL, lambda m: F.lit(True))).otherwise(none),
        "ip": F.when(text.rlike(IP), _spans(text, IP, lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))).otherwise(none),
        "card": F.when(text.rlike("[0-9]"), _spans(text, CARD, card)).otherwise(none),
        "phone": F.when(text.contains("+"), _spans(text, PHONE, phone)).otherwise(none),
    }


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its spans: doc_id, text_id, one array for each kind,
    and ``contexts``: the text around each value. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.xxhash64("text").alias("text_id"), *[c.alias(k) for k, c in personal_spans(F.col("text")).items()]
    )

    def context(span: Column) -> Column:
        start = F.greatest(span["start"] - REACH, F.lit(0))
        # A space stands for the start or end of the text, so that words there count as whole.
        first = F.when(start == 0, " ").otherwise("")
        last = F.when(span["end"] + REACH >= F.length("text"), " ").otherwise("")
        return F.struct(
            F.lower(span["value"]).alias("value"),
            F.concat(first, F.substring(F.col("text"), start + 1, span["start"] - start)).alias("before"),
            F.concat(F.substring(F.col("text"), span["end"] + 1, F.lit(REACH)), last).alias("after"),
        )

    return found.withColumn("contexts", F.transform(F.concat(*KINDS), context)).drop("text")


def plain_word(word: Column) -> Column:
    return F.lower(F.regexp_replace(word, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))


def disclosing_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """All words of ``docs`` that give away a value: doc_id, text_id, start, end, word, disclosure.

    Which words do is learnt beside the values. Counts cover all of ``docs``. Repeated surroundings count once, so copies of a document
    do not make its words look telling.
    """
    around = found.select(F.explode("contexts").alias("c")).select(
        "c.value", F.xxhash64("c.before", "c.after").alias("context"), F.explode(F.array("c.before", "c.after")).alias("side")
    )
    # Whole words only: what touches the edge of the reach or the value itself is left out.
    words = F.filter(_spans(F.col("side"), r"\S+", lambda m: F.lit(True)), lambda w: (w["start"] > 0) & (w["end"] < F.length("side")))
    near = stage(
        around.select("value", "context", F.explode(words).alias("w"))
        .select("value", "context", plain_word(F.col("w.value")).alias("word"))
        .filter("word != ''"),
        "words-near-values",
    )
    pairs = stage(
        near.select("value", "word", "context").distinct().groupBy("value", "word").agg(F.count("*").alias("together"))
        .filter(F.col("together") >= LEAST_CONTEXTS),
        "telling-pairs",
    )
    seen = near.select("value", "context").distinct().groupBy("value").agg(F.count("*").alias("contexts"))
    corpus = docs.select(F.explode(F.split("text", r"\s+")).alias("word")).select(plain_word(F.col("word")).alias("word"))
    total = docs.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0] or 1
    # The words in question are looked up while the corpus is read, if they are few.
    asked = broadcast_if_small(pairs.select("word").distinct())
    uses = corpus.join(asked, "word", "left_semi").groupBy("word").agg(F.count("*").alias("uses"))
    information = F.log2(F.lit(float(total)) / F.col("contexts"))
    mutual = F.log2(F.col("together") * F.lit(float(total)) / (F.col("contexts") * F.greatest("uses", "together")))
    telling = (
        pairs.join(seen, "value").join(uses, "word")
        .select("value", "word", (mutual / information).alias("disclosure"))
        .filter(F.col("disclosure") >= GENERALISE_FROM)
    )
    telling = stage(telling.groupBy("word").agg(F.max("disclosure").alias("disclosure")), "telling-words")
    # Between two parts stands one character, so the parts before a word tell where it starts.
    parts = F.split("text", r"\s")
    before = F.array_join(F.slice(parts, F.lit(1), F.col("place")), " ")
    start = F.length(before) + F.when(F.col("place") > 0, 1).otherwise(0)
    return (
        docs.select("doc_id", "text", F.posexplode(parts).alias("place", "part"))
        .withColumn("word", plain_word(F.col("part")))
        .join(broadcast_if_small(telling), "word")
        .select("doc_id", F.xxhash64("text").alias("text_id"), start.alias("start"), F.length("part").alias("size"), "word", "disclosure")
        .select("doc_id", "text_id", "start", (F.col("start") + F.col("size")).alias("end"), "word", "disclosure")
        .distinct()
    )


def private_spans(docs: DataFrame) -> DataFrame:
    """Everything to hide in ``docs`` (doc_id, text): doc_id, text_id, an array for each kind, and
    ``term``, the disclosing words as (start, end, value, disclosure) in order.

    One row per row of ``docs``; texts without any have empty arrays.
    """
    found = stage(find_personal_data(docs), "personal-data")
    span = F.struct("start", "end", F.col("word").alias("value"), "disclosure")
    terms = disclosing_words(docs, found).groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_list(span)).alias("term"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,disclosure:double>>")
    same = found["doc_id"].eqNullSafe(terms["doc_id"]) & (found["text_id"] == terms["text_id"])
    return found.join(terms, same, "left").select(
        found["doc_id"], found["text_id"], *KINDS, F.coalesce("term", none).alias("term")
    )


def span_list(*kinds: str) -> Column:
    """All spans as ``kind:start:end``, by kind as given, then by start, joined with commas."""

    def written(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*[written(kind) for kind in kinds]), ",")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with every private span replaced in ``text``.

    Values become their kind, as in ``[email]``; disclosing words become ``[number]`` or
    ``[word]``, or go where they disclose almost everything. Of overlapping spans the first
    counts. All rows and other columns stay; a null text stays null.
    """
    hidden = private_spans(docs).dropDuplicates(["doc_id", "text_id"])
    general = lambda s: F.when(s["disclosure"] >= REMOVE_FROM, "").when(s["value"].rlike("^[0-9]"), "[number]").otherwise("[word]")
    plain = lambda s, new: F.struct(s["start"].alias("start"), s["end"].alias("end"), new.alias("new"))
    named = lambda kind: F.transform(kind, lambda s: plain(s, F.lit(f"[{kind}]")))
    spans = F.sort_array(F.concat(*map(named, KINDS), F.transform("term", lambda s: plain(s, general(s)))))
    cut = F.aggregate(
        "_spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, s: F.when(
            s["start"] >= done["at"],
            F.struct(
                s["end"].alias("at"),
                F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), s["new"]).alias("out"),
            ),
        ).otherwise(done),
        lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))),
    )
    keyed = docs.withColumn("_text_id", F.xxhash64(F.coalesce("text", F.lit(""))))
    hidden = hidden.select(F.col("doc_id").alias("_doc_id"), "text_id", spans.alias("_spans"))
    same = keyed["doc_id"].eqNullSafe(hidden["_doc_id"]) & (keyed["_text_id"] == hidden["text_id"])
    return keyed.join(hidden, same, "left").withColumn("text", cut).select(*docs.columns)
