"""Where dictionary names stand in running text, names of several words included.

All names are searched for at once: an automaton reads each text a single time, however many
names there are. A hit counts where no letter, mark or number touches it, so ``java`` is found in
``Java,`` but not in ``javascript``, and where it does not lie within a longer hit, so ``C`` is not
found in ``C++``.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.sizing import broadcast_if_small
from feedlens.functions.text import post_text
from feedlens.operators.posts import POST_KEY

# Names that one automaton holds, at about 30 bytes a character. More are searched for in several passes.
NAMES_AT_ONCE = 200_000
SPACE = re.compile("[\t-\r ]+")
FOUND = "fetch_id long, post_pos int, start_pos int, end_pos int, matched_text string, entity_name string"
TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.string()]


def plain(text: str) -> str:
    """``text`` in lower case, with one space for each run of white space: equal for equal names."""
    return SPACE.sub(" ", text.lower())


def folded(text: str) -> tuple[str, np.ndarray | None]:
    """``text`` as the automaton reads it, and the place in ``text`` of each of its characters.

    Lower case, one space for each run of white space, and one letter for both small sigmas,
    which only their surroundings tell apart. The places are None where they are all the same.
    """
    # The dotted capital I is the one letter that becomes two characters in lower case.
    low = text.lower().replace("ς", "σ")
    if len(low) == len(text) and not re.search("[\t-\r]|  ", low):
        return low, None
    places = np.arange(len(text))
    if len(low) != len(text):
        places = np.repeat(places, [2 if c == "İ" else 1 for c in text])
    letters = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (letters == 32) | ((letters >= 9) & (letters <= 13))
    kept = ~(space & np.concatenate([[False], space[:-1]]))
    letters = np.where(space, np.uint32(32), letters)[kept]
    return letters.tobytes().decode("utf-32-le", "surrogatepass"), places[kept]


@lru_cache(maxsize=4)
def name_automaton(names: tuple[str, ...]) -> ahocorasick.Automaton:
    """An automaton that finds all ``names``, one at least, in folded text."""
    spellings: dict[str, list[str]] = {}
    for name in names:
        spellings.setdefault(folded(name)[0], []).append(name)
    automaton = ahocorasick.Automaton()
    for key, same in spellings.items():
        automaton.add_word(key, (len(key), same))
    automaton.make_automaton()
    return automaton


def in_word(text: str, at: int) -> bool:
    """Whether a letter, mark or number stands at ``at``."""
    return 0 <= at < len(text) and unicodedata.category(text[at])[0] in "LMN"


def find_names(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """Every whole-word occurrence of the automaton's names in ``text``: start, end (exclusive), name."""
    low, places = folded(text)
    found = []
    for last, (length, spellings) in automaton.iter(low):
        start, end = last + 1 - length, last + 1
        if places is not None:
            start, end = int(places[start]), int(places[last]) + 1
        if not in_word(text, start - 1) and not in_word(text, end):
            written = plain(text[start:end])
            found += [(start, end, name) for name in spellings if plain(name) == written]
    return found


def occurrences(posts: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Occurrences of ``names`` in the text of each row of ``posts``, shorter ones within longer included."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = name_automaton(names)
        for batch in batches:
            fetches, positions, texts = (batch.column(i).to_pylist() for i in range(3))
            rows = [
                (fetch, position, start, end, text[start:end], name)
                for fetch, position, text in zip(fetches, positions, texts, strict=True)
                for start, end, name in find_names(text, automaton)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)],
                    ["fetch_id", "post_pos", "start_pos", "end_pos", "matched_text", "entity_name"],
                )

    return posts.select(*POST_KEY, post_text(F.col("title"), F.col("selftext"))).mapInArrow(search, FOUND)


def entity_annotations(valid_posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every occurrence of a dictionary name in the title and body of each valid post.

    Columns: fetch_id, post_pos, start_pos (code points before it in title, space, body),
    entity_type, entity_name, matched_text (as the post writes it). A name equals a stretch of text
    that has the same lower case, any white space counting as one space. Occurrences within a longer
    one of any name are left out. A name under two types, or in two spellings, gives a row for
    each; repeated dictionary lines and repeated deliveries of a post add nothing.
    """
    entities = dictionary.select("entity_type", "entity_name").distinct()
    names = sorted(row.entity_name for row in entities.select("entity_name").distinct().collect())
    parts = [tuple(names[i : i + NAMES_AT_ONCE]) for i in range(0, len(names), NAMES_AT_ONCE)]
    none = valid_posts.sparkSession.createDataFrame([], FOUND)
    found = reduce(DataFrame.unionByName, [occurrences(valid_posts, part) for part in parts] or [none])
    # One row per stretch, whatever its names; by start, then longest first, one that ends no later
    # than an earlier one lies within it.
    stretches = found.groupBy(*POST_KEY, "start_pos", "end_pos").agg(
        F.first("matched_text").alias("matched_text"), F.collect_set("entity_name").alias("names")
    )
    before = Window.partitionBy(*POST_KEY).orderBy("start_pos", F.desc("end_pos")).rowsBetween(Window.unboundedPreceding, -1)
    outer = stretches.withColumn("reached", F.max("end_pos").over(before)).filter("reached IS NULL OR reached < end_pos")
    named = outer.select(*POST_KEY, "start_pos", "matched_text", F.explode("names").alias("entity_name"))
    return named.join(broadcast_if_small(entities), "entity_name").select(
        *POST_KEY, "start_pos", "entity_type", "entity_name", "matched_text"
    )
