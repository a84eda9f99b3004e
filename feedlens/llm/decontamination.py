"""Find benchmark items inside documents, also with other numbers, names and units.

Texts become templates: numbers, units and names give way to typed placeholders. Windows of
template words are looked up by hash among those of the benchmark. A re-parameterised item
changes its values alike throughout, so a window only counts when its slots agree with the
replacement that most windows of the same occurrence show: windows that lie about as far apart
in the text as in the item.

Items that templates say too little about, such as sums and very short questions, are looked up
word by word with their values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import hash_words, run_hashes, split_words

WINDOW = 5
LEAST_SHARE = 0.8
# Windows with fewer ordinary words than this say too little to count.
LEAST_LITERALS = 2
# Benchmark text that tasks hold at once; a larger benchmark is looked up part by part.
PART_CHARS = 50_000_000
ROWS_AT_ONCE = 2048
# Words that may be put in or left out between two windows of one occurrence.
DRIFT = 3

UNITS = """
mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg gram grams kilogram kilograms
oz ounce ounces lb lbs pound pounds ton tons ml l litre litres liter liters gallon gallons
s sec second seconds min minute minutes h hour hours day days week weeks month months year years
dollar dollars euro euros cent cents usd eur percent degree degrees celsius fahrenheit
watt watts volt volts joule joules newton newtons hz khz mhz mph kmh
""".split()
BELOW_TEN = "one|two|three|four|five|six|seven|eight|nine"
TENS = "twenty|thirty|forty|fifty|sixty|seventy|eighty|ninety"
OTHER_NUMBERS = (
    "zero|ten|eleven|twelve|thirteen|fourteen|fifteen|sixteen|seventeen|eighteen|nineteen|hundred|thousand|million|billion"
)
NUMBER = (
    r"^[+-]?[$€£]?\p{N}[\p{N}.,:/]*(%|\p{L}{0,3})$"
    rf"|^({BELOW_TEN}|{OTHER_NUMBERS}|({TENS})(-({BELOW_TEN}))?)$"
)
EDGES = r"^[^\p{L}\p{N}$€£+-]+|[^\p{L}\p{N}%]+$"
LITERAL, NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = range(4)


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The template words of each text: (word hashes, kinds, kinds with names at starts, ends).

    A name is a word that starts with a capital letter. At the start of a sentence it may also be
    an ordinary word, so there are two readings. Words all in capitals are ordinary ones, so that
    shouted copies are found. Signs around words are dropped.
    """
    codes, vocabulary, ends = split_words(texts)
    words = pa.array(vocabulary, pa.string())
    core = pc.replace_substring_regex(words, EDGES, "")
    lower = pc.utf8_lower(core)
    kind = np.zeros(len(vocabulary), np.int8)
    kind[pc.is_in(lower, pa.array(UNITS)).to_numpy(zero_copy_only=False)] = UNIT_SLOT
    kind[pc.match_substring_regex(lower, NUMBER).to_numpy(zero_copy_only=False)] = NUMBER_SLOT
    capital = pc.match_substring_regex(core, r"^\p{Lu}.*\p{Ll}").to_numpy(zero_copy_only=False)
    closes = pc.match_substring_regex(words, r"[.!?:][^\p{L}\p{N}]*$").to_numpy(zero_copy_only=False)
    hashes = hash_words(lower.to_numpy(zero_copy_only=False))
    empty = pc.equal(core, "").to_numpy(zero_copy_only=False)

    starts = np.ones(len(codes), bool)
    starts[1:] = closes[codes[:-1]]
    starts[ends[:-1][np.diff(ends) > 0]] = True
    named = kind[codes]
    named[(named == LITERAL) & capital[codes]] = NAME_SLOT
    kinds = np.where((named == NAME_SLOT) & starts, LITERAL, named)
    kept = ~empty[codes]
    ends = np.concatenate([[0], np.cumsum(kept)])[ends]
    return hashes[codes][kept], kinds[kept], named[kept], ends


def plain_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with their values, and of signs that stand alone: (hashes, ends)."""
    codes, vocabulary, ends = split_words(texts)
    words = pa.array(vocabulary, pa.string())
    core = pc.replace_substring_regex(words, EDGES, "")
    tokens = pc.utf8_lower(pc.if_else(pc.equal(core, ""), words, core))
    return hash_words(tokens.to_numpy(zero_copy_only=False))[codes], ends


def shapes(values: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """A hash for each template word: of the word itself, or of what its slot takes."""
    return np.where(kinds == LITERAL, values, kinds.astype(np.uint64))


def literals(kinds: np.ndarray, place: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many ordinary words the windows at ``place`` have."""
    padded = np.concatenate([kinds == LITERAL, np.zeros(WINDOW, bool)])
    return sum((padded[place + k] & (length > k)).astype(int) for k in range(WINDOW))


class Benchmark:
    """The template windows of benchmark items, ordered by hash."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.ids = [i for i, _ in items]
        self.values, kinds, named, ends = templates(pa.array([t for _, t in items], pa.string()))
        self.kinds = np.stack([kinds, named])
        readings = [run_hashes(shapes(self.values, k), ends, WINDOW) for k in self.kinds]
        stops = readings[0][1]
        self.starts = ends[:-1]
        counts = np.diff(stops)
        item = np.repeat(np.arange(len(items)), counts)
        place = np.repeat(ends[:-1] - stops[:-1], counts) + np.arange(len(item))
        length = np.minimum(np.diff(ends)[item], WINDOW)
        telling = literals(kinds, place, length) >= LEAST_LITERALS
        self.windows = np.bincount(item[telling], minlength=len(items))
        # With a name at its start, a window may have one ordinary word less.
        second = telling & (readings[0][0] != readings[1][0]) & (literals(named, place, length) >= LEAST_LITERALS - 1)
        kept = np.concatenate([np.flatnonzero(telling), np.flatnonzero(second)])
        reading = np.repeat([0, 1], [telling.sum(), second.sum()])
        hashes = np.where(reading == 0, readings[0][0][kept], readings[1][0][kept])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.reading = hashes[order], reading[order]
        self.item, self.place = item[kept[order]], place[kept[order]]
        # For each window length, the plain windows of items that have too few template windows.
        tokens, ends = plain_tokens(pa.array([t for _, t in items], pa.string()))
        sizes = np.diff(ends)
        self.plain_windows = np.maximum(sizes - WINDOW + 1, 1)
        unclear = (self.windows < counts) | (sizes < WINDOW)
        self.plain = {}
        for size in range(1, WINDOW + 1):
            hashes, stops = run_hashes(tokens, ends, size)
            item = np.repeat(np.arange(len(items)), np.diff(stops))
            kept = np.flatnonzero(unclear[item] & (np.minimum(sizes[item], WINDOW) == size))
            if len(kept):
                order = kept[np.argsort(hashes[kept], kind="stable")]
                self.plain[size] = hashes[order], item[order], order

    def find_plain(self, texts: pa.Array) -> pd.DataFrame:
        """Items that texts contain with all their values: row, item, held, changed, covered."""
        tokens, ends = plain_tokens(texts) if self.plain else (None, None)
        found = [pd.DataFrame({"row": [], "item": [], "place": []}, dtype="int64")]
        for size, (known, item, place) in self.plain.items():
            hashes, stops = run_hashes(tokens, ends, size)
            low = np.searchsorted(known, hashes, "left")
            count = np.searchsorted(known, hashes, "right") - low
            at = np.flatnonzero(count)
            low, count = low[at], count[at]
            window = np.repeat(at, count)
            match = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(window))
            row = np.searchsorted(stops, window, "right") - 1
            found.append(pd.DataFrame({"row": row, "item": item[match], "place": place[match]}))
        held = pd.concat(found).groupby(["row", "item"]).agg(held=("place", "nunique")).reset_index()
        return held.assign(changed=False, covered=held["held"] / self.plain_windows[held["item"]])

    def find(self, texts: pa.Array) -> pd.DataFrame:
        """Items that texts contain: row, item, covered, same_values."""
        values, kinds, named, ends = templates(texts)
        hashes, stops = run_hashes(shapes(values, kinds), ends, WINDOW)
        second, _ = run_hashes(shapes(values, named), ends, WINDOW)
        # Windows that can be read in two ways are looked up twice.
        source = np.concatenate([np.arange(len(hashes)), np.flatnonzero(hashes != second)])
        hashes = np.concatenate([hashes, second[hashes != second]])
        low = np.searchsorted(self.hashes, hashes, "left")
        at = np.flatnonzero((low < len(self.hashes)) & (self.hashes[np.minimum(low, len(self.hashes) - 1)] == hashes))
        count = np.searchsorted(self.hashes, hashes[at], "right") - low[at]
        window = np.repeat(source[at], count)
        match = np.repeat(low[at] - np.cumsum(count) + count, count) + np.arange(len(window))
        row = np.searchsorted(stops, window, "right") - 1
        hits = pd.DataFrame({"row": row, "item": self.item[match], "place": self.place[match], "reading": self.reading[match]})
        hits["from"] = window - stops[row] + ends[row]
        # An occurrence begins about where its windows say that the item does; a gap ends it.
        hits["begin"] = hits["from"] - (hits["place"] - self.starts[hits["item"]])
        hits = hits.sort_values(["row", "item", "begin", "from"], ignore_index=True)
        same = (hits[["row", "item"]] == hits[["row", "item"]].shift()).all(axis=1) & (hits["begin"].diff() <= DRIFT)
        hits["copy"] = (~same).cumsum()
        # Words put into an item tear its windows apart, so all of a text count together as well.
        whole = hits.groupby(["row", "item"])["copy"].agg(["min", "max"]).reset_index()
        whole = hits.merge(whole[whole["min"] < whole["max"]], on=["row", "item"])
        hits = pd.concat([hits, whole.assign(copy=-whole["min"])[hits.columns]], ignore_index=True)
        length = np.minimum(np.diff(ends)[hits["row"]], WINDOW)
        slots = []
        for k in range(WINDOW):
            inside = np.flatnonzero(length > k)
            slot = inside[self.kinds[hits["reading"].to_numpy()[inside], hits["place"].to_numpy()[inside] + k] != LITERAL]
            part = hits.iloc[slot]
            slots.append(
                pd.DataFrame(
                    {
                        "hit": slot,
                        "copy": part["copy"].to_numpy(),
                        "asked": self.values[part["place"].to_numpy() + k],
                        "given": values[part["from"].to_numpy() + k],
                    }
                )
            )
        slots = pd.concat(slots)
        if len(slots):
            # The usual replacement of each value in an occurrence; the smallest of ties.
            uses = slots.groupby(["copy", "asked", "given"]).size().rename("uses").reset_index()
            usual = uses.sort_values(["uses", "given"], ascending=[False, True]).drop_duplicates(["copy", "asked"])
            slots = slots.merge(usual, on=["copy", "asked"], suffixes=("", "_usual"))
            odd = slots.loc[slots["given"] != slots["given_usual"], "hit"].unique()
            changed = slots.loc[slots["given"] != slots["asked"], "hit"].unique()
            hits["changed"] = np.isin(np.arange(len(hits)), changed)
            hits = hits[~np.isin(np.arange(len(hits)), odd)]
        else:
            hits["changed"] = False
        found = hits.groupby(["row", "item", "copy"]).agg(held=("place", "nunique"), changed=("changed", "any")).reset_index()
        found["covered"] = found["held"] / self.windows[found["item"]]
        found = pd.concat([found.drop(columns="copy"), self.find_plain(texts)], ignore_index=True)
        # The best occurrence speaks for the text, of equal ones a plain copy.
        return found.sort_values(["covered", "changed"], ascending=[False, True]).drop_duplicates(["row", "item"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Benchmark items that whole documents contain: doc_id, item_id, covered, same_values.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item counts as contained
    when at least ``least_share`` of its windows of five template words are in the document;
    ``same_values`` tells a plain copy from one with other numbers, names or units. Items
    shorter than a window, or with windows of hardly any ordinary words, also count where their
    words stand with the same values. Null and empty texts match nothing. Repeated rows repeat their result.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = math.ceil(size / PART_CHARS) or 1
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def leaks(part: int) -> DataFrame:
        rows = (
            benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
            .select(F.col("item_id").cast("long"), "text")
            .distinct()
            .collect()
        )
        held = Benchmark(sorted(((r[0], r[1]) for r in rows), key=str))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for first in range(0, whole.num_rows if len(held.hashes) or held.plain else 0, ROWS_AT_ONCE):
                    batch = whole.slice(first, ROWS_AT_ONCE)
                    found = held.find(batch.column(1))
                    found = found[found["covered"] >= least_share]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(found["row"].to_numpy(), pa.int64())),
                            pa.array([held.ids[i] for i in found["item"]], pa.int64()),
                            pa.array(found["covered"].to_numpy(), pa.float64()),
                            pa.array(~found["changed"].to_numpy(bool)),
                        ],
                        ["doc_id", "item_id", "covered", "same_values"],
                    )

        return texts.mapInArrow(find, "doc_id long, item_id long, covered double, same_values boolean")

    return reduce(DataFrame.union, [leaks(part) for part in range(parts)])
