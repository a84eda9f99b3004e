"""Draw the documents that look most like a target, by importance weights and random keys.

A document's weight says how much more frequent its features (runs of words, hashed to buckets)
are in the target than in the corpus. A random number fixed by its id is added, so the highest
scores are a sample drawn without replacement, likelier documents first.

Ranks come from parallel sorting by regular sampling: each partition sorts its scores and names
some at regular distances; those give splitters that cut all scores into segments of similar
size; segments are exchanged and sorted; and the counts of the segments before it turn a place in
a segment into a rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.plans.storage import stage

BUCKETS = 10_000
ROWS_AT_ONCE = 1024
# Places named by all partitions together, about, and the rows and number of segments they cut.
PLACES = 100_000
SEGMENT_ROWS = 10_000
MOST_SEGMENTS = 10_000
# Words are ASCII letters and digits, in lower case, and all bytes of other characters.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


class Buckets(dict):
    """The bucket of each feature met lately."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % BUCKETS
        return bucket


def hash_features(texts: pa.Array, longest: int, buckets: Buckets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 1 to ``longest`` words of each text by bucket: (buckets of all texts, ends from 0, words per text)."""
    found, words = [np.zeros(0, np.int64)], []
    for text in texts.to_pylist():
        split = (text or b"").translate(WORD_BYTES).split()
        runs = split + [b" ".join(split[i : i + n]) for n in range(2, longest + 1) for i in range(len(split) - n + 1)]
        found.append(np.fromiter(map(buckets.__getitem__, runs), np.int64, len(runs)))
        words.append(len(split))
    return np.concatenate(found), np.cumsum([len(f) for f in found]), np.array(words, np.int64)


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How many features of all ``texts`` (column text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, buckets = np.zeros(BUCKETS, np.int64), Buckets()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                found, _, _ = hash_features(batch.column(0).slice(first, ROWS_AT_ONCE), longest, buckets)
                total += np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    found = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def random_key(doc_id: Column, seed: int) -> Column:
    """A Gumbel-distributed number, in thousandths, fixed by the seed and the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    number = F.conv(digits, 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def score_documents(docs: DataFrame, target: DataFrame, longest: int, least_words: int, seed: int) -> DataFrame:
    """Every row of ``docs`` with its weight, its score, and whether it has enough words to be drawn."""
    gain = gains(bucket_counts(docs, longest), bucket_counts(target, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets()
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                found, ends, words = hash_features(batch.column("text"), longest, buckets)
                sizes = np.diff(ends)
                sums = np.diff(np.concatenate([[0], np.cumsum(gain[found])])[ends])
                columns = [batch.column("doc_id"), pa.array(sizes), pa.array(sums // np.maximum(sizes, 1)), pa.array(words >= least_words)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight", "long_enough"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    weighed = texts.mapInArrow(weigh, "doc_id long, n_features long, weight long, long_enough boolean")
    return weighed.select(
        "doc_id",
        "n_features",
        "weight",
        (F.col("weight") + random_key(F.col("doc_id"), seed)).alias("score"),
        (F.col("long_enough") & F.col("doc_id").isNotNull()).alias("eligible"),
    )


def regular_splitters(scored: DataFrame, rows: int) -> np.ndarray:
    """Places (score falling, doc_id rising) that cut the ``rows`` rows of ``scored`` into similar segments."""
    distance = max(1, rows // PLACES)

    def name_places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wait = None
        for frame in frames:
            if wait is None and len(frame):
                # Partitions start at different places, so that small ones count in proportion.
                wait = int(frame["doc_id"].iloc[0]) % distance
            if len(frame):
                yield frame.iloc[wait::distance]
                wait = (wait - len(frame)) % distance

    runs = scored.select((-F.col("score")).alias("above"), "doc_id").sortWithinPartitions("above", "doc_id")
    named = runs.mapInPandas(name_places, "above long, doc_id long").toPandas().sort_values(["above", "doc_id"])
    segments = min(MOST_SEGMENTS, rows // SEGMENT_ROWS + 1, len(named) + 1)
    return named.to_numpy(np.int64)[np.arange(1, segments) * len(named) // segments]


def segment_of(score: Column, doc_id: Column, splitters: np.ndarray) -> Column:
    """The number of splitters at or before a row's place."""
    place = np.dtype([("above", np.int64), ("doc_id", np.int64)])
    cuts = np.ascontiguousarray(splitters).view(place).ravel()

    def find(scores: pd.Series, ids: pd.Series) -> pd.Series:
        rows = np.empty(len(scores), place)
        rows["above"], rows["doc_id"] = -scores.to_numpy(), ids.to_numpy()
        return pd.Series(np.searchsorted(cuts, rows, "right"), dtype="int64")

    return F.pandas_udf(find, "long")(score, doc_id)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Rank the ``percent`` percent of ``docs`` (doc_id, text) that are drawn to resemble ``target`` (text).

    Features are the runs of 1 to ``longest`` words, repeats counted. Returns one row per row of
    ``docs``: doc_id, n_features, weight (mean gain of its features, 0 without any), score, and rank
    (1, 2, 3... by falling score, ties by smaller doc_id; null for rows not drawn). Rows with
    fewer than ``least_words`` words are neither drawn nor counted for the percentage, nor are
    rows without a doc_id, which have no score. A null text is an empty one; an empty target
    weighs all features by their rarity. Other columns are not read.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    scored = stage(score_documents(docs, target, longest, least_words, seed), "resampling-scores")
    eligible = scored.filter("eligible")
    rows = eligible.count()
    drawn = rows * percent // 100
    segment = segment_of(F.col("score"), F.col("doc_id"), regular_splitters(eligible, rows))
    dealt = stage(eligible.withColumn("segment", segment), "resampling-segments")
    counts = dict(dealt.groupBy("segment").count().collect())
    before, offsets = 0, []
    for number in sorted(counts):
        if before < drawn:
            offsets.append((number, before))
        before += counts[number]
    # Only segments that begin within the drawn rows are exchanged; there are few of them.
    starts = F.broadcast(docs.sparkSession.createDataFrame(offsets, "segment long, before long"))
    order = Window.partitionBy("segment").orderBy(F.desc("score"), "doc_id", "n_features", "weight")
    place = F.col("before") + F.row_number().over(order)
    columns = ["doc_id", "n_features", "weight", "score"]
    first = dealt.join(starts, "segment").select(*columns, F.when(place <= drawn, place).alias("rank"))
    rest = dealt.join(starts, "segment", "left_anti").select(*columns).union(scored.filter("NOT eligible").select(*columns))
    return first.unionByName(rest.withColumn("rank", F.lit(None).cast("long")))
