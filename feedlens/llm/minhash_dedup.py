"""Near duplicates by b-bit MinHash.

Of each document's set of word runs, the minima under many random orders are taken once. Whole
minima, several at a time, make band keys that bring similar documents together. Only the low
bits of each minimum are kept beside the document, packed in planes. Two documents then differ
in as many minima as their planes do when compared bit by bit, less the minima that agree in
their low bits by chance; that gives their similarity without their sets. Pairs near or above
the similarity asked for are confirmed on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.sizing import broadcast_if_small
from feedlens.llm.jaccard_join import run_sets
from feedlens.llm.words import ODD, mixed
from feedlens.operators.graph import component_labels
from feedlens.plans.storage import stage

ROWS_AT_ONCE = 2048
# Bounds of what one task holds of a cluster: documents and members of their sets.
BLOCK_DOCS = 2048
BLOCK_MEMBERS = 2_000_000
# Pairs of documents whose bits are compared in one step.
PAIRS_AT_ONCE = 1_000_000


class Bands(NamedTuple):
    """How many minima make a band key, how many bands there are, and the low bits kept of each minimum.

    Documents of similarity s share no band with a chance of (1 - s**rows)**bands: below one in
    10**9 for the defaults and a similarity of 0.85. The estimate has a standard deviation of
    0.018 there, so ``slack`` is seven of them.
    """

    rows: int = 8
    bands: int = 66
    bits: int = 2
    slack: float = 0.13

    @property
    def minima(self) -> int:
        return self.rows * self.bands

    def miss(self, similarity: float) -> float:
        """The chance that two documents of this similarity share no band."""
        return (1 - similarity**self.rows) ** self.bands


def minima(members: np.ndarray, starts: np.ndarray, number: int) -> Iterator[np.ndarray]:
    """The least member of each non-empty set under ``number`` random orders, one order at a time."""
    narrow = (members >> np.uint64(32)).astype(np.uint32)
    seeds = mixed(np.arange(1, number + 1, dtype=np.uint64) * ODD[3])
    flips, factors = (seeds >> np.uint64(32)).astype(np.uint32), seeds.astype(np.uint32) | np.uint32(1)
    for flip, factor in zip(flips, factors, strict=True):
        yield np.minimum.reduceat((narrow ^ flip) * factor, starts)


def sign(members: np.ndarray, starts: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (sets x bands) and packed low bits (sets x bytes) of non-empty sets."""
    keys = np.tile(np.arange(bands.bands, dtype=np.uint64), (len(starts), 1))
    low = np.empty((bands.bits, len(starts), bands.minima), bool)
    for i, least in enumerate(minima(members, starts, bands.minima)):
        keys[:, i // bands.rows] = mixed(keys[:, i // bands.rows] * ODD[1] + least)
        # Folded, so that one member's low bits differ from order to order.
        folded = least ^ (least >> np.uint32(7)) ^ (least >> np.uint32(13))
        for plane in range(bands.bits):
            low[plane, :, i] = folded >> np.uint32(plane) & np.uint32(1)
    # Planes are filled up to whole 64-bit words.
    padded = np.pad(low, ((0, 0), (0, 0), (0, -bands.minima % 64)))
    return keys, np.packbits(padded, axis=2).transpose(1, 0, 2).reshape(len(starts), -1)


def estimate(some: np.ndarray, others: np.ndarray, bands: Bands) -> np.ndarray:
    """Estimated similarity of each of ``some`` to each of ``others``, both packed low bits.

    Unequal minima agree in their low bits with a chance of 2**-bits, which is taken out.
    """
    shape = (-1, bands.bits, some.shape[1] // bands.bits // 8)
    a, b = (np.ascontiguousarray(x).view(np.uint64).reshape(shape) for x in (some, others))
    apart = np.zeros((len(a), len(b)), np.int64)
    for word in range(shape[2]):
        differ = a[:, None, 0, word] ^ b[None, :, 0, word]
        for plane in range(1, bands.bits):
            differ |= a[:, None, plane, word] ^ b[None, :, plane, word]
        apart += np.bitwise_count(differ)
    return 1 - apart / bands.minima / (1 - 2.0**-bands.bits)


def link(ids: np.ndarray, sets: list[np.ndarray], low: np.ndarray, probes: np.ndarray, percent: int, bands: Bands) -> list[tuple[int, int]]:
    """Links that join all similar documents: from each to the first of its group, not every pair.

    Each document for which ``probes`` holds is compared with the others, or with all where it
    holds for all. Its whole set is only compared with those that the estimate leaves and that
    are not in its group yet.
    """
    sizes = np.array([len(s) for s in sets])
    members, places = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    held = np.zeros(len(members), bool)
    group = np.arange(len(ids))
    chosen = np.flatnonzero(probes)
    rest = chosen if probes.all() else np.flatnonzero(~probes)
    together = max(1, PAIRS_AT_ONCE // len(ids))
    for first in range(0, len(chosen), together):
        some = chosen[first : first + together]
        close = estimate(low[some], low[rest], bands) >= percent / 100 - bands.slack
        for i, near in zip(some, close, strict=True):
            others = rest[near & (group[rest] != group[i])]
            others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
            mine = places[ends[i] : ends[i + 1]]
            held[mine] = True
            for start in range(0, len(others), ROWS_AT_ONCE // 8):
                part = others[start : start + ROWS_AT_ONCE // 8]
                shared = np.add.reduceat(held[np.concatenate([places[ends[j] : ends[j + 1]] for j in part])], np.cumsum(sizes[part]) - sizes[part], dtype=np.int64)
                similar = part[100 * shared >= percent * (sizes[part] + sizes[i] - shared)]
                joined = np.unique(group[np.append(similar, i)])
                group[np.isin(group, joined)] = joined[0]
            held[mine] = False
    return [(int(ids[i]), int(ids[group[i]])) for i in np.flatnonzero(group != np.arange(len(ids)))]


def minhash_duplicates(docs: DataFrame, words: int = 3, percent: int = 85, bands: Bands = Bands()) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100, and which stays.

    The sets are the distinct runs of ``words`` words of the whole text, A-Z lower-cased, words
    standing between ASCII white space; a shorter text has one run, a text without words none.
    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_shingles (the size of the set),
    component_id (the smallest doc_id reachable by links), kept (whether that is the document
    itself). Documents without words link with nothing, nor do rows with a null doc_id, which
    have no component and stay. Rows that repeat a doc_id are joined through it. Other columns
    are not read.

    Documents with equal sets form one class, of which one is compared. Documents that share a
    band key directly or through others form a cluster; a large one is dealt in blocks, and each
    pair of blocks meets in one task.
    """
    if bands.miss(percent / 100) > 1e-8:
        raise ValueError(f"{bands} would miss documents of {percent} percent: take more bands or fewer rows")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                members, ends = run_sets(batch.column(1), words)
                sizes = np.diff(ends)
                # Of keys, 48 bits tell enough. A set too small to be similar to one with another member needs no keys.
                able = (sizes > 0) & (sizes * 100 >= percent * (sizes + 1))
                keys, low = np.zeros((0, bands.bands), np.uint64), np.zeros((0, 0), np.uint8)
                if able.any():
                    keys, low = sign(members[np.repeat(able, sizes)], np.cumsum(sizes[able]) - sizes[able], bands)
                packed = np.full(len(sizes), None, object)
                packed[able] = [row.tobytes() for row in low]
                stops = np.concatenate([[0], np.cumsum(able * bands.bands)])
                sums = [np.diff(np.concatenate([[np.uint64(0)], np.cumsum(mixed(members + k))])[ends]) for k in ODD[:2]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(sizes),
                        *[pa.array(s.view(np.int64)) for s in sums],
                        pa.array(packed, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array((keys.ravel() >> np.uint64(16)).view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "sum_a", "sum_b", "low_bits", "keys"],
                )

    columns = "doc_id long, n_shingles long, sum_a long, sum_b long, low_bits binary, keys array<long>"
    described = stage(texts.mapInArrow(describe, columns), "minhash-signatures")
    # Equal sets agree in size and in two sums of hashes.
    equal = ["n_shingles", "sum_a", "sum_b"]
    classes = described.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*equal).agg(F.min("doc_id").alias("first"))
    firsts = described.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    keyed = firsts.select("doc_id", F.explode("keys").alias("key"))
    # Every document of a band is tied to the first one: enough to see what hangs together.
    least = keyed.groupBy("key").agg(F.min("doc_id").alias("dst"), F.max("doc_id").alias("last")).filter("dst < last")
    ties = keyed.join(least.select("key", "dst"), "key").select(F.col("doc_id").alias("src"), "dst").distinct()
    clusters = component_labels(ties, lambda df: stage(df, "minhash-ties"))
    signed = described.filter("low_bits IS NOT NULL").select("doc_id", "n_shingles", "low_bits").dropDuplicates(["doc_id"])
    sized = stage(clusters.select(F.col("node").alias("doc_id"), "component").join(signed, "doc_id"), "minhash-clusters")
    blocks = sized.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_MEMBERS)).alias("blocks")
    )
    dealt = sized.join(blocks, "component").select(
        "doc_id", "component", "low_bits", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")
    )
    # Ids are one number each, so the row limit of this check also bounds the bytes sent.
    # Beyond it, all texts pass a shuffle once.
    clustered = texts.join(broadcast_if_small(sized.select("doc_id")), "doc_id", "left_semi").join(dealt, "doc_id")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                members, ends = run_sets(batch.column("text"), words)
                sets = pa.array([members[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
                kept = ["doc_id", "component", "low_bits", "blocks", "block"]
                yield pa.RecordBatch.from_arrays([*map(batch.column, kept), sets], [*kept, "members"])

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
        sets = [np.frombuffer(m, np.uint64) for m in rows["members"]]
        low = np.frombuffer(b"".join(rows["low_bits"]), np.uint8).reshape(len(rows), -1)
        # Where two blocks meet, those of one are compared with all.
        links = link(rows["doc_id"].to_numpy(), sets, low, rows["block"].to_numpy() == key[1], percent, bands)
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    links = (
        clustered.mapInArrow(fill, "doc_id long, component long, low_bits binary, blocks long, block long, members binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .groupBy("component", "low", "high")
        .applyInPandas(lambda key, rows: compare(key, rows), "src long, dst long")
    )
    linked = component_labels(stage(links, "minhash-links"), lambda df: stage(df, "minhash-groups"))
    found = (
        described.select("doc_id", *equal)
        .join(classes, equal, "left")
        .join(linked.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id")).alias("component_id"))
    )
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
