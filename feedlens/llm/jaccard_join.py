"""Links between documents whose sets of word runs overlap almost entirely.

Documents with equal sets form one class, and one of each class goes on. Similar sets have
the same least members under most random orders, so keys made of such members bring possible
partners together; sets that share no key are done. What remains falls into clusters, each
small enough for a task or dealt in blocks. In a task, the sets are ordered alike, most common
members first, and stored in a prefix tree. Each set walks the tree once: sets below a node
share the overlap counted so far, and a branch is left as soon as the members that remain
cannot reach the overlap asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.sizing import broadcast_if_small
from feedlens.llm.words import ODD, hash_words, mixed, run_hashes, split_words
from feedlens.operators.graph import component_labels
from feedlens.plans.storage import stage

BLOCK_SETS = 1024
BLOCK_MEMBERS = 2_000_000
ROWS_AT_ONCE = 2048
# Sets looked up together, times the numbers they are looked up among.
PLACES_AT_ONCE = 4_000_000
# The chance that similar sets agree on one given key.
KEY_CHANCE = 0.25


def run_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of word runs of each text, A-Z lower-cased: sorted hashes and ends."""
    codes, vocabulary, ends = split_words(pa.compute.ascii_lower(texts))
    runs, ends = run_hashes(hash_words(vocabulary)[codes], ends, words)
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        runs[a:b].sort()
    fresh = np.ones(len(runs), bool)
    fresh[1:] = runs[1:] != runs[:-1]
    fresh[ends[:-1][np.diff(ends) > 0]] = True
    return runs[fresh], np.concatenate([[0], np.cumsum(fresh)])[ends]


class Similarity:
    """Sets are similar when percent * size of union <= 100 * size of intersection.

    The least member of a set under a random order is the same in two sets with a chance of
    their similarity. A key joins ``orders`` such members, so sets that share no more than a
    passage hardly ever agree on one; of ``keys`` keys, similar sets share at least one, but
    for a chance below one in 10**9.
    """

    def __init__(self, percent: int):
        if not 50 < percent <= 100:
            raise ValueError("percent must be over 50 and at most 100")
        self.percent = percent
        alike = min(percent, 99) / 100
        self.orders = min(8, round(math.log(KEY_CHANCE) / math.log(alike)))
        self.keys = math.ceil(math.log(1e-9) / math.log(1 - alike**self.orders))

    def overlap(self, sizes: np.ndarray) -> np.ndarray:
        """The intersection that two sets need, by the sum of their sizes."""
        return -(-self.percent * sizes // (100 + self.percent))

    def meeting_keys(self, members: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of which similar, unequal sets share one: (keys, ends).

        A set too small to be similar to one with another member has none.
        """
        sizes = np.diff(ends)
        able = (sizes > 0) & (sizes * 100 >= self.percent * (sizes + 1))
        stops = np.concatenate([[0], np.cumsum(able * self.keys)])
        if not able.any():
            return np.zeros(0, np.uint64), stops
        members = (members[np.repeat(able, sizes)] >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum(sizes[able]) - sizes[able]
        seeds = mixed(np.arange(1, self.keys * self.orders + 1, dtype=np.uint64) * ODD[0])
        flips, factors = (seeds >> np.uint64(32)).astype(np.uint32), seeds.astype(np.uint32) | np.uint32(1)
        keys = np.empty((len(starts), self.keys), np.uint64)
        for k in range(self.keys):
            key = np.full(len(starts), k, np.uint64)
            for i in range(k * self.orders, (k + 1) * self.orders):
                key = mixed(key * ODD[1] + np.minimum.reduceat((members ^ flips[i]) * factors[i], starts))
            keys[:, k] = key
        return keys.ravel(), stops


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class PrefixTree:
    """Sets of small numbers in ascending order, stored as paths with shared beginnings."""

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.sizes = np.array([len(s) for s in sets])
        tokens, nodes, stack = [], [], []  # node: [parent, level, start, length, set or -1, least, most below]
        place = 0
        before = np.zeros(0, np.int64)
        for i in order:
            path = sets[i]
            short = min(len(path), len(before))
            differ = np.flatnonzero(path[:short] != before[:short])
            shared = int(differ[0]) if len(differ) else short
            # Leave the nodes that this path does not share; cut one that it shares in part.
            while stack and stack[-1][1] > shared:
                node, end = stack.pop()
                length = nodes[node][3]
                if end - length < shared:
                    keep = shared - (end - length)
                    nodes.append([nodes[node][0], 0, nodes[node][2], keep, -1])
                    nodes[node][0], nodes[node][2], nodes[node][3] = len(nodes) - 1, nodes[node][2] + keep, length - keep
                    stack.append((len(nodes) - 1, shared))
            tokens.append(path[shared:])
            nodes.append([stack[-1][0] if stack else -1, 0, place, len(path) - shared, i])
            place += len(path) - shared
            stack.append((len(nodes) - 1, len(path)))
            before = path
        self.tokens = np.concatenate(tokens)
        self.parent, _, self.start, self.length, self.leaf = np.array(nodes).T
        self.level = np.full(len(nodes), -1)
        at, level = np.flatnonzero(self.parent < 0), 0
        by_parent = np.argsort(self.parent, kind="stable")
        bounds = np.searchsorted(self.parent[by_parent], np.arange(len(nodes) + 1))
        self.children, self.bounds = by_parent, bounds
        self.roots = at
        self.levels = []
        while len(at):
            self.level[at] = level
            self.levels.append(at)
            at = by_parent[_ranges(bounds[at], bounds[at + 1] - bounds[at])]
            level += 1
        # The least and largest set size at or below each node, and the depth it is reached at.
        self.least = np.where(self.leaf >= 0, self.sizes[self.leaf], 1 << 60)
        self.most = np.where(self.leaf >= 0, self.sizes[self.leaf], 0)
        self.depth = self.length.copy()
        for at in self.levels[1:]:
            self.depth[at] += self.depth[self.parent[at]]
        for at in self.levels[:0:-1]:
            np.minimum.at(self.least, self.parent[at], self.least[at])
            np.maximum.at(self.most, self.parent[at], self.most[at])

    def partners(self, probes: list[np.ndarray], members: int, similar: Similarity) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a probe and a stored set similar to it, as their places.

        Sets hold numbers below ``members``. The probes go down the tree together, each only
        into the branches that can still reach the overlap it needs.
        """
        sizes = np.array([len(p) for p in probes])
        held = np.zeros((len(probes), members), bool)
        held[np.repeat(np.arange(len(probes)), sizes), np.concatenate(probes)] = True
        who, at = np.repeat(np.arange(len(probes)), len(self.roots)), np.tile(self.roots, len(probes))
        shared, found = np.zeros(len(at), np.int64), []
        while len(at):
            length = self.length[at]
            stops = np.cumsum(length)
            hits = held[np.repeat(who, length), self.tokens[_ranges(self.start[at], length)]]
            sums = np.concatenate([[0], np.cumsum(hits)])
            shared = shared + sums[stops] - sums[stops - length]
            sets = self.leaf[at]
            close = (sets >= 0) & (shared >= similar.overlap(self.sizes[sets] + sizes[who]))
            found.append((who[close], sets[close]))
            # At best, all members that remain below the node, or in the probe, are shared.
            left = np.minimum(self.most[at] - self.depth[at], sizes[who] - shared)
            on = shared + left >= similar.overlap(self.least[at] + sizes[who])
            first, below = self.bounds[at[on]], self.bounds[at[on] + 1] - self.bounds[at[on]]
            at, who, shared = self.children[_ranges(first, below)], np.repeat(who[on], below), np.repeat(shared[on], below)
        return np.concatenate([w for w, _ in found]), np.concatenate([s for _, s in found])


def link_sets(ids: np.ndarray, sets: list[np.ndarray], probes: np.ndarray, similar: Similarity) -> list[tuple[int, int]]:
    """Links that join all similar sets: from each set to the first of its group, not every pair.

    Each set for which ``probes`` holds is looked up among all ``sets``.
    """
    members, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(members), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(members))
    ends = np.cumsum([len(s) for s in sets])
    ranked = [np.sort(part) for part in np.split(rank[places], ends[:-1])]
    tree = PrefixTree(ranked)
    group = np.arange(len(ids))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    probes = np.flatnonzero(probes)
    together = max(1, PLACES_AT_ONCE // max(len(members), len(tree.tokens)))
    for first in range(0, len(probes), together):
        chosen = probes[first : first + together]
        found, partners = tree.partners([ranked[i] for i in chosen], len(members), similar)
        while (group != group[group]).any():
            group = group[group]
        apart = group[chosen[found]] != group[partners]
        for i, j in zip(chosen[found[apart]], partners[apart], strict=True):
            if (a := root(i)) != (b := root(j)):
                group[max(a, b)] = min(a, b)
    return [(int(ids[i]), int(ids[root(i)])) for i in np.flatnonzero(group != np.arange(len(ids)))]


def jaccard_components(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    The sets are the distinct runs of ``words`` words of the whole text, A-Z lower-cased,
    words standing between ASCII white space; a shorter text has one run, a text without
    words none. Returns one row per row of ``docs`` (doc_id, text): doc_id, n_shingles (the
    size of the set), component_id (the smallest doc_id reachable by links). Documents
    without words, and rows with a null doc_id, link with nothing. Other columns are not read.

    Runs are compared by 64-bit hash. A pair of similar sets goes unseen with a chance below
    one in 10**9.
    """
    similar = Similarity(percent)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                sets, ends = run_sets(batch.column(1), words)
                keys, stops = similar.meeting_keys(sets, ends)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mixed(sets + k))])[ends] for k in ODD[:2]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(np.diff(ends)),
                        *[pa.array(np.diff(s).view(np.int64)) for s in sums],
                        pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(keys.view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "key_a", "key_b", "keys"],
                )

    key = ["n_shingles", "key_a", "key_b"]
    described = stage(
        texts.mapInArrow(describe, "doc_id long, n_shingles long, key_a long, key_b long, keys array<long>"),
        "jaccard-sets",
    )
    classes = described.filter("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("set_id"))
    chosen = described.join(classes.select(F.col("set_id").alias("doc_id")), "doc_id", "left_semi")
    keyed = chosen.select(F.col("doc_id").alias("set_id"), F.explode("keys").alias("key"))
    # Forty-eight bits are enough to tell keys apart, and a chance match only costs a comparison.
    keyed = keyed.withColumn("key", F.shiftrightunsigned("key", 16))
    shared = (
        keyed.groupBy("key")
        .agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
        .filter("low < high")
        .select("key", "low")
    )
    possible = keyed.join(shared, "key").select(F.col("set_id").alias("src"), F.col("low").alias("dst"))
    clusters = component_labels(possible.distinct(), lambda df: stage(df, "jaccard-possible"))
    # Large clusters are dealt in blocks, and each pair of blocks meets in one task.
    sized = stage(
        clusters.withColumnRenamed("node", "doc_id").join(described.select("doc_id", "n_shingles").distinct(), "doc_id"),
        "jaccard-clusters",
    )
    blocks = sized.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_MEMBERS)).alias("blocks")
    )
    dealt = sized.join(blocks, "component").select(
        "doc_id", "component", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")
    )

    # Ids are one number each, so the row limit of this check also bounds the bytes sent. Beyond
    # it, all texts pass a shuffle once.
    clustered = texts.join(broadcast_if_small(sized.select("doc_id")), "doc_id", "left_semi")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                sets, ends = run_sets(batch.column("text"), words)
                members = pa.array([sets[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in ("doc_id", "component", "blocks", "block")], members],
                    ["doc_id", "component", "blocks", "block", "members"],
                )

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
        sets = [np.frombuffer(m, np.uint64) for m in rows["members"]]
        # Where two blocks meet, those of one are looked up among all.
        links = link_sets(rows["doc_id"].to_numpy(), sets, rows["block"].to_numpy() == key[1], similar)
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    links = (
        clustered.join(dealt, "doc_id")
        .mapInArrow(fill, "doc_id long, component long, blocks long, block long, members binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .groupBy("component", "low", "high")
        .applyInPandas(lambda key, rows: link(key, rows), "src long, dst long")
    )
    linked = component_labels(stage(links, "jaccard-links"), lambda df: stage(df, "jaccard-components"))
    # A class is as far from its partners as its set is; its smallest document stands for it.
    return (
        described.select("doc_id", *key)
        .join(classes, key, "left")
        .join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "set_id", "doc_id")).alias("component_id"))
    )
