"""Text quality by a generalised additive model with pairwise interactions.

Each text becomes a few numbers, computed by Spark. Every feature has a lookup table over
its value ranges, and some pairs of features have a two-way table. Boosting fits them in
turn: each round visits every feature, fits a tree of at most four leaves to the current
errors over that feature's bins, and adds a small part of it to the table. A score is a sum
of table entries, so each feature's effect can be read off its table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows the model is fitted on, the first by a hash of their id.
SAMPLE_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
SMOOTH = 2.0


def text_features(text: Column) -> dict[str, Column]:
    """What the model looks at, by name; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    words = F.split(F.trim(text), r"\s+")
    count = F.size(words).cast("double")
    lines = F.split(text, "\n")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    return {
        "chars": F.length(text).cast("double"),
        "word_length": size / count,
        "upper": share(r"\p{Lu}"),
        "digits": share("[0-9]"),
        "symbols": share(r"[^\p{L}\p{N}\s.,]"),
        "stops": share("[.,]"),
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": size / F.size(lines),
    }


def _leaf(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    return grad / (hess + SMOOTH)


def _gain(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    return grad * grad / (hess + SMOOTH)


def _best_cut(grad: np.ndarray, hess: np.ndarray) -> int:
    """Where to cut ordered bins in two; the length when no cut helps."""
    g, h = np.cumsum(grad), np.cumsum(hess)
    gains = _gain(g, h) + _gain(g[-1] - g, h[-1] - h)
    at = int(np.argmax(gains))
    return at + 1 if gains[at] > _gain(g[-1], h[-1]) + 1e-9 else len(grad)


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int = 2) -> np.ndarray:
    """The value of each bin under a tree of ``depth`` levels over ordered bins."""
    cut = _best_cut(grad, hess) if depth and len(grad) > 1 else len(grad)
    if cut == len(grad):
        return np.full(len(grad), _leaf(grad.sum(), hess.sum()))
    return np.concatenate([_tree(grad[:cut], hess[:cut], depth - 1), _tree(grad[cut:], hess[cut:], depth - 1)])


def _pair_tree(grad: np.ndarray, hess: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree that cuts the rows of a table once, then each part's columns once; its gain."""
    best, most = np.full(grad.shape, _leaf(grad.sum(), hess.sum())), -1.0
    for row in range(1, len(grad)):
        values, total = np.empty(grad.shape), 0.0
        for part in (slice(None, row), slice(row, None)):
            g, h = grad[part].sum(0), hess[part].sum(0)
            cut = _best_cut(g, h)
            for side in (slice(None, cut), slice(cut, None)):
                values[part, side] = _leaf(g[side].sum(), h[side].sum())
                total += _gain(g[side].sum(), h[side].sum())
        if total > most:
            best, most = values, total
    return best, most


@dataclass
class AdditiveModel:
    """Cuts between bins and tables of log-odds, for single features and for pairs."""

    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    pair_tables: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``features``."""
        total = np.full(len(features), self.base)
        for f, (cuts, table) in enumerate(zip(self.cuts, self.tables, strict=True)):
            total += table[np.searchsorted(cuts, features[:, f], "right")]
        coarse = [np.searchsorted(c, features[:, f], "right") for f, c in enumerate(self.pair_cuts)]
        for (a, b), table in self.pair_tables.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _bin_cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.1, pairs: int = 6) -> AdditiveModel:
    """Fit to rows of numbers and 0/1 labels. One class alone gives a constant near its label, no rows one of 0.5."""
    if not len(labels):
        return AdditiveModel(0.0, [], [], [], {})
    width = features.shape[1]
    prior = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(
        float(np.log(prior / (1 - prior))),
        [_bin_cuts(features[:, f], BINS) for f in range(width)],
        [],
        [_bin_cuts(features[:, f], PAIR_BINS) for f in range(width)],
        {},
    )
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    at = [np.searchsorted(c, features[:, f], "right") for f, c in enumerate(model.cuts)]
    coarse = [np.searchsorted(c, features[:, f], "right") for f, c in enumerate(model.pair_cuts)]
    total = np.full(len(labels), model.base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return labels - p, p * (1 - p)

    def binned(weights: np.ndarray, a: int, b: int) -> np.ndarray:
        shape = len(model.pair_cuts[a]) + 1, len(model.pair_cuts[b]) + 1
        return np.bincount(coarse[a] * shape[1] + coarse[b], weights, shape[0] * shape[1]).reshape(shape)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            grad, hess = errors()
            step = rate * _tree(np.bincount(at[f], grad, len(table)), np.bincount(at[f], hess, len(table)))
            table += step
            total += step[at[f]]
    grad, hess = errors()
    gains = {ab: _pair_tree(binned(grad, *ab), binned(hess, *ab))[1] for ab in combinations(range(width), 2)}
    for ab in sorted(gains, key=gains.get, reverse=True)[:pairs]:
        model.pair_tables[ab] = np.zeros((len(model.pair_cuts[ab[0]]) + 1, len(model.pair_cuts[ab[1]]) + 1))
    for _ in range(rounds // 4):
        for (a, b), table in model.pair_tables.items():
            grad, hess = errors()
            step = rate * _pair_tree(binned(grad, a, b), binned(hess, a, b))[0]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def held_out(doc_id: Column) -> Column:
    """Rows kept from learning: those whose id has a CRC-32 that leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit the model on labelled texts: ``docs`` (doc_id, text), ``labels`` (doc_id, quality).

    At most ``sample_rows`` labelled documents that are not held out are used, so what
    reaches the driver is bounded at any size of the input. Null labels are skipped. Without any
    labelled text, the model says 0.5 for every text.
    """
    chosen = (
        labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_rows)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("quality", *[c.alias(n) for n, c in text_features(F.col("text")).items()])
        .toPandas()
    )
    # Sorted, so that the sums, and with them the model, do not depend on the order of arrival.
    found = np.array(sorted(rows.itertuples(index=False, name=None)), float).reshape(len(rows), len(rows.columns))
    return fit(found[:, 1:], found[:, 0])


def score_quality(docs: DataFrame, model: AdditiveModel, name: str = "score") -> DataFrame:
    """Every row of ``docs`` with a column ``name``: how likely its whole text has label 1, from 0 to 1.

    A null text counts as empty; an existing column of that name is replaced.
    """

    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(model.score(np.column_stack(columns)))

    features = text_features(F.col("text"))
    return docs.withColumn(name, F.pandas_udf(score, "double")(*features.values()))
