"""Words and word runs of many texts at once, as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: (codes, vocabulary, ends).

    ``codes`` lists the words of all texts in order as places in ``vocabulary``; the words
    of text i stand between ends[i] and ends[i + 1]. A null text has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    encoded = lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    # White space at either end of a text leaves an empty word there.
    if len(empty := np.flatnonzero(vocabulary == "")):
        kept = codes != empty[0]
        ends = np.concatenate([[0], np.cumsum(kept)])[ends]
        codes = codes[kept]
    return codes, vocabulary, ends


def hash_words(vocabulary: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(vocabulary.astype(object), categorize=False) if len(vocabulary) else np.zeros(0, np.uint64)


def run_hashes(hashes: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie within one text: (runs, ends).

    ``hashes`` has a hash for each word. A text with fewer words, but some, has one run:
    all its words.
    """
    counts = np.diff(ends)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_ends = np.concatenate([[0], np.cumsum(runs)])
    starts = np.repeat(ends[:-1] - out_ends[:-1], runs) + np.arange(out_ends[-1])
    length = np.repeat(np.minimum(counts, size), runs)
    total = length.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        part = padded[starts + k] * ODD[k]
        total += part if not len(part) or length.min() > k else np.where(length > k, part, np.uint64(0))
    return mixed(total), out_ends
