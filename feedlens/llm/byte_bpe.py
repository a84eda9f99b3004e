"""Byte-level BPE token ids, from texts and back to bytes, with the tiktoken library.

The ranks come from a local file; its bytes travel with the tasks, so executors need no
copy. Long texts are encoded in pieces cut where the split pattern always starts a new
match, which gives the same ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How texts are split before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16
ROWS_AT_ONCE = 256
# A letter or digit before a space: no match spans it, whatever stands around.
SAFE_CUT = re.compile(r"[^\W_](?= )")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(n) for t, n in pairs}, special_tokens={}
    )


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only at safe places."""
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def encode_texts(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text): doc_id, ids (array of int).

    A null text counts as empty and has no ids. Text that looks like a special token is
    ordinary text. Rows are kept one for one; other columns are not read.
    """
    ranks = Path(rank_file).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoding(ranks, pattern)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                ids, ends = [], [0]
                for text in batch.column(1):
                    found = [np.array(encoder.encode_ordinary(p), np.int32) for p in pieces(text.as_py() or "")]
                    ids += found
                    ends.append(ends[-1] + sum(map(len, found)))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; they need not be valid UTF-8 for
    every list of ids. A null list gives no bytes; an id without a rank fails."""
    ranks = Path(rank_file).read_bytes()

    def decode(lists: pd.Series) -> pd.Series:
        encoder = _encoding(ranks, pattern)
        return pd.Series([b"" if ids is None else encoder.decode_bytes(ids.tolist()) for ids in lists], dtype=object)

    return encoded.withColumn("decoded", F.pandas_udf(decode, "binary")("ids"))


def little_endian(ids: Column) -> Column:
    """Ids as unsigned 32-bit little-endian bytes, the layout training loaders map into memory."""

    def pack(lists: pd.Series) -> pd.Series:
        return pd.Series([b"" if ids is None else ids.astype("<u4").tobytes() for ids in lists], dtype=object)

    return F.pandas_udf(pack, "binary")(ids)
