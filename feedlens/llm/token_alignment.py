"""Align the tokens that two tokenizers give the same text, through the bytes they cover.

For each text, one sparse matrix says which bytes the tokens of a byte-level BPE (A) cover, another
the same for a piece model with byte fallback (B). The first times the transpose of the second
links tokens that overlap. Where tokens of both end at the same byte, the text is cut into
groups; the groups' matrices multiply to the links of all A and B tokens within one group.

The pairs of ids that overlap are counted over the whole corpus, which tells how well a text's
links agree with how the two vocabularies usually correspond.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.sizing import broadcast_if_small
from feedlens.llm.byte_bpe import SPLIT_PATTERN, pieces
from feedlens.llm.sparse import Rows, product, product_sizes
from feedlens.plans.storage import stage

ROWS_AT_ONCE = 256
# An A id and a B id share one number: both vocabularies stay far below this size.
PAIR = 1 << 24


class ByteLevel:
    """A byte-level BPE read from its JSON file: ids of texts, and the bytes of each id.

    Merges are tried in the order of the file, which is what ranks say to the tiktoken library; it
    gives the same ids as the file's own library in a fraction of the time.
    """

    def __init__(self, file: bytes):
        model = json.loads(file)["model"]
        letters = byte_letters()
        spelled = lambda token: bytes(map(letters.__getitem__, token))
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ranked = [*(bytes([b]) for b in letters.values()), *(spelled(a + b) for a, b in merges)]
        if len(set(ranked)) != len(ranked):
            raise ValueError("two merges give the same token")
        ids = {spelled(t): i for t, i in model["vocab"].items() if all(c in letters for c in t)}
        self.ids = np.array([ids[token] for token in ranked])
        self.bytes = [b""] * (max(model["vocab"].values()) + 1)
        for token in ranked:
            self.bytes[ids[token]] = token
        ranks = {token: rank for rank, token in enumerate(ranked)}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        found = [self.encoding.encode_ordinary(piece) for piece in pieces(text)]
        return self.ids[np.array([rank for ranks in found for rank in ranks] if len(found) > 1 else found[0], np.int64)]


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, with the byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for those from U+0100.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Pieces:
    """A sentencepiece model with byte fallback: ids of texts, and the bytes of each id."""

    def __init__(self, file: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=file)

        def spelled(piece: str) -> bytes:
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

        self.bytes = [spelled(self.processor.id_to_piece(i)) for i in range(len(self.processor))]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.processor.encode(text), np.int64)


class Tokenizers:
    """Both tokenizers, with the lengths of their tokens and the digits of their ids."""

    def __init__(self, byte_level_file: bytes, piece_file: bytes):
        self.a, self.b = ByteLevel(byte_level_file), Pieces(piece_file)
        self.lengths = [np.array([len(t) for t in side.bytes]) for side in (self.a, self.b)]
        # Each id of A, then each of B, before a comma, a bar and a semicolon.
        sizes = [len(side.bytes) for side in (self.a, self.b)]
        self.written = [f"{i}{sign}" for size in sizes for i in range(size) for sign in ",|;"]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of A and B for ``text`` after a space; None without text or where either changes its bytes."""
        if not text:
            return None
        whole = (" " + text).encode()
        both = self.a.encode(" " + text), self.b.encode(text)
        kept = all(b"".join(map(s.bytes.__getitem__, i.tolist())) == whole for s, i in zip((self.a, self.b), both, strict=True))
        return both if kept else None


@lru_cache(maxsize=1)
def load_tokenizers(byte_level_file: bytes, piece_file: bytes) -> Tokenizers:
    return Tokenizers(byte_level_file, piece_file)


class Alignment(NamedTuple):
    """Tokens of one text by id, their groups, and the links between tokens that overlap."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray

    def shared(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of all A and B tokens that stand in one group: (A, B)."""
        rows, columns, _ = product(*self._incidence())
        return rows, columns

    def shared_count(self) -> int:
        """How many links ``shared`` has, however large the groups are."""
        return int(product_sizes(*self._incidence()).sum())

    def _incidence(self) -> tuple[Rows, Rows]:
        groups = int(self.group_a[-1]) + 1 if len(self.group_a) else 0
        one_each = lambda group: Rows(np.arange(len(group) + 1), group, groups)
        return one_each(self.group_a), one_each(self.group_b).transposed()

    def written(self, tokenizers: Tokenizers) -> str:
        """All groups in order: ids of A, a bar, ids of B, with a semicolon between groups."""
        order = np.argsort(np.concatenate([2 * self.group_a, 2 * self.group_b + 1]), kind="stable")
        last_a = np.diff(self.group_a, append=-1) != 0
        last_b = np.diff(self.group_b, append=-1) != 0
        codes = np.concatenate([3 * self.a + last_a, 3 * (self.b + len(tokenizers.a.bytes)) + 2 * last_b])[order]
        return "".join(map(tokenizers.written.__getitem__, codes.tolist()))[:-1]


def align(a: np.ndarray, b: np.ndarray, lengths_a: np.ndarray, lengths_b: np.ndarray) -> Alignment:
    """Align token ids ``a`` and ``b``, which cover the same bytes in order, given each token's bytes."""
    over_a, over_b = Rows.from_lengths(lengths_a), Rows.from_lengths(lengths_b)
    link_a, link_b, _ = product(over_a, over_b.transposed())
    ended = np.zeros(over_a.width + 1, bool)
    ended[over_a.ends] = True
    both = over_b.ends[1:][ended[over_b.ends[1:]]]
    # A token belongs to the group that ends where it does, or after it.
    return Alignment(a, b, np.searchsorted(both, over_a.ends[1:]), np.searchsorted(both, over_b.ends[1:]), link_a, link_b)


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, groups_sha256 string, links array<long>"


def align_texts(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The alignment of every whole text of ``docs`` (doc_id, text), a row each.

    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links (overlaps), n_shared (pairs within
    groups), groups_sha256 (digest of all groups written out), links (each overlap's A id times
    2**24 plus its B id). A text that is null or empty, or that one of the tokenizers does not keep
    byte for byte, has no tokens: zeros, no digest and no links.
    """
    files = Path(byte_level_file).read_bytes(), Path(piece_file).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(*files)

        def describe(text: str) -> tuple:
            tokens = tokenizers.encode(text)
            if tokens is None:
                return 0, 0, 0, 0, 0, "", np.zeros(0, np.int64)
            found = align(*tokens, *(sizes[ids] for sizes, ids in zip(tokenizers.lengths, tokens, strict=True)))
            digest = hashlib.sha256(found.written(tokenizers).encode()).hexdigest()
            links = found.a[found.link_a] * PAIR + found.b[found.link_b]
            return len(found.a), len(found.b), int(found.group_a[-1]) + 1, len(links), found.shared_count(), digest, links

        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                *columns, links = zip(*(describe(t or "") for t in batch.column(1).to_pylist()), strict=True)
                ends = np.cumsum([0, *map(len, links)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(links)))
                names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_shared", "groups_sha256", "links"]
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns), lists], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ALIGNED)


def tokenizer_alignment(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """``align_texts`` with how the links of each text compare with the whole corpus.

    An id pair's count is the number of links that hold it, over all of ``docs``. Adds n_best (links
    whose count is the highest that their B id has with any A id, ties included) and count_sum
    (the counts of all links added up); drops links. One row per row of ``docs``.
    """
    aligned = stage(
        align_texts(docs, byte_level_file, piece_file).withColumn("row", F.monotonically_increasing_id()), "token-links"
    )
    links = aligned.select("row", F.explode("links").alias("pair"))
    pairs = stage(links.groupBy("pair").agg(F.count("*").alias("count")), "token-pairs")
    best = pairs.groupBy(F.pmod("pair", F.lit(PAIR)).alias("b")).agg(F.max("count").alias("most"))
    known = pairs.join(best, F.pmod("pair", F.lit(PAIR)) == F.col("b")).select(
        "pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best")
    )
    sums = (
        links.join(broadcast_if_small(stage(known, "token-counts")), "pair")
        .groupBy("row")
        .agg(F.sum("best").alias("n_best"), F.sum("count").alias("count_sum"))
    )
    none = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        *[c for c in aligned.columns if c not in ("row", "links")],
        F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"),
    )
