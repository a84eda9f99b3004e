import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from feedlens.functions import sizing
from feedlens.llm import token_alignment
from feedlens.llm.sparse import Rows, product, product_sizes
from tests.llm.rows import DOCS, docs_of

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_shared", "groups_sha256", "n_best", "count_sum"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [(os.path.join(folder, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned(texts, files):
    """What ``tokenizer_alignment`` returns, by comparing the byte ranges of all tokens of a text."""
    a_model = tokenizers.Tokenizer.from_file(files[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    both = token_alignment.Tokenizers(*(open(f, "rb").read() for f in files))
    found, counts = [], Counter()
    for i, text in texts:
        text = text or ""
        sides = []
        for ids, words in ((a_model.encode(" " + text, add_special_tokens=False).ids, both.a), (b_model.encode(text), both.b)):
            ends = np.cumsum([len(words.bytes[t]) for t in ids]).tolist()
            sides.append([(e - len(words.bytes[t]), e, t) for e, t in zip(ends, ids, strict=True)])
            if not text or b"".join(words.bytes[t] for t in ids) != (" " + text).encode():
                sides = None
                break
        if not sides:
            found.append((i, 0, 0, 0, [], 0, ""))
            continue
        a, b = sides
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = [[[t for s, e, t in side if low < e <= high] for side in sides] for low, high in zip([0, *cuts], cuts)]
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        shared = sum(len(x) * len(y) for x, y in groups)
        found.append((i, len(a), len(b), len(groups), links, shared, hashlib.sha256(written.encode()).hexdigest()))
        counts.update(links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return Counter(
        (i, a, b, g, len(links), s, digest, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        for i, a, b, g, links, s, digest in found
    )


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_same_alignment_as_comparing_all_tokens(spark, files, monkeypatch, broadcast_rows):
    monkeypatch.setattr(sizing.broadcast_if_small, "__defaults__", (broadcast_rows,))
    pick = random.Random(4)
    texts = [(1, None), (2, ""), (3, " "), (4, "x"), (5, "  two  spaces\n\n"), (6, "naïve 日本語 😀😀 ▁ <|endoftext|> </s> <0x41>")]
    letters = "abcde  \n.,’é日😀\x00ﬁ"
    texts += [(10 + i, "".join(pick.choices(letters, k=pick.randrange(60)))) for i in range(60)]
    texts += [(7, "international understanding " * 200), (6, texts[5][1])]
    rows = token_alignment.tokenizer_alignment(docs_of(spark, texts), *files).select(*COLUMNS).collect()
    assert Counter(map(tuple, rows)) == aligned(texts, files)


def test_no_documents(spark, files):
    assert token_alignment.tokenizer_alignment(spark.createDataFrame([], DOCS), *files).collect() == []


def test_sparse_product_is_the_dense_one():
    pick = np.random.default_rng(3)
    for _ in range(20):
        a, b = pick.random((6, 9)) < 0.3, pick.random((9, 7)) < 0.3
        sparse = [Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1], m.shape[1]) for m in (a, b)]
        dense = np.zeros((6, 7), int)
        rows, columns, values = product(*sparse)
        dense[rows, columns] = values
        assert (dense == a.astype(int) @ b.astype(int)).all()
        assert (product_sizes(*sparse) == dense.sum(1)).all()
        assert (sparse[0].transposed().columns == np.nonzero(a.T)[1]).all()


def test_pairs_within_a_group():
    found = token_alignment.align(np.array([1, 2, 3]), np.array([4, 5]), np.array([2, 2, 1]), np.array([3, 2]))
    assert list(zip(*found.shared(), strict=True)) == [(i, j) for i in range(3) for j in range(2)]
    assert found.shared_count() == 6
