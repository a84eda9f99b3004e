import random
import re

import numpy as np
import pytest

from feedlens.llm import minhash_dedup
from feedlens.llm.minhash_dedup import Bands
from tests.llm.rows import DOCS, WORDS, docs_of


def runs(text, size=3):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(texts, percent):
    """The component of each document by comparing all pairs."""
    sets = {i: runs(t) for i, t in texts}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b) and component[i] < component[j]:
                    component[j], changed = component[i], True
    return {(i, len(sets[i]), component[i], component[i] == i) for i in sets}


@pytest.mark.parametrize("blocks", [None, 3])
def test_same_groups_as_all_pairs(spark, odd_texts, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(minhash_dedup, "BLOCK_DOCS", blocks)
    rows = minhash_dedup.minhash_duplicates(docs_of(spark, odd_texts)).collect()
    assert len(rows) == len(odd_texts)
    assert set(map(tuple, rows)) == groups(odd_texts, 85)


def test_chains_of_small_changes_are_one_group(spark):
    pick = random.Random(2)
    words = [pick.choice(WORDS) for _ in range(200)]
    texts = []
    for i in range(60):
        texts.append((100 - i, " ".join(words)))
        words[pick.randrange(200)] = f"new{i}"
    rows = minhash_dedup.minhash_duplicates(docs_of(spark, texts)).collect()
    assert set(map(tuple, rows)) == groups(texts, 85)
    assert {r.component_id for r in rows} == {41}


def test_no_documents(spark):
    assert minhash_dedup.minhash_duplicates(spark.createDataFrame([], DOCS)).collect() == []


def test_document_without_id_stays(spark):
    rows = minhash_dedup.minhash_duplicates(docs_of(spark, [(None, "a b c d"), (1, "a b c d")])).collect()
    assert {tuple(r) for r in rows} == {(None, 2, None, True), (1, 2, 1, True)}


def test_estimate_is_near_the_similarity():
    pick = np.random.default_rng(1)
    bands = Bands()
    for share in (0.3, 0.6, 0.85, 0.95):
        common = round(400 * share)
        pool = pick.integers(0, 2**64, 400 + (400 - common), dtype=np.uint64)
        a, b = pool[:400], np.concatenate([pool[:common], pool[400:]])
        true = common / (800 - common)
        _, low = minhash_dedup.sign(np.concatenate([a, b]), np.array([0, 400]), bands)
        assert abs(minhash_dedup.estimate(low[:1], low[1:], bands)[0, 0] - true) < bands.slack


def test_too_few_bands_are_refused(spark):
    with pytest.raises(ValueError, match="would miss"):
        minhash_dedup.minhash_duplicates(docs_of(spark, [(1, "a")]), percent=60)
