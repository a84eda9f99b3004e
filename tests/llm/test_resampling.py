import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from feedlens.llm import resampling
from tests.llm.rows import DOCS, docs_of


def drawn(texts, target, percent, longest):
    """What ``resample`` returns, worked out row by row."""

    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(f.encode()) % 10_000 for f in found], len(words)

    corpus = Counter(b for _, t in texts for b in features(t)[0])
    wanted = Counter(b for t in target for b in features(t)[0])
    size, wanted_size = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    rows, able = [], []
    for i, text in texts:
        found, words = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * wanted_size))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        number = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((number + 0.5) / 4294967296)))
        rows.append([i, len(found), weight, score, None])
        if words >= 20:
            able.append(rows[-1])
    able.sort(key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize(("percent", "longest", "segment"), [(10, 1, 10_000), (50, 1, 4), (100, 2, 2)])
def test_same_draw_as_row_by_row(spark, odd_texts, monkeypatch, percent, longest, segment):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", segment)
    texts = odd_texts + [(100 + i, f"Ünïcode 42 word{i} " * (i % 30)) for i in range(80)]
    target = ["word1 word2 word3", None, "42 word5 a-b_c word5"]
    docs = docs_of(spark, texts).repartition(5)
    rows = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest).collect()
    assert Counter(map(tuple, rows)) == drawn(texts, target, percent, longest)


def test_no_documents_and_no_target(spark):
    nothing = spark.createDataFrame([], DOCS)
    assert resampling.resample(nothing, nothing).collect() == []
    texts = [(i, f"some words {i} " * 10) for i in range(20)]
    rows = resampling.resample(docs_of(spark, texts), nothing).collect()
    assert Counter(map(tuple, rows)) == drawn(texts, [], 10, 1)


def test_documents_without_id_are_not_drawn(spark):
    texts = [(None, "word " * 30), (1, "word " * 30)]
    rows = resampling.resample(docs_of(spark, texts), docs_of(spark, texts), percent=100).collect()
    assert {(r.doc_id, r.score is None, r["rank"]) for r in rows} == {(None, True, None), (1, False, 1)}
