"""Each operator on a few made-up rows, against a plain statement of the same rule."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlens.llm import byte_bpe, decontamination, disclosure, exact_dedup, jaccard_join, quality_model
from feedlens.llm import quote_linking, url_filter, warc_archive
from feedlens.llm.url_filter import Rule
from tests.llm.rows import DOCS, WORDS, docs_of

def test_exact_duplicates(spark, odd_texts):
    plain = {i: re.sub("[ \t-\r]", "", t or "") for i, t in odd_texts}
    for key in ({}, {"capacity": 2}, {"hash_key": lambda c: __import__("pyspark").sql.functions.length(c).cast("long")}):
        rows = exact_dedup.exact_duplicates(docs_of(spark, odd_texts), **key).collect()
        assert len(rows) == len(odd_texts)
        for r in rows:
            group = [(-len(t or ""), i) for i, t in odd_texts if plain[i] == plain[r.doc_id]]
            digest = hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
            keep = min(group)[1]
            assert tuple(r) == (r.doc_id, keep, len(group), r.doc_id == keep, digest)


def test_jaccard_components(spark, odd_texts):
    def runs(text):
        words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: runs(t) for i, t in odd_texts}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    rows = jaccard_join.jaccard_components(docs_of(spark, odd_texts)).collect()
    assert sorted(map(tuple, rows)) == sorted((i, len(sets[i]), group[i]) for i, _ in odd_texts)


def test_tokens_round_trip(spark, odd_texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(docs_of(spark, odd_texts), ranks)
    whole = byte_bpe._encoding(open(ranks, "rb").read(), byte_bpe.SPLIT_PATTERN)
    texts = dict(odd_texts)
    for r in byte_bpe.decode_ids(encoded, ranks).collect():
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
        assert r.ids == whole.encode_ordinary(texts[r.doc_id] or "")


def test_long_texts_are_cut_only_between_matches():
    text = "Don't stop   now, 12 times\n\n ok " * 200
    assert "".join(byte_bpe.pieces(text, 50)) == text
    assert all(re.search(r"\w$", p) for p in list(byte_bpe.pieces(text, 50))[:-1])


def test_leaks_with_changed_values(spark):
    item = "If Alice buys 12 apples and 7 pears for 5 dollars, how many fruits does Alice carry home today?"
    again = item.replace("Alice", "Bob").replace("12", "30").replace("7", "9")
    texts = [(1, f"Intro. {item} End."), (2, again), (3, "Nothing of this kind stands in here at all."), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(8, item), (9, None), (10, "")], "item_id long, text string")
    found = decontamination.benchmark_leaks(docs_of(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.same_values) for r in found) == [(1, 8, True), (2, 8, False)]
    assert decontamination.benchmark_leaks(docs_of(spark, texts), benchmark.limit(0)).count() == 0


def test_personal_data(spark):
    # All addresses and numbers are made up for the test.
    text = "é a.b@c.example.org, _x@y.z; 10.0.0.1.2 300.1.1.1; 4111 1111 1111 1111 +49 (30) 123-4567 +1 2"
    rows = disclosure.private_spans(docs_of(spark, [(1, text), (2, None), (3, "plain"), (4, "9" * 50_000)])).collect()
    found = {r.doc_id: r for r in rows}
    value = lambda kind: [s.value for s in found[1][kind] if text[s.start : s.end] == s.value]
    assert value("email") == ["a.b@c.example.org", "_x@y.z"] and value("ip") == ["10.0.0.1"]
    assert value("card") == ["4111 1111 1111 1111"] and value("phone") == ["+49 (30) 123-4567"]
    assert not any(found[i][k] for i in (2, 3, 4) for k in disclosure.KINDS)


def test_words_beside_a_value_that_give_it_away(spark):
    # The address and the nickname are made up; the nickname stands nowhere but beside it.
    texts = [(i, f"{WORDS[i]} {WORDS[i + 1]} write to zorro at z@mail.example {WORDS[i + 2]} soon") for i in range(5)]
    texts += [(i, "write to someone at home soon " * 40) for i in range(10, 14)]
    cleaned = {r.doc_id: r.text for r in disclosure.sanitise(docs_of(spark, texts)).collect()}
    assert "zorro" not in cleaned[0] and "z@mail" not in cleaned[0] and "write to" in cleaned[0]
    assert cleaned[10] == texts[5][1]


def test_archive(spark, scratch):
    pages = [(1, "http://a/", "<p>é"), (2, "http://b/\n", "<p>é"), (3, None, None), (4, "c", ""), (5, "d", "x")]
    folder = f"{scratch}/archive"
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    digest = base64.b32encode(hashlib.sha1("<p>é".encode()).digest()).decode()
    found = {r.page_id: r for r in warc_archive.read_archive(spark, folder).collect()}
    assert {i: bytes(r.payload).decode() for i, r in found.items()} == {i: h or "" for i, _, h in pages}
    assert "WARC-Type: revisit" in found[1].header and "WARC-Refers-To: <urn:page:2>" in found[1].header
    assert f"sha1:{digest}" in found[2].header and "WARC-Type: response" in found[2].header
    assert spark.read.parquet(f"{folder}/payloads").count() == 3


def test_url_rules(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "a.com", "/en/"), Rule("allow", "www.a.com", "/en/"), Rule("block", "net", "/pri")]
    urls = ["http://x.A.com/en/1?q", "https://www.a.com/en/", "http://aa.com/en/", "http://b.net/private#x", "http://b.net/p", "com/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert [rows[i] for i in range(7)] == [
        ("a.com/en/", "block"), ("www.a.com/en/", "allow"), ("com/", "allow"), ("net/pri", "block"),
        (None, "allow"), (None, "allow"), (None, "allow"),
    ]


def test_quotes_become_replies(spark):
    # A made-up exchange.
    turns = [
        (1, 0, "a", "Where is it? I looked everywhere."),
        (1, 1, "b", "> Where is it? I looked\n> everywhere.\nIn the garden."),
        (1, 2, "a", "On Monday, b wrote:\n> > Where is it?\n> In the garden.\nFound it!"),
        (1, 3, "c", "> I looked everywhere.\nMe too."),
        (2, 0, "a", None),
    ]
    rows = quote_linking.reply_threads(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    found = {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread) for r in rows}
    assert found[1, 1] == ("In the garden.", 0, 0) and found[1, 2] == ("Found it!", 1, 0)
    assert found[1, 3] == ("Me too.", 0, 0) and found[2, 0] == ("", None, 0)


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3))
    label = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x[:3000], label[:3000], rounds=60)
    assert ((model.score(x[3000:]) >= 0.5) == label[3000:]).mean() > 0.9


def test_held_out_quality(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
    model = quality_model.learn_quality(read("documents"), read("labels"))
    scored = quality_model.score_quality(read("documents"), model).join(read("labels"), "doc_id")
    held = scored.filter(quality_model.held_out(scored["doc_id"])).select("score", "quality").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in held]) > 0.95
    assert quality_model.score_quality(docs_of(spark, [(1, None), (2, "")]), model).count() == 2


@pytest.mark.parametrize("percent", [80, 90])
def test_prefix_tree_finds_every_similar_set(percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PLACES_AT_ONCE", 3000)
    rng, similar = np.random.default_rng(percent), jaccard_join.Similarity(percent)
    sets = []
    for size in (1, 4, 12, 40, 200):
        base = rng.integers(0, 1 << 62, size)
        for cut in range(12):
            changed = np.concatenate([base[cut * size // 40 :], rng.integers(0, 1 << 62, cut * size // 60)])
            sets.append(np.unique(changed).astype(np.uint64))
    sets = list({s.tobytes(): s for s in sets}.values())
    keys, ends = similar.meeting_keys(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    links = jaccard_join.link_sets(np.arange(len(sets)), sets, np.ones(len(sets), bool), similar)
    linked, expected = list(range(len(sets))), list(range(len(sets)))

    def join(group, a, b):
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group[:] = [new if g == old else g for g in group]

    for a, b in links:
        join(linked, a, b)
    for a in range(len(sets)):
        for b in range(a):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                join(expected, a, b)
                assert np.intersect1d(keys[ends[a] : ends[a + 1]], keys[ends[b] : ends[b + 1]]).size
    assert linked == expected and len(set(expected)) < len(sets)


def leaks_of(texts, items):
    held = decontamination.Benchmark(list(enumerate(items)))
    found = held.find(pa.array(texts))
    found = found[found["covered"] >= decontamination.LEAST_SHARE]
    return sorted(zip(found["row"].tolist(), found["item"].tolist(), (~found["changed"].astype(bool)).tolist(), strict=True))


def test_each_occurrence_of_an_item_has_its_own_values():
    item = "a shop sells 12 red apples and 7 green pears for 5 dollars so how many fruits are left after 3 were eaten"
    # Ties between the copies fall to different ones for different values.
    sheets = []
    for first in range(20, 60):
        other = item.replace("12", str(first)).replace("7", str(first + 41)).replace("5", str(first + 83)).replace("3", str(first + 127))
        sheets.append(f"{item} . {other}")
        sheets.append(f"{other} . {other} . {item}")
    assert leaks_of(sheets, [item]) == [(i, 0, True) for i in range(len(sheets))]


def test_changed_names_at_sentence_starts_are_found():
    item = "Tom has 3 apples. Tom buys 4 more apples. How many apples does Tom have now?"
    texts = [item.replace("Tom", "Ann"), "Once more: " + item, item.replace("Tom", "Ann").replace("apples", "boats")]
    assert leaks_of(texts, [item]) == [(0, 0, False), (1, 0, True)]


def test_short_items_and_sums_are_found_as_they_are():
    items = ["12 * 7 + 30 = ?", "Who wrote Hamlet?", None, ""]
    texts = ["Work out 12 * 7 + 30 = ? and go on.", "They asked: who wrote Hamlet? Nobody knew it then.", "12 / 7 + 31 = ? Who wrote Macbeth?", None]
    assert leaks_of(texts, items) == [(0, 0, True), (1, 1, True)]


def test_deeper_quotes_and_other_conversations_are_linked(spark):
    # A made-up exchange.
    turns = [
        (1, 0, "a", "The train leaves at nine."),
        (1, 2, "c", "> This message is gone.\n> > The train leaves at nine.\nThanks."),
        (1, 3, "a", ">> The train leaves at nine.\nRight."),
        (2, 0, "b", "> The train leaves at nine.\nFrom which platform?"),
        (2, 1, "b", "> Never said.\nHello?"),
    ]
    rows = quote_linking.reply_threads(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    found = {(r.conv_id, r.turn): (r.reply_conv, r.reply_to, r.thread) for r in rows}
    assert found[1, 2] == found[1, 3] == (1, 0, 0)
    assert found[2, 0] == (1, 0, 0) and found[2, 1] == (None, None, 1)


def test_words_that_give_a_value_away_are_hidden_everywhere(spark):
    # The address and the nickname are made up.
    texts = [(i, f"zorro z@mail.example {WORDS[i]} {WORDS[i + 1]} soon") for i in range(5)]
    texts += [(5, "é 😀\n at home " * 30 + "\t(Zorro), again"), (6, "write to someone at home soon " * 40)]
    docs = docs_of(spark, texts)
    cleaned = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert not any("zorro" in text.lower() for text in cleaned.values())
    assert cleaned[5].startswith(texts[5][1][:300]) and cleaned[5].endswith("\t again") and cleaned[6] == texts[6][1]
