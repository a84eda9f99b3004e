import re
import unicodedata
from collections import Counter

import pytest

from feedlens.operators import annotations
from feedlens.operators.posts import valid_post_rows
from feedlens.plans import queries
from feedlens.plans.inputs import FeedInputs
from tests import plain
from tests.helpers import fetch_rows, listing, log_df, post


def same(name):
    return re.sub(plain.SPACE, " ", name.lower())


def stretches(text, names):
    """Every whole-word stretch of ``text`` that equals a name, by trying all stretches between word ends."""
    word = lambda i: 0 <= i < len(text) and unicodedata.category(text[i])[0] in "LMN"
    starts = [i for i in range(len(text)) if not word(i - 1)]
    stops = [i for i in range(1, len(text) + 1) if not word(i)]
    keys, longest = {same(n) for n in names}, max(len(n) for n in names) + 5
    found = {(a, b) for a in starts for b in stops if a < b <= a + longest and same(text[a:b]) in keys and text[a] > " " and text[b - 1] > " "}
    return {(a, b) for a, b in found if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in found)}


def annotated(log, dictionary):
    entities = set(dictionary)
    rows = Counter()
    for fetch in log:
        for position, _, title, selftext in plain.valid_posts(fetch):
            text = f"{title} {selftext}"
            for a, b in stretches(text, [n for _, n in entities]):
                for kind, name in entities:
                    if same(name) == same(text[a:b]):
                        rows[fetch["fetch_id"], position, a, kind, name, text[a:b]] += 1
    return rows


NAMES = [("Language", "C"), ("Language", "C++"), ("Language", "Java"), ("Place", "Java"), ("Place", "New York"), ("Org", "New York Times"),
         ("Org", ".NET"), ("Place", "İzmir"), ("Person", "ΟΔΟΣ"), ("Language", "java"), ("Language", "Java"), ("Person", "Ann-Lee"), ("Person", "é")]
TEXTS = ["C, C++ and C# but not Cc or c1", "Java, JAVA. javascript (java)", "in new \n\t york. New York  Times! new yorks", "x.NET .NET, a .net",
         "İZMİR izmir i̇zmir", "ΟΔΟΣ οδος οδοσ ΟΔΟΣ.α", "ann-lee Ann-Lees é É 日本Java日 😀Java😀", "Java"]


@pytest.mark.parametrize("names_at_once", [200_000, 3])
def test_names_in_running_text(spark, monkeypatch, names_at_once):
    monkeypatch.setattr(annotations, "NAMES_AT_ONCE", names_at_once)
    rows = fetch_rows([listing(*[post(t, f"\tabout {t}") for t in TEXTS], post("Java", " "))])
    log = log_df(spark, rows * 2)
    dictionary = spark.createDataFrame(NAMES, "entity_type string, entity_name string")
    found = annotations.entity_annotations(valid_post_rows(log), dictionary).collect()
    assert Counter(map(tuple, found)) == annotated(plain.once(plain.rows_of(log)), NAMES)
    assert annotations.entity_annotations(valid_post_rows(log), dictionary.limit(0)).collect() == []


def test_names_in_the_log(spark, data_dir):
    t = FeedInputs(spark, f"{data_dir}/sf0.001")
    dictionary = [(r.entity_type, r.entity_name) for r in t.dictionary.collect()]
    want = annotated(plain.once(plain.rows_of(t.log)), dictionary)
    assert Counter(map(tuple, queries.entity_annotations(spark, t.tables_dir).collect())) == want
    assert any(" " in name for *_, name, _ in want)
