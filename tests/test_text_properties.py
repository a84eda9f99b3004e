"""The text expressions agree with a plain-Python statement of the same rules on
generated strings mixing the awkward characters found in feeds."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions.text import jvm_trim, token_set, utf16_length, valid_post

ALPHABET = list("abcXYZ ,.#+-") + ["\t", "\n", "\r", "\x0b", "\x0c", "\x00", "\x1f", " ", "é", "Σ", "ς",
                                    "İ", "数", "\U0001F600", "\U0001F680"]
texts = st.text(alphabet=ALPHABET, max_size=30)


def _python_tokens(title, body):
    pieces = re.split(r"[\t\n\x0b\x0c\r ]+", (title + " " + body).lower())
    return sorted({p for p in pieces if p})


def _python_trim(s):
    start, end = 0, len(s)
    while start < end and ord(s[start]) <= 0x20:
        start += 1
    while end > start and ord(s[end - 1]) <= 0x20:
        end -= 1
    return s[start:end]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=25))
def test_text_rules(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select(
        "a",
        "b",
        jvm_trim(F.col("a")).alias("trimmed"),
        utf16_length(F.col("a")).alias("units"),
        token_set(F.col("a"), F.col("b")).alias("tokens"),
        valid_post(F.col("a"), F.col("b")).alias("valid"),
    ).collect()
    for r in rows:
        assert r.trimmed == _python_trim(r.a)
        assert r.units == len(r.a.encode("utf-16-le")) // 2
        assert sorted(t for t in r.tokens if t) == _python_tokens(r.a, r.b)
        assert r.valid == (r.a != "" and any(ord(c) > 0x20 for c in r.b))
