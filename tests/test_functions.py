from pyspark.sql import functions as F

from feedlens.functions.text import jvm_trim, token_count, token_set, utf16_length, valid_post


def one(spark, expr, *values, schema="a string, b string"):
    row = spark.createDataFrame([values], schema).select(expr.alias("x")).first()
    return row["x"]


def test_trim_strips_control_characters_but_not_no_break_space(spark):
    assert one(spark, jvm_trim(F.col("a")), " \t\r\n name \x0b", None) == "name"
    assert one(spark, jvm_trim(F.col("a")), " name ", None) == " name "


def test_utf16_length_counts_emoji_as_two(spark):
    assert one(spark, utf16_length(F.col("a")), "scala \U0001F600", None) == 8
    assert one(spark, utf16_length(F.col("a")), "数据é", None) == 3


def test_tokens_are_lowercase_distinct_and_keep_punctuation(spark):
    tokens = one(spark, token_set(F.col("a"), F.col("b")), "Scala and scala", "SCALA beats Python,")
    assert sorted(tokens) == ["and", "beats", "python,", "scala"]


def test_tokens_split_on_vertical_tab_not_on_no_break_space(spark):
    tokens = one(spark, token_set(F.col("a"), F.col("b")), "\ta\x0bb", "x y")
    assert sorted(t for t in tokens if t) == ["a", "b", "x y"]
    assert one(spark, token_count(F.col("a"), F.col("b")), "\ta\x0bb", "x y") == 3


def test_lowercase_uses_full_unicode_mapping(spark):
    tokens = one(spark, token_set(F.col("a"), F.col("b")), "İzmo", "ΟΔΟΣ")
    assert "i̇zmo" in tokens and "οδος" in tokens


def test_valid_post_rules(spark):
    cases = [
        (" ", "scala", True),  # a blank title passes
        ("", "scala", False),
        ("t", " \t\n\x0b", False),
        ("t", " ", True),  # no-break space is above U+0020
        ("t", "\U0001F600", True),
        (None, "x", False),
        ("t", None, False),
    ]
    for title, body, expected in cases:
        assert one(spark, valid_post(F.col("a"), F.col("b")), title, body) is expected, (title, body)
