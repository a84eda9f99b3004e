"""Cases that once went wrong; all texts are made up for the tests."""

import corpus_pipeline
from feedlens.llm import quality_model, quote_linking
from tests.llm.rows import DOCS, docs_of
from tests.llm.test_documents import leaks_of

TURNS = "conv_id long, turn int, role string, text string"


def test_without_labels_every_text_scores_a_half(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for docs in (docs_of(spark, [(1, "some text"), (2, None)]), spark.createDataFrame([], DOCS)):
        scored = quality_model.score_quality(docs, quality_model.learn_quality(docs, labels)).collect()
        assert [r.score for r in scored] == [0.5] * docs.count()


def test_quality_stage_keeps_a_score_column(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = docs_of(spark, [(1, "some text")])
    assert corpus_pipeline.keep_good_texts(spark, docs, scratch).collect() == docs.collect()


def test_a_short_quote_is_no_reply_to_a_stranger(spark):
    turns = [(1, 0, "a", "Thanks."), (2, 0, "b", "> Thanks.\nWhat for?"), (1, 1, "b", "> Thanks.\nNot at all.")]
    rows = quote_linking.reply_threads(spark.createDataFrame(turns, TURNS)).collect()
    assert {(r.conv_id, r.turn): r.reply_to for r in rows} == {(1, 0): None, (2, 0): None, (1, 1): 0}


def test_numbers_in_words_may_change():
    item = "A farmer has fifteen sheep in a field and buys ninety-two more at the market so how many sheep are there"
    assert leaks_of([item.replace("fifteen", "forty").replace("ninety-two", "sixty")], [item]) == [(0, 0, False)]
