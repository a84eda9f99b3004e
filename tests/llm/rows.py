"""Small made-up documents for the tests of this folder."""

DOCS = "doc_id long, text string, source string, score string"
WORDS = [f"word{i}" for i in range(400)]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, None, "x") for i, t in texts], DOCS)
