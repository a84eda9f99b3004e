"""From raw documents to token ids: quality, repeated lines, near copies, benchmark leaks, tokens.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before kept, and
returns a DataFrame; ``run`` writes every result to the shared folder before the next stage
reads it, so a lost executor costs a stage at most. All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import byte_bpe, decontamination, jaccard_join, line_dedup, quality_model
from feedlens.llm.queries import rank_file
from feedlens.plans.storage import stage

# Near copies: runs of five words, similarity of at least 0.8.
NEAR_WORDS = 5
NEAR_PERCENT = 80


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the labelled ones, accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality_model.learn_quality(docs, labels)
    return quality_model.score_quality(docs, model, "_quality").filter("_quality >= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that stay elsewhere; a document may end up empty."""
    cleaned = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = jaccard_join.jaccard_components(docs, NEAR_WORDS, NEAR_PERCENT)
    copies = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left, proven to decode to its text."""
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, rank_file()), rank_file())
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality", keep_good_texts),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"corpus-{name}")
    return docs
