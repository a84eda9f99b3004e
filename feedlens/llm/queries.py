"""Each operator applied to its whole table: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    byte_bpe,
    decontamination,
    disclosure,
    exact_dedup,
    jaccard_join,
    minhash_dedup,
    quality_model,
    resampling,
    token_alignment,
    url_filter,
    warc_archive,
)
from feedlens.llm.url_filter import Rule
from feedlens.plans.storage import scratch_path

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rank_file() -> str:
    return tokenizer_file("byte_bpe_50k.tiktoken")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the records back, and say what each is and what it refers to."""
    archive = scratch_path(spark, "archive")
    warc_archive.write_archive(_table(spark, tables_dir, "pages"), archive)
    records = warc_archive.read_archive(
        spark,
        archive,
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=warc_archive.base32_sha1(F.col("payload")),
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        warc_archive.header_field("WARC-Type").alias("record_type"),
        F.regexp_extract(warc_archive.header_field("WARC-Refers-To"), "<urn:page:(.*)>", 1)
        .cast("long")
        .alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every page by the allow and block list."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and return counts and digests of both."""
    encoded = byte_bpe.encode_texts(_table(spark, tables_dir, "documents"), rank_file())
    return byte_bpe.decode_ids(encoded, rank_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_bpe.little_endian(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn quality from the labelled documents that are not held out, then score every document."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_model.learn_quality(docs, _table(spark, tables_dir, "labels"))
    return quality_model.score_quality(docs, model).select(
        "doc_id",
        quality_model.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group it forms with documents that share nine tenths of their word runs."""
    return jaccard_join.jaccard_components(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.benchmark_leaks(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the personal data in it and the words that would disclose it."""
    base = disclosure.span_list(*disclosure.KINDS)
    return disclosure.private_spans(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in disclosure.KINDS],
        F.sha2(base, 256).alias("base_sha256"),
        disclosure.span_list(*disclosure.KINDS, "term").alias("spans"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how the tokens of two tokenizers correspond."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.tokenizer_alignment(_table(spark, tables_dir, "documents"), *files)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the tenth of the documents that is drawn to resemble the benchmark's texts."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def minhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its group of near copies and whether it stays."""
    return minhash_dedup.minhash_duplicates(_table(spark, tables_dir, "documents"))
