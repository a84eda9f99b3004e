"""Streaming jobs over the fetch log as it arrives.

The crawler lands fetch-log files in a folder; ``read_fetch_log_stream`` reads them
as a stream, oldest file first. A fetch may be delivered twice, and files may land late:
each job keeps the ids it has seen and counts every fetch once, whenever it arrives.

Every job writes through a sink that is safe to restart: file sinks commit through
their own log, and ``foreachBatch`` writers put each batch in its own folder
``batch_id=<n>/attempt=<id>``; a batch replayed after a failure writes a new attempt,
and readers take the newest attempt of each batch, so nothing counts twice and
nothing is deleted. Results are read back with the ``read_*`` helpers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators import entities as ent
from feedlens.operators import issues as iss
from feedlens.operators import posts as po
from feedlens.plans import jobs
from feedlens.plans.storage import write_version
from feedlens.sources.tables import FEED_FETCHES

LATE_LIMIT_HOURS = 72


def read_fetch_log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Fetch-log rows landed as Parquet files under ``landing_dir``, as a stream."""
    reader = spark.readStream.schema(FEED_FETCHES).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def once_per_fetch(stream: DataFrame, event_time: str | None = None, delay: str | None = None) -> DataFrame:
    """Each fetch once: later copies of a fetch_id are dropped, also across batches.

    Every id is remembered, so a file that lands late loses nothing; with the RocksDB state
    store the ids are kept on disk. Only where a job has a limit for late rows anyway,
    ``event_time`` and ``delay`` let ids be forgotten beyond it.
    """
    if event_time is None:
        return stream.dropDuplicates(["fetch_id"])
    return stream.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(["fetch_id"])


def _start(df: DataFrame, checkpoint: str, mode: str, trigger_once: bool):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if trigger_once else w


def _write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    write_version(df, f"{table_dir}/batch_id={batch_id}", key="attempt")


def _final_attempts(spark: SparkSession, table_dir: str) -> DataFrame:
    table = spark.read.option("basePath", table_dir).parquet(table_dir)
    final = table.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return table.join(final, ["batch_id", "attempt"], "left_semi")


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows of a table written one folder per batch (the newest attempt of each)."""
    return _final_attempts(spark, table_dir).drop("batch_id", "attempt")


def read_latest_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest snapshot of a table whose every batch writes a full snapshot."""
    table = _final_attempts(spark, table_dir)
    newest = table.select(F.max("batch_id")).scalar()
    return table.filter(F.col("batch_id") == newest).drop("batch_id", "attempt")


# ---- fetch dedup -----------------------------------------------------------------------------


def start_fetch_dedup(stream: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append each distinct fetch once to a Parquet table at ``out_dir``."""
    deduped = once_per_fetch(stream)
    return _start(deduped, checkpoint, "append", trigger_once).format("parquet").option("path", out_dir).start()


# ---- posts ingest ----------------------------------------------------------------------------


def start_posts_ingest(stream: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append valid posts to ``out_dir/posts`` and fetch/parse issues to ``out_dir/issues``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(jobs.ingested_posts(batch), f"{out_dir}/posts", batch_id)
        issues = iss.fetch_issues(po.fetch_counters(batch)).unionByName(iss.post_issue_rows(batch))
        _write_batch(issues, f"{out_dir}/issues", batch_id)
        batch.unpersist()

    return _start(once_per_fetch(stream), checkpoint, "append", trigger_once).foreachBatch(write).start()


# ---- issues ----------------------------------------------------------------------------------


def start_ingest_issues(stream: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append fetch and parse issues, one per failed fetch, unusable body or rejected child."""
    deduped = once_per_fetch(stream)
    issues = iss.fetch_issues(po.fetch_counters(deduped)).unionByName(iss.post_issue_rows(deduped))
    return _start(issues, checkpoint, "append", trigger_once).format("parquet").option("path", out_dir).start()


# ---- running counts --------------------------------------------------------------------------


def stream_mention_counts(stream: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Running mentions per (entity_type, entity_name) of a deduplicated stream."""
    ids = ent.detect(po.valid_post_rows(stream), dictionary)
    return ent.with_names(ids, dictionary).groupBy(*ent.ENTITY).agg(F.count("*").alias("mentions"))


def start_entity_counts(
    stream: DataFrame, dictionary: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Keep the entity counts table at ``out_dir`` current, one snapshot per batch."""
    counts = stream_mention_counts(once_per_fetch(stream), dictionary)

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_dir, batch_id)

    return _start(counts, checkpoint, "complete", trigger_once).foreachBatch(write).start()


def start_entity_top_k(
    stream: DataFrame, dictionary: DataFrame, out_dir: str, checkpoint: str, k: int = 10, trigger_once: bool = True
) -> StreamingQuery:
    """Refresh the top-k ranking at ``out_dir`` after every batch."""
    counts = stream_mention_counts(once_per_fetch(stream), dictionary)

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(ent.entity_top_k(batch, k), out_dir, batch_id)

    return _start(counts, checkpoint, "complete", trigger_once).foreachBatch(write).start()


def start_processing_stats(stream: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep the six-figure processing report at ``out_dir`` current."""
    counters = po.fetch_counters(once_per_fetch(stream))
    totals = counters.agg(
        F.count_if("has_body").cast("bigint").alias("feeds_success"),
        F.count_if(~F.col("has_body")).cast("bigint").alias("feeds_failed"),
        F.sum("posts_parsed").cast("bigint").alias("parsed"),
        F.sum("posts_valid").cast("bigint").alias("valid"),
        F.sum("valid_chars").cast("bigint").alias("chars"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        zero = F.lit(0).cast("bigint")
        parsed, valid, chars = (F.coalesce(F.col(c), zero) for c in ("parsed", "valid", "chars"))
        report = batch.select(
            "feeds_success",
            "feeds_failed",
            parsed.alias("posts_success"),
            F.col("feeds_failed").alias("posts_failed"),
            (parsed - valid).alias("posts_filtered"),
            F.coalesce(F.try_divide(chars, F.nullif(valid, zero)).cast("bigint"), zero).alias("avg_chars"),
        )
        _write_batch(report, out_dir, batch_id)

    return _start(totals, checkpoint, "complete", trigger_once).foreachBatch(write).start()


# ---- hourly windows --------------------------------------------------------------------------


def start_entity_counts_hourly(
    stream: DataFrame, dictionary: DataFrame, out_dir: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Mentions per (UTC hour of fetched_at, entity), appended once each hour is final.

    Fetches received more than 72 hours after they were fetched are dropped. The
    watermark trails the newest fetched_at by 72 hours; since rows arrive in
    received_at order, every fetch within the limit is still inside the watermark
    when it arrives, and an hour is written once the watermark passes its end.
    """
    late = F.col("received_at") > F.col("fetched_at") + F.expr(f"INTERVAL {LATE_LIMIT_HOURS} HOURS")
    deduped = once_per_fetch(stream, "fetched_at", f"{LATE_LIMIT_HOURS} hours").filter(~late)
    ids = ent.detect(po.valid_post_rows(deduped), dictionary, "fetched_at")
    hourly = (
        ent.with_names(ids, dictionary)
        .groupBy(F.window("fetched_at", "1 hour"), *ent.ENTITY)
        .agg(F.count("*").alias("mentions"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *ent.ENTITY,
            "mentions",
        )
    )
    return _start(hourly, checkpoint, "append", trigger_once).format("parquet").option("path", out_dir).start()
