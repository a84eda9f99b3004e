"""The job's inputs and the shared intermediate results every query starts from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.sizing import MAX_BROADCAST_ROWS, bounded_counts
from feedlens.operators import entities as ent
from feedlens.operators import posts as po
from feedlens.sources import dictionary as dic
from feedlens.sources import tables


class FeedInputs:
    """Lazily built DataFrames over one folder of input tables.

    Nothing is computed when properties are read; they only assemble plans, which
    Spark optimizes as a whole when an action runs.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, dir_name: str = dic.DEFAULT_DIR):
        self.spark = spark
        self.tables_dir = tables_dir
        self.dir_name = dir_name

    @cached_property
    def deliveries(self) -> DataFrame:
        """The fetch log as it arrived: a fetch may be delivered several times."""
        return tables.fetch_log(self.spark, self.tables_dir)

    @cached_property
    def log(self) -> DataFrame:
        """The fetch log with one row per fetch."""
        return tables.distinct_fetches(self.spark, self.tables_dir)

    @cached_property
    def subscription_files(self) -> DataFrame:
        return tables.subscription_files(self.spark, self.tables_dir)

    @cached_property
    def lines(self) -> DataFrame:
        return tables.dictionary_lines(self.spark, self.tables_dir)

    @cached_property
    def kinds(self) -> DataFrame:
        return tables.entity_kinds(self.spark, self.tables_dir)

    @cached_property
    def lookup_rows(self) -> tuple[int, int]:
        """Row counts of the word-list lines and the type table, checked in one small job."""
        lines, kinds = bounded_counts(self.lines, self.kinds)
        return lines, kinds

    @cached_property
    def kinds_small(self) -> bool:
        return self.lookup_rows[1] <= MAX_BROADCAST_ROWS

    @cached_property
    def dictionary(self) -> DataFrame:
        return dic.dictionary_union(self.lines, self.kinds, self.dir_name, kinds_small=self.kinds_small)

    @cached_property
    def summary(self) -> DataFrame:
        """One row of parse counters per fetch."""
        return po.fetch_counters(self.log)

    @cached_property
    def valid_rows(self) -> DataFrame:
        """The valid posts of every fetch."""
        return po.valid_post_rows(self.log)

    @cached_property
    def dictionary_small(self) -> bool:
        """Whether the dictionary is small enough to broadcast.

        Each word-list line joins at most one row per type, so lines times types
        bounds the dictionary's rows without running it.
        """
        lines, kinds = self.lookup_rows
        return self.kinds_small and lines * max(kinds, 1) <= MAX_BROADCAST_ROWS

    def mention_ids(self, *keep: str, dictionary: DataFrame | None = None) -> DataFrame:
        """(Post, dictionary line) id pairs, carrying ``keep`` post columns.

        Each fetch stands in the log once, so each pair comes once as well.
        """
        d = self.dictionary if dictionary is None else dictionary
        return ent.detect(self.valid_rows, d, *keep, small=self.dictionary_small)

    def mentions(self, *keep: str, dictionary: DataFrame | None = None) -> DataFrame:
        """Distinct matches with entity names, carrying ``keep`` post columns."""
        d = self.dictionary if dictionary is None else dictionary
        named = ent.with_names(self.mention_ids(*keep, dictionary=d), d, self.dictionary_small)
        return named.select(*po.POST_KEY, *keep, "line_id", *ent.ENTITY)

    def count_by(self, *keys: str, dictionary: DataFrame | None = None) -> DataFrame:
        """Mentions per (keys..., entity_type, entity_name)."""
        d = self.dictionary if dictionary is None else dictionary
        return ent.count_mentions(self.mention_ids(*keys, dictionary=d), d, *keys, small=self.dictionary_small)

    @cached_property
    def counts(self) -> DataFrame:
        return self.count_by()
