"""Each query with reference SQL is compared with DuckDB over the same tables."""

import os
import re

import duckdb
import pandas as pd
import pytest

from feedlens.plans import queries as q
from feedlens.plans.reference_sql import BY_QUERY

TABLES = ["feed_fetches", "subscription_files", "dictionary_lines", "entity_kinds"]


def _normal(df: pd.DataFrame) -> list[tuple]:
    def cell(column, v):
        if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and pd.isna(v)):
            return None
        if column.endswith("date"):
            return str(pd.Timestamp(v).date())
        if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
            ts = pd.Timestamp(v)
            return str(ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts)
        if isinstance(v, float):
            return str(int(v)) if v.is_integer() else str(round(v, 9))
        s = str(v)
        return re.sub(r"^(-?\d+)\.0$", r"\1", s)

    return sorted(tuple(cell(c, v) for c, v in zip(df.columns, row)) for row in df.itertuples(index=False))


@pytest.fixture(scope="module")
def duck(data_dir):
    def connect(folder):
        con = duckdb.connect()
        con.sql("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        return con

    return connect


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, data_dir, duck, folder, name):
    tables = os.path.join(data_dir, folder)
    got = getattr(q, name)(spark, tables).toPandas()
    want = duck(tables).sql(BY_QUERY[name]).df()[list(got.columns)]
    assert _normal(got) == _normal(want)
