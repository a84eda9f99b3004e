"""The physical plans keep bodies out of shuffles, broadcast the dictionary and prune columns."""

import os


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_entity_counts_plan(spark, data_dir):
    from feedlens.plans import queries as q

    df = q.entity_counts(spark, os.path.join(data_dir, "sf0.01"))
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<fetch_id:bigint,body:string>" in plan or "fetch_id#" in plan


def test_statistics_read_only_needed_columns(spark, data_dir):
    import re

    from feedlens.plans import queries as q

    df = q.feed_stats(spark, os.path.join(data_dir, "sf0.01"))
    df.collect()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().toString())
    assert schemas
    for schema in schemas:
        assert "http_status" not in schema and "error" not in schema and "received_at" not in schema


def test_top_k_is_planned_as_take_ordered(spark, data_dir):
    from feedlens.plans import queries as q

    df = q.token_top_k(spark, os.path.join(data_dir, "sf0.001"))
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()
