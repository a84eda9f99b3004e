from feedlens.functions.json import strict_json
from feedlens.operators.entities import entity_type_rollup
from feedlens.plans.storage import read_latest, write_version


def test_newest_version_is_read_even_when_empty(spark, scratch):
    write_version(spark.range(1), f"{scratch}/t")
    write_version(spark.range(0), f"{scratch}/t")
    assert read_latest(spark, f"{scratch}/t").count() == 0


def test_uncommitted_version_is_ignored(spark, scratch):
    write_version(spark.range(2), f"{scratch}/t")
    spark.range(5).write.parquet(f"{scratch}/t/run=9")  # as a job leaves it that stopped before its commit
    assert read_latest(spark, f"{scratch}/t").count() == 2


def test_only_one_whole_json_value_is_accepted(spark):
    texts = ['[1]', ' {"a": 1} ', '"x"', '[1] junk ]', '{"a": 1} <html>', '1,2', '', '[1', None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_json("t").isNotNull().alias("ok"))
    assert [r.ok for r in rows.collect()] == [True] * 3 + [False] * 6


def test_type_chain_of_any_depth_rolls_up(spark):
    kinds = spark.createDataFrame(
        [(f"t{i}", f"t{i - 1}" if i else None, None, i + 1) for i in range(20)],
        "entity_type string, parent_type string, file_name string, report_order int",
    )
    summary = spark.createDataFrame([(f"t{i}", 1, i + 1) for i in range(20)], "entity_type string, mentions long, type_order int")
    rolled = {r[0]: r.asDict() for r in entity_type_rollup(summary, kinds).collect()}
    assert 20 in rolled["t0"].values()
