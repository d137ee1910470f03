"""The hash filter keeps every row it must, few others, and moves none."""

from pyspark.sql import functions as F

from gridload.llm.hashfilter import narrowed


def test_keeps_wanted_rows_and_few_others(spark):
    rows = spark.range(200_000).select("id", F.xxhash64("id").alias("hash"), F.lit("x").alias("word"))
    wanted = rows.where("id % 1000 = 7").select("hash").union(spark.createDataFrame([(None,)], "hash long"))
    kept = narrowed(rows, wanted, "hash")
    assert kept.columns == rows.columns
    assert kept.where("id % 1000 = 7").count() == 200
    assert 200 <= kept.count() <= 210


def test_nothing_wanted(spark):
    rows = spark.range(10).select(F.xxhash64("id").alias("hash"))
    assert narrowed(rows, rows.limit(0), "hash").isEmpty()


def test_rows_are_not_shuffled(spark):
    rows = spark.range(10).select(F.xxhash64("id").alias("hash"), F.lit("text").alias("text"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = narrowed(rows, rows.select("hash"), "hash")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
