"""The join for groups of very different size, against a plain left join."""

from __future__ import annotations

from pyspark.sql import functions as F

from scriptorium.llm import runtime


def test_every_row_finds_its_group_and_large_groups_are_spread(spark, monkeypatch):
    monkeypatch.setattr(runtime, "LARGEST_GROUPS", 2)
    # Half of all rows share one key, a fifth another, and some have no group.
    rows = spark.range(20_000).select(
        "id", F.when(F.col("id") % 2 == 0, "a").when(F.col("id") % 5 == 0, "b").otherwise(F.concat(F.lit("k"), F.col("id") % 97)).alias("key"))
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("key <> 'k5'")
    joined = runtime.join_groups(rows, groups, ["key"], "n", "id")
    assert joined.columns == ["id", "key", "n", "first"]
    expected = {tuple(r) for r in rows.join(groups, "key", "left").select("id", "key", "n", "first").collect()}
    assert {tuple(r) for r in joined.collect()} == expected and joined.count() == 20_000
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    last = next(line for line in plan.splitlines() if "Join" in line)
    # The number that deals rows out is compared between both sides, so rows are shuffled by it too.
    assert last.count(" = ") == 2 and "_deal" in last
