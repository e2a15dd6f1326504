"""Size-checked lookups: broadcast only under the limit, the same rows either way."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderlake.operators.joins import lookup_join, part_by_hash


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _as_parquet(spark, df, path: str):
    df.write.parquet(path)
    return spark.read.parquet(path)


def test_lookup_is_broadcast_only_under_the_limit(spark, scratch):
    # Made-up facts and lookup rows: a null key, a repeated key and a key without a match.
    facts = _as_parquet(spark, spark.createDataFrame(
        [("p1", 1), ("p1", 2), ("p2", 3), (None, 4), ("p9", 5)], "product_id string, qty int"
    ), os.path.join(scratch, "facts"))
    lookup = _as_parquet(spark, spark.createDataFrame(
        [("p1", "toys"), ("p2", "books"), ("p2", "games"), (None, "none")], "product_id string, category string"
    ), os.path.join(scratch, "lookup"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = lookup_join(facts, lookup, "product_id", "left")
        large = lookup_join(facts, lookup, "product_id", "left", limit_bytes=0)
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert "SortMergeJoin" in _plan(large)
        rows = sorted(small.collect(), key=str)
        assert rows == sorted(large.collect(), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    by_qty = {}
    for r in rows:
        by_qty.setdefault(r.qty, set()).add(r.category)
    assert by_qty == {1: {"toys"}, 2: {"toys"}, 3: {"books", "games"}, 4: {None}, 5: {None}}


def test_few_rows_of_a_large_table_are_counted_and_broadcast(spark, scratch):
    # Made-up log: one row of version 1 among very many of version 2.
    log = spark.range(200_000).selectExpr("id AS key", "IF(id = 7, 1, 2) AS version")
    log = _as_parquet(spark, log, os.path.join(scratch, "log"))
    facts = _as_parquet(spark, spark.range(10).selectExpr("id AS key"), os.path.join(scratch, "facts"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = {}
        for version, rows in ((1, 1), (2, 9)):
            keys = log.where(f"version = {version}").select("key")
            joined = lookup_join(facts, keys, "key", "left_semi", limit_bytes=10_000, count_rows=True)
            plans[version] = _plan(joined)
            assert joined.count() == rows
        assert "BroadcastHashJoin" in plans[1] and "BroadcastHashJoin" not in plans[2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_part_by_hash_leaves_few_rows_without_a_match_to_join(spark):
    facts = spark.range(20000).withColumn("text", F.lit("wide"))
    hashes = facts.where("id % 10 = 3").select(F.xxhash64("id"))
    possible, others = part_by_hash(facts, F.xxhash64("id"), hashes)
    found = {r.id for r in possible.collect()}
    assert found >= set(range(3, 20000, 10)) and len(found) < 2600
    assert {r.id for r in others.collect()} == set(range(20000)) - found
    none, everything = part_by_hash(facts, F.xxhash64("id"), hashes.limit(0))
    assert none.count() == 0 and everything.count() == 20000
