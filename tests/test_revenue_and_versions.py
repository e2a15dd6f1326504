"""Revenue restatements, buyer scores, standard spellings, summaries kept by differences and undone versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, data_root
from orderlake.operators import changes as cdc
from orderlake.operators import summaries
from orderlake.operators.gold import gold_orders
from orderlake.operators.ordering import rows_below
from orderlake.plans import changes, orders, revenue

CASES = [
    (revenue.revenue_restatement_by_day, revenue.REVENUE_RESTATEMENT_BY_DAY_SQL, ["sf0.01", "odd"]),
    (revenue.buyer_value_scores, revenue.BUYER_VALUE_SCORES_SQL, ["sf0.01", "odd"]),
    (orders.silver_orders_conformed, orders.SILVER_ORDERS_CONFORMED_SQL, ["sf0.01", "odd"]),
    (changes.cdc_revert_version, changes.CDC_REVERT_VERSION_SQL, ["sf0.01", "odd"]),
    (changes.gold_summary_by_version, changes.GOLD_SUMMARY_BY_VERSION_SQL, ["sf0.01"]),
]


@pytest.mark.parametrize("job,sql,tables", [(j, s, t) for j, s, many in CASES for t in many], ids=lambda v: getattr(v, "__name__", None))
def test_matches_reference_sql(spark, job, sql, tables):
    folder = os.path.join(data_root(), tables)
    assert assert_same_rows(job(spark, folder), folder, sql)


def _line(order, product, qty, price, status, country):
    return (order, "2024-05-01", qty, price, status, product, 1, country)


def _change(version, kind, *line):
    return _line(*line) + (kind, version, dt.datetime(2025, 1, 6))


SILVER_SCHEMA = cdc.CHANGE_SCHEMA.split(", _change_type")[0]

# Made-up lines: order 1 has two lines in one group, one price is unknown, one too large for a decimal, and one key has no product.
LINES = [
    _line(1, "a", 1, 0.1, "Shipped", "Spain"),
    _line(1, "b", 1, 0.2, "Shipped", "Spain"),
    _line(2, "a", 1, None, "On Hold", None),
    _line(3, "a", 1, 1e33, "Shipped", "Spain"),
    _line(1, None, 1, 5.0, "Shipped", "Spain"),
]
CHANGES = [
    _change(2, "delete", 1, "a", 1, 0.1, "Shipped", "Spain"),
    _change(2, "insert", 4, "a", 2, 1.5, "On Hold", None),
    _change(3, "update_preimage", 3, "a", 1, 1e33, "Shipped", "Spain"),
    _change(3, "update_postimage", 3, "a", 1, 3.0, "Disputed", "Spain"),
    _change(3, "update_postimage", 3, "a", 1, 3.0, "Disputed", "Spain"),
    _change(5, "delete", 4, "a", 2, 1.5, "On Hold", None),
    _change(5, "delete", 3, "a", 1, 3.0, "Disputed", "Spain"),
]


@pytest.mark.parametrize("steps", [[None], [2, 3, 3, 5, None]], ids=["at once", "one by one"])
def test_summary_follows_each_version(spark, scratch, steps):
    log = spark.createDataFrame(CHANGES, cdc.CHANGE_SCHEMA)
    summaries.start_summary(spark, scratch, gold_orders(spark.createDataFrame(LINES, SILVER_SCHEMA)), 1)
    for up_to in steps:
        summaries.sync_summary(spark, scratch, log, up_to)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in summaries.summary_by_version(spark, scratch, [2, 3, 5]).collect()}
    assert found == {
        (2, "Spain", "Shipped"): (3, 2, 1e33),
        (2, None, "On Hold"): (2, 2, 3.0),
        (3, "Spain", "Shipped"): (2, 1, 5.2),
        (3, "Spain", "Disputed"): (1, 1, 3.0),
        (3, None, "On Hold"): (2, 2, 3.0),
        (5, "Spain", "Shipped"): (2, 1, 5.2),
        (5, None, "On Hold"): (1, 1, None),
    }


def test_a_summary_part_without_its_mark_does_not_count(spark, scratch):
    log = spark.createDataFrame(CHANGES, cdc.CHANGE_SCHEMA)
    summaries.start_summary(spark, scratch, gold_orders(spark.createDataFrame(LINES, SILVER_SCHEMA)), 1)
    before = summaries.summary_by_version(spark, scratch, [1]).collect()
    # As left by a sync that stopped before its mark.
    spark.read.parquet(f"{scratch}/summary/part=1").withColumn("version", F.lit(3).cast("bigint")).write.parquet(f"{scratch}/summary/part=3")
    assert sorted(map(str, summaries.summary_by_version(spark, scratch, [1]).collect())) == sorted(map(str, before))
    summaries.sync_summary(spark, scratch, log)
    assert summaries.summary_by_version(spark, scratch, [5]).count() == 2


def test_an_undone_version_leaves_its_keys_as_before(spark, sf001):
    log = changes._log(spark, sf001)
    undone = changes.cdc_revert_version(spark, sf001)
    keys = undone.select(*cdc.ORDER_LINE_KEY).distinct()
    assert keys.count()
    silver = changes._silver(spark, sf001)
    after = changes.snapshot_as_of(silver, log.unionByName(undone), 26).join(keys, list(cdc.ORDER_LINE_KEY), "left_semi").distinct()
    before = changes.silver_snapshot_as_of_version(spark, sf001, 11).join(keys, list(cdc.ORDER_LINE_KEY), "left_semi").distinct()
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0


def test_keys_changed_later_or_twice_are_conflicts(spark):
    undone, conflicts = cdc.revert_version(spark.createDataFrame(CHANGES, cdc.CHANGE_SCHEMA), 2, (6, dt.datetime(2025, 1, 7)))
    assert [(r.order_number, r._change_type, r._commit_version) for r in undone.collect()] == [(1, "insert", 6)]
    assert [tuple(r) for r in conflicts.collect()] == [(4, "a")]


def test_rows_below_counts_ties_once(spark):
    frame = spark.createDataFrame([(v,) for v in [3, 1, 1, 2, 3, 3, 9]], "v int")
    assert dict(map(tuple, rows_below(frame, "v", partitions=3).collect())) == {1: 0, 2: 2, 3: 3, 9: 6}
    assert rows_below(frame.limit(0), "v").count() == 0
