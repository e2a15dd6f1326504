"""Merging batches into silver: against the reference SQL, and restarts and conflicts on made-up lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, data_root
from orderlake.operators.changes import read_change_log
from orderlake.operators.incremental import SILVER_COLUMNS
from orderlake.plans import batches

SILVER = (
    "order_number bigint, order_date string, qty_ordered bigint, unit_price double, status string, "
    "product_id string, product_line_id bigint, country string"
)
NOON = dt.datetime(2025, 2, 3, 12)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, tables):
    folder = os.path.join(data_root(), tables)
    assert assert_same_rows(batches.silver_batch_upsert(spark, folder), folder, batches.SILVER_BATCH_UPSERT_SQL)


def _line(order, qty, product="a", country=None):
    return (order, "2024-05-01", qty, 1.5, "Shipped", product, 1, country)


# Made-up lines: order 2 is stored twice.
STORED = [_line(1, 1), _line(2, 1), _line(2, 2), _line(9, 1, None)]
INCOMING = [
    (1, NOON, *_line(1, 1)),
    (1, NOON, *_line(2, 2)),
    (1, NOON, *_line(3, 5)),
    (1, NOON, *_line(3, 5)),
    (1, NOON, *_line(4, 1)),
    (1, NOON, *_line(4, 2)),
    (1, NOON, *_line(5, None)),
    (2, NOON, *_line(3, 7)),
    (2, NOON + dt.timedelta(hours=1), *_line(3, 6)),
    (2, None, *_line(4, 3)),
    (2, NOON, *_line(9, 1, None)),
]


def test_batches_together_or_one_by_one_give_the_same(spark, scratch):
    silver = spark.createDataFrame(STORED, SILVER)
    incoming = spark.createDataFrame(INCOMING, f"batch_id bigint, exported_at timestamp, {SILVER}")
    batches.upsert_batches(spark, silver, incoming, f"{scratch}/together")
    for last in (1, 2, 2):
        batches.upsert_batches(spark, silver, incoming.where(F.col("batch_id") <= last), f"{scratch}/single")
    for state in (f"{scratch}/together", f"{scratch}/single"):
        log = read_change_log(spark, f"{state}/changes")
        assert sorted((r._commit_version, r.order_number, r._change_type, r.qty_ordered) for r in log.collect()) == [
            (2, 2, "update_postimage", 2),
            (2, 2, "update_preimage", 1),
            (2, 2, "update_preimage", 2),
            (2, 3, "insert", 5),
            (3, 3, "update_postimage", 6),
            (3, 3, "update_preimage", 5),
            (3, 4, "insert", 3),
        ]
        after = spark.read.parquet(f"{state}/silver/after=2").select(*SILVER_COLUMNS)
        assert sorted((r.order_number, r.qty_ordered) for r in after.collect()) == [(1, 1), (2, 2), (3, 6), (4, 3), (9, 1)]
        aside = spark.read.parquet(f"{state}/set_aside").groupBy("batch_id", "reason").count()
        assert {tuple(r) for r in aside.collect()} == {(1, "conflict", 2), (1, "invalid", 1), (2, "invalid", 1)}


def test_no_batches_leave_no_changes(spark, scratch):
    incoming = spark.createDataFrame([], f"batch_id bigint, exported_at timestamp, {SILVER}")
    batches.upsert_batches(spark, spark.createDataFrame(STORED, SILVER), incoming, scratch)
    assert not os.path.exists(f"{scratch}/changes")
