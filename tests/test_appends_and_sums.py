"""Batch appends row by row, sums of unusual prices, and duplicate keys as a check result, on rows made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.operators.events import earliest_copies, exact_mean, exact_sum
from orderlake.operators.incremental import SILVER_COLUMNS, append_new_by_key, append_new_by_row
from orderlake.plans import batches, orders

LINES = (
    "order_number bigint, order_date string, qty_ordered bigint, unit_price double, status string, "
    "product_id string, product_line_id bigint, country string"
)
BATCHES = ", ".join(f"{name} string" for name in SILVER_COLUMNS) + ", batch_id bigint, exported_epoch bigint"


def line(order, product="p1", quantity=1):
    return (order, "2024-12-01", quantity, 2.5, "Shipped", product, 1, None)


def sent(batch_id, epoch, *args):
    return (*[None if v is None else str(v) for v in line(*args)], batch_id, epoch)


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([line(1), line(1), line(2), line(None)], LINES).write.parquet(f"{scratch}/silver_orders.parquet")
    rows = [
        sent(1, 10, 1), sent(1, 11, 1), sent(1, 12, 1), sent(1, 13, 1),  # two more than the table has
        sent(1, 20, 2, "p1", 9), sent(1, 21, None), sent(1, 22, None), sent(1, 23, 3), sent(1, 23, 3),
        sent(2, 30, 3), sent(2, 31, 1), sent(2, 32, 4),
    ]
    spark.createDataFrame(rows, BATCHES).write.parquet(f"{scratch}/order_batches.parquet")
    return scratch


def appended(table):
    rows = table.filter("batch_id IS NOT NULL").select("batch_id", "order_number", "qty_ordered", "created_date").collect()
    return sorted((tuple(r) for r in rows), key=str)


def test_new_rows_keep_their_own_export_time(spark, folder):
    found = appended(batches.apply_batches(spark, folder, f"{folder}/state", append_new_by_row))
    assert found == sorted(
        [(1, 1, 1, 12), (1, 1, 1, 13), (1, 2, 9, 20), (1, None, 1, 22), (1, 3, 1, 23), (1, 3, 1, 23), (2, 4, 1, 32)], key=str
    )


def test_new_keys_and_null_keys_are_appended(spark, folder):
    found = appended(batches.apply_batches(spark, folder, f"{folder}/state", append_new_by_key))
    assert found == sorted([(1, None, 1, 21), (1, None, 1, 22), (1, 3, 1, 23), (1, 3, 1, 23), (2, 4, 1, 32)], key=str)


@pytest.mark.parametrize("pick_new", [append_new_by_row, append_new_by_key])
def test_a_stopped_append_goes_on_with_the_next_batch(spark, folder, pick_new):
    whole = appended(batches.apply_batches(spark, folder, f"{folder}/whole", pick_new))
    calls = []

    def second_call_stops(table, waiting):
        """The first call sees one batch only; the second leaves half of its rows and stops."""
        calls.append(sorted(r[0] for r in waiting.select("batch_id").distinct().collect()))
        if len(calls) == 1:
            return pick_new(table, waiting)
        if len(calls) == 2:
            half = waiting.limit(1).selectExpr(*SILVER_COLUMNS, "exported_epoch as created_date")
            half.write.mode("append").parquet(f"{folder}/state/order_lines/batch_id=2")
            raise InterruptedError
        return pick_new(table, waiting)

    first = spark.read.parquet(f"{folder}/order_batches.parquet").where("batch_id = 1")
    spark.read.parquet(f"{folder}/silver_orders.parquet").write.parquet(f"{folder}/early/silver_orders.parquet")
    first.write.parquet(f"{folder}/early/order_batches.parquet")
    batches.apply_batches(spark, f"{folder}/early", f"{folder}/state", second_call_stops)
    with pytest.raises(InterruptedError):
        batches.apply_batches(spark, folder, f"{folder}/state", second_call_stops)
    for _ in range(2):
        assert appended(batches.apply_batches(spark, folder, f"{folder}/state", second_call_stops)) == whole
    assert calls == [[1], [2], [2]]


def test_no_price_is_cut_or_stops_a_sum(spark):
    prices = spark.createDataFrame(
        [("small", 0.12345678), ("small", 0.00000001), ("huge", 1e33), ("huge", 1.5), ("none", None)], "k string, price double"
    )
    rows = {r.k: r for r in prices.groupBy("k").agg(exact_sum("price").alias("s"), exact_mean("price").alias("m")).collect()}
    assert rows["small"].s == 0.12345679 and rows["small"].m == 0.12345679 / 2
    assert rows["huge"].s == 1e33 and rows["none"].s is None and rows["none"].m is None


def test_duplicate_keys_are_reported(spark, scratch):
    lines = spark.createDataFrame([line(1), line(1), line(2), line(None), line(None)], LINES)
    found, log = orders.report_duplicate_keys(lines, f"{scratch}/log")
    assert {(r.order_number, r.occurrences) for r in found.collect()} == {(1, 2), (None, 2)}
    assert [(r.status, r.observed) for r in log.collect()] == [("FAILED", 2.0)]
    _, log = orders.report_duplicate_keys(lines.distinct(), f"{scratch}/log")
    assert sorted(r.status for r in log.collect()) == ["FAILED", "PASSED"]


def test_counting_copies_once_reads_only_needed_columns(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/order_events.parquet")
    plan = earliest_copies(events).groupBy("region").agg(F.count("*"))._jdf.queryExecution().executedPlan().toString()
    assert "region" in plan and "price" not in plan and "user_id" not in plan
