"""Gold in hash buckets: the same rows as the plain sync, and untouched files for unchanged buckets."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake.operators import buckets
from orderlake.operators import changes as cdc
from orderlake.operators.gold import GOLD_COLUMNS, gold_orders
from orderlake.plans import changes as jobs
from orderlake.session import run_folder


def same(left, right) -> bool:
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_bucketed_gold_equals_the_incremental_sync(spark, sf001):
    gold = jobs.gold_sync_by_bucket(spark, sf001, n_buckets=7)
    assert same(gold.select(*GOLD_COLUMNS), jobs.gold_orders_incremental_sync(spark, sf001))
    assert {r.bucket for r in gold.select("bucket").distinct().collect()} == set(range(7))


def line(number, status, kind=None, version=None):
    row = (number, "2024-01-01", 2, 10.0, status, "P1", 1001, "Spain")
    return row if kind is None else (*row, kind, version, dt.datetime(2025, 1, 6, version))


def test_only_buckets_with_changed_keys_are_written(spark, monkeypatch):
    # Made-up order lines: one is updated, one deleted, one inserted; a row without a key stays.
    silver = spark.createDataFrame([*(line(k, "On Hold") for k in range(40)), line(None, "On Hold")], "order_number bigint, "
                                   "order_date string, qty_ordered bigint, unit_price double, status string, product_id string, "
                                   "product_line_id bigint, country string")
    log = spark.createDataFrame([line(3, "Shipped", "update_postimage", 2), line(5, "On Hold", "delete", 3), line(99, "New", "insert", 3),
                                 line(99, "New", "insert", 3)], cdc.CHANGE_SCHEMA)
    state = run_folder(spark, "test-buckets")
    buckets.start_buckets(spark, state, gold_orders(silver), 1, 32)
    before = buckets.bucket_files(spark, state)
    first = buckets.sync_buckets(spark, state, log, gold_orders, up_to=2)
    after = buckets.bucket_files(spark, state)
    assert len(first) == 1 and {b for b in after if after[b] != before.get(b)} == set(first)

    # A sync that stops after its files, before its mark, changes nothing; the next one starts over.
    write = buckets._write
    monkeypatch.setattr(buckets, "_write", lambda table, path, *rest: write(table, f"{path}/lost", *rest))
    buckets.sync_buckets(spark, state, log, gold_orders)
    assert buckets.bucket_files(spark, state) == after
    monkeypatch.undo()
    assert buckets.sync_buckets(spark, state, log, gold_orders) and buckets.sync_buckets(spark, state, log, gold_orders) == []
    found = buckets.read_buckets(spark, state)
    assert same(found.select(*GOLD_COLUMNS), gold_orders(jobs.snapshot_as_of(silver, log, 3)).select(*GOLD_COLUMNS))
    with pytest.raises(ValueError):
        buckets.start_buckets(spark, state, gold_orders(silver), 1, 1)


def test_steps_count_inserted_updated_and_deleted_lines(spark):
    # Made-up versions: 2 updates one line, 3 deletes one and inserts one, 4 deletes the inserted one again.
    silver = spark.createDataFrame([line(k, "On Hold") for k in range(5)], cdc.CHANGE_SCHEMA.split(", _change_type")[0])
    log = spark.createDataFrame([line(1, "Shipped", "update_postimage", 2), line(2, "On Hold", "delete", 3), line(9, "New", "insert", 3),
                                 line(9, "New", "delete", 4), line(77, "New", "delete", 4)], cdc.CHANGE_SCHEMA)
    state = run_folder(spark, "test-steps")
    jobs.start_gold(spark, silver, state)
    found = {tuple(r) for r in jobs.apply_stepwise(spark, state, log).collect()}
    assert found == {(2, 5, 0, 1, 0), (3, 5, 1, 0, 1), (4, 4, 0, 0, 1)}
