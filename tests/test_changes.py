"""Change capture and merge: reference SQL on the lake tables, invariants, and small hand-made cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, data_root
from orderlake.operators import changes as cdc
from orderlake.operators.gold import GOLD_COLUMNS, gold_orders
from orderlake.plans import changes as jobs
from orderlake.session import run_folder

CASES = [
    (jobs.changes_between_versions, jobs.CHANGES_BETWEEN_VERSIONS_SQL),
    (jobs.change_history, jobs.CHANGE_HISTORY_SQL),
    (jobs.change_replay_detection, jobs.CHANGE_REPLAY_DETECTION_SQL),
    (jobs.latest_table_version, jobs.LATEST_TABLE_VERSION_SQL),
    (jobs.latest_change_per_country, jobs.LATEST_CHANGE_PER_COUNTRY_SQL),
    (jobs.silver_snapshot_as_of_version, jobs.SILVER_SNAPSHOT_AS_OF_VERSION_SQL),
    (jobs.gold_orders_incremental_sync, jobs.GOLD_ORDERS_INCREMENTAL_SYNC_SQL),
    (jobs.gold_orders_reference_merge, jobs.GOLD_ORDERS_REFERENCE_MERGE_SQL),
    (jobs.gold_country_status_summary, jobs.GOLD_COUNTRY_STATUS_SUMMARY_SQL),
    (jobs.cdc_update_status, jobs.CDC_UPDATE_STATUS_SQL),
    (jobs.cdc_delete_cancelled, jobs.CDC_DELETE_CANCELLED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf001):
    assert_same_rows(job(spark, sf001), sf001, sql)


LINE = "order_number bigint, order_date string, qty_ordered bigint, unit_price double, status string, " \
       "product_id string, product_line_id bigint, country string"


def _changes(spark, rows):
    return spark.createDataFrame(rows, cdc.CHANGE_SCHEMA)


def _ts(v):
    return dt.datetime(2025, 1, 6) + dt.timedelta(hours=v)


def test_incremental_sync_equals_rebuild(spark, sf001):
    assert jobs.gold_rebuild_reconciliation(spark, sf001).count() == 0


def test_stepwise_ends_at_the_synced_gold(spark, sf001):
    report = jobs.gold_sync_stepwise(spark, sf001).orderBy("version").collect()
    synced = jobs.gold_orders_incremental_sync(spark, sf001)
    assert report[-1].gold_rows == synced.count()
    assert [r.version for r in report] == sorted({r.version for r in report})


def test_two_keys_of_one_country_in_different_versions_both_apply(spark):
    # Made-up lines: two orders of one country changed in versions 2 and 3.
    silver = spark.createDataFrame(
        [(1, "2024-01-01", 2, 10.0, "On Hold", "P1", 1001, "Spain"),
         (2, "2024-01-02", 1, 5.0, "On Hold", "P2", 1002, "Spain")], LINE)
    log = _changes(spark, [
        (1, "2024-01-01", 2, 10.0, "On Hold", "P1", 1001, "Spain", "update_preimage", 2, _ts(2)),
        (1, "2024-01-01", 2, 10.0, "Shipped", "P1", 1001, "Spain", "update_postimage", 2, _ts(2)),
        (2, "2024-01-02", 1, 5.0, "On Hold", "P2", 1002, "Spain", "update_preimage", 3, _ts(3)),
        (2, "2024-01-02", 1, 5.0, "Resolved", "P2", 1002, "Spain", "update_postimage", 3, _ts(3)),
    ])
    result = {r.order_number: r.status for r in jobs.snapshot_as_of(silver, log, 25).collect()}
    assert result == {1: "Shipped", 2: "Resolved"}
    # The per-country view keeps only the newest version of the country.
    assert cdc.latest_changes(log, ["country"]).count() == 1


def test_insert_then_delete_and_replay(spark):
    silver = spark.createDataFrame([(1, "2024-01-01", 2, 10.0, "Shipped", "P1", 1001, "Spain")], LINE)
    rows = [
        (5, "2024-02-01", 1, 3.0, "In Process", "P5", 1005, "France", "insert", 2, _ts(2)),
        (5, "2024-02-01", 1, 3.0, "In Process", "P5", 1005, "France", "delete", 3, _ts(3)),
        (9, "2024-02-01", 1, 3.0, "In Process", "P9", 1009, "France", "insert", 3, _ts(3)),
    ]
    log = _changes(spark, rows + rows)
    after = jobs.snapshot_as_of(silver, log, 25)
    assert sorted(r.order_number for r in after.collect()) == [1, 9]
    # An update matching nothing and a null key leave the snapshot as it is.
    snapshot, changes = cdc.update_rows(silver, F.col("status") == "Nothing", {"status": "X"}, (4, _ts(4)))
    assert changes.count() == 0 and snapshot.collect() == silver.collect()


def test_conflicting_decisive_rows_fail(spark):
    silver = spark.createDataFrame([(1, "2024-01-01", 2, 10.0, "On Hold", "P1", 1001, "Spain")], LINE)
    log = _changes(spark, [
        (1, "2024-01-01", 2, 10.0, "Shipped", "P1", 1001, "Spain", "update_postimage", 2, _ts(2)),
        (1, "2024-01-01", 2, 10.0, "Resolved", "P1", 1001, "Spain", "update_postimage", 2, _ts(2)),
    ])
    with pytest.raises(Exception, match="decisive"):
        jobs.snapshot_as_of(silver, log, 25).collect()


def test_reference_merge_keeps_totals_and_inserts_unmatched(spark):
    silver = spark.createDataFrame([(1, "2024-01-01", 2, 10.0, "On Hold", "P1", 1001, "Spain"),
                                    (1, "2024-01-01", 2, 10.0, "On Hold", "P1", 1001, "Spain")], LINE)
    source = _changes(spark, [
        (1, "2024-01-01", 9, 10.0, "In Process", "P1", 1001, "Spain", "update_postimage", 3, _ts(3)),
        (7, "2024-03-01", 1, 4.0, "Shipped", "P7", 1007, "Italy", "delete", 3, _ts(3)),
    ])
    merged = cdc.reference_merge(gold_orders(silver), source, cdc.ORDER_LINE_KEY, gold_orders).collect()
    updated = [r for r in merged if r.order_number == 1]
    assert len(updated) == 2 and all(r.status == "In Process" and r.Total_Order_Value == 20.0 for r in updated)
    assert [r.order_number for r in merged if r.order_number == 7] == [7]


def test_sync_reads_only_versions_above_the_mark_and_is_idempotent(spark, sf001):
    state = run_folder(spark, "test-sync")
    silver = spark.read.parquet(os.path.join(sf001, "silver_orders.parquet"))
    log = spark.read.parquet(os.path.join(sf001, "order_changes.parquet")).select(*cdc.CHANGE_COLUMNS)
    jobs.start_gold(spark, silver, state)
    first, v1 = cdc.sync(spark, state, log, cdc.ORDER_LINE_KEY, gold_orders, up_to=10)
    second, v2 = cdc.sync(spark, state, log, cdc.ORDER_LINE_KEY, gold_orders)
    third, v3 = cdc.sync(spark, state, log, cdc.ORDER_LINE_KEY, gold_orders)
    assert v1 == 10 and v2 == v3 == 25
    assert third.exceptAll(second).count() == 0 and second.exceptAll(third).count() == 0
    rebuilt = gold_orders(jobs.snapshot_as_of(silver, log, 25)).select(*GOLD_COLUMNS)
    assert rebuilt.exceptAll(third.select(*GOLD_COLUMNS)).count() == 0
    # The syncs left the table as it was; folding writes it once, with equal rows.
    assert cdc.read_marks(spark, f"{state}/marks").select("table_path").distinct().count() == 1
    folded = cdc.fold_changes(spark, state, cdc.ORDER_LINE_KEY, gold_orders)
    again = cdc.current_table(spark, state, cdc.ORDER_LINE_KEY, gold_orders)
    for table in (folded, again):
        assert table.exceptAll(third).count() == 0 and third.exceptAll(table).count() == 0


def test_change_range_rejects_start_after_end(spark, sf001):
    with pytest.raises(ValueError):
        jobs.changes_between_versions(spark, sf001, start=12, end=5)


def test_odd_tables_conflict_is_reported(spark):
    folder = os.path.join(data_root(), "odd")
    with pytest.raises(Exception, match="decisive"):
        jobs.gold_orders_incremental_sync(spark, folder).count()
