"""Repairs of quarantined events and erasure of inactive buyers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, data_root
from orderlake.operators import retention
from orderlake.plans import upkeep

CASES = [
    (upkeep.event_quarantine_repair, upkeep.EVENT_QUARANTINE_REPAIR_SQL),
    (upkeep.inactive_buyer_erasure, upkeep.INACTIVE_BUYER_ERASURE_SQL),
]
RAW_EVENT = (
    "event_id string, event_type string, event_timestamp string, order_id string, user_id string, product_id string, "
    "region string, price string, is_delayed string, is_returned string, source_file string"
)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda v: getattr(v, "__name__", None))
def test_matches_reference_sql(spark, job, sql, tables):
    folder = os.path.join(data_root(), tables)
    assert assert_same_rows(job(spark, folder), folder, sql)


def _event(event, order, user, product, region, price):
    return (event, "ORDER_CREATED", "2024-03-05T10:15:00Z", order, user, product, region, price, None, None, "f")


def test_repairs_take_the_only_valid_value_and_a_rerun_adds_nothing(spark, scratch):
    # Made-up events: the prices of order o agree as numbers, the users of order p differ, and two events have no order.
    events = spark.createDataFrame(
        [
            _event("1", "o", "u", "known", "SP", "5.0"),
            _event("2", "o", "u", "known", " sp", "5.00"),
            _event("3", "o", None, "gone", None, "N/A"),
            _event("4", "p", "u", "known", "RJ", "1"),
            _event("5", "p", "v", "known", "RJ", "1"),
            _event("6", "p", None, "known", "RJ", "1"),
            _event("7", None, None, "known", "RJ", "1"),
            _event("8", None, "u", "known", "RJ", "1"),
        ],
        RAW_EVENT,
    )
    catalog = spark.createDataFrame([("known",), ("known",), (None,)], "product_id string")
    for _ in range(2):
        found = {r.event_id: r for r in upkeep.repair_quarantine(events, catalog, scratch).collect()}
        assert sorted(found) == ["3", "6", "7", "8"]
        assert (found["3"].user_id, found["3"].product_id, found["3"].region, found["3"].price) == ("u", "known", "SP", 5.0)
        assert found["3"].repaired == ["price", "product_id", "region", "user_id"] and found["3"].reasons == []
        assert [(found[e].repaired, found[e].reasons) for e in "678"] == [([], ["null_key"])] * 3
        silver = spark.read.parquet(f"{scratch}/silver_order_events")
        assert sorted(r.event_id for r in silver.collect()) == ["1", "2", "3", "4", "5"]
        assert spark.read.parquet(f"{scratch}/order_events_quarantine").count() == 3


def test_erasure_goes_on_after_a_stop(spark, scratch, monkeypatch):
    # Made-up buyers: one stopped buying, one bought again, one has no readable time.
    rows = [("old", dt.datetime(2024, 1, 1)), ("back", dt.datetime(2024, 1, 1)), ("back", dt.datetime(2024, 9, 1)), ("odd", None), (None, None)]
    tables = {}
    for name in ("one", "two"):
        spark.createDataFrame(rows, "user_id string, at timestamp").write.parquet(f"{scratch}/{name}")
        tables[name] = (f"{scratch}/{name}", F.col("at"))
    cutoff = dt.datetime(2024, 7, 1)
    write = retention.write_parquet

    def stops_at_second_table(df, path, *more):
        if path == f"{scratch}/two":
            raise KeyboardInterrupt
        write(df, path, *more)

    monkeypatch.setattr(retention, "write_parquet", stops_at_second_table)
    with pytest.raises(KeyboardInterrupt):
        retention.erase_inactive_buyers(spark, tables, cutoff, f"{scratch}/state")
    monkeypatch.undo()
    report = retention.erase_inactive_buyers(spark, tables, cutoff, f"{scratch}/state")
    assert {tuple(r) for r in report.collect()} == {("one", 1, 1), ("two", 1, 1)}
    for name in tables:
        left = [r.user_id for r in spark.read.parquet(f"{scratch}/{name}").collect()]
        assert sorted(left, key=str) == [None, None, "back", "back", "odd"]
