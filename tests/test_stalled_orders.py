"""Stalled-order alerts on a small stream that is stopped and started again."""

from __future__ import annotations

import datetime as dt

from orderlake.streaming import stalled

SCHEMA = "order_id string, event_type string, ingested_at timestamp"
START = dt.datetime(2025, 1, 1)


def _rows(*events):
    return [(order, step, START + dt.timedelta(hours=hours)) for order, step, hours in events]


def test_alerts_come_once_and_late_deliveries_resolve_them(spark, scratch):
    # Made-up orders: one delivered in time, one late, one never, one delivered before it was created, one never created.
    landings = [
        _rows(("good", "ORDER_CREATED", 0), ("late", "ORDER_CREATED", 0), ("lost", "ORDER_CREATED", 1), ("early", "ORDER_DELIVERED", 1),
              ("lost", "ORDER_SHIPPED", 2), (None, "ORDER_CREATED", 2), ("other", "ORDER_PACKED", 2), ("late", None, 2)),
        _rows(("early", "ORDER_CREATED", 3), ("good", "ORDER_DELIVERED", 48), ("late", "ORDER_RETURNED", 49)),
        _rows(("new", "ORDER_CREATED", 60)),
        _rows(("late", "ORDER_DELIVERED", 61), ("late", "ORDER_DELIVERED", 62), ("lost", "ORDER_CREATED", 63)),
    ]
    expected = {"late": ("ORDER_CREATED", None), "lost": ("ORDER_SHIPPED", None)}
    for i, rows in enumerate(landings):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        events = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/landing")
        stalled.write_stalled_orders(events, f"{scratch}/alerts", f"{scratch}/checkpoint")
        alerts = spark.read.schema(stalled.ALERT_SCHEMA).parquet(f"{scratch}/alerts")
        if i == 3:
            expected["late"] = ("ORDER_CREATED", START + dt.timedelta(hours=61))
        found = {r.order_id: (r.last_step, r.resolved_at) for r in stalled.stalled_orders(alerts).collect()}
        assert found == (expected if i >= 2 else {})
    assert alerts.count() == 3


def test_loads_are_compared_without_a_python_call_per_order(spark):
    events = spark.createDataFrame(_rows(("a", "ORDER_CREATED", 0), ("a", "ORDER_CREATED", 1), ("a", "ORDER_DELIVERED", 2)), SCHEMA)
    loads = stalled.first_loads(events)
    assert "InPandas" not in loads._jdf.queryExecution().toString()
    (row,) = loads.collect()
    assert (row.ORDER_CREATED, row.ORDER_DELIVERED, row.newest) == (START, START + dt.timedelta(hours=2), START + dt.timedelta(hours=2))
