"""Event analytics jobs compared with their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_rows, data_root
from orderlake.plans import events as jobs

CASES = [
    (jobs.top_avg_price_by_event, jobs.TOP_AVG_PRICE_BY_EVENT_SQL),
    (jobs.avg_price_by_event_type, jobs.AVG_PRICE_BY_EVENT_TYPE_SQL),
    (jobs.returned_avg_price, jobs.RETURNED_AVG_PRICE_SQL),
    (jobs.events_per_region, jobs.EVENTS_PER_REGION_SQL),
    (jobs.delivery_status_labels, jobs.DELIVERY_STATUS_LABELS_SQL),
    (jobs.return_rate_by_region, jobs.RETURN_RATE_BY_REGION_SQL),
    (jobs.order_funnel_by_region, jobs.ORDER_FUNNEL_BY_REGION_SQL),
    (jobs.delivery_lead_time_by_region, jobs.DELIVERY_LEAD_TIME_BY_REGION_SQL),
    (jobs.order_current_status, jobs.ORDER_CURRENT_STATUS_SQL),
    (jobs.incomplete_orders, jobs.INCOMPLETE_ORDERS_SQL),
    (jobs.late_arrivals_report, jobs.LATE_ARRIVALS_REPORT_SQL),
    (jobs.revenue_by_category_month, jobs.REVENUE_BY_CATEGORY_MONTH_SQL),
    (jobs.top_products_by_revenue, jobs.TOP_PRODUCTS_BY_REVENUE_SQL),
    (jobs.top_returning_users, jobs.TOP_RETURNING_USERS_SQL),
    (jobs.events_with_catalog_price, jobs.EVENTS_WITH_CATALOG_PRICE_SQL),
    (jobs.unknown_product_events, jobs.UNKNOWN_PRODUCT_EVENTS_SQL),
    (jobs.distinct_buyers_by_region_month, jobs.DISTINCT_BUYERS_BY_REGION_MONTH_SQL),
    (jobs.daily_order_calendar, jobs.DAILY_ORDER_CALENDAR_SQL),
    (jobs.event_timestamp_split, jobs.EVENT_TIMESTAMP_SPLIT_SQL),
    (jobs.events_type_region_equal, jobs.EVENTS_TYPE_REGION_EQUAL_SQL),
    (jobs.distinct_user_products, jobs.DISTINCT_USER_PRODUCTS_SQL),
    (jobs.order_events_jsonl_export, jobs.ORDER_EVENTS_JSONL_EXPORT_SQL),
    (jobs.delay_rate_by_product, jobs.DELAY_RATE_BY_PRODUCT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, tables):
    folder = os.path.join(data_root(), tables)
    assert_same_rows(job(spark, folder), folder, sql)


def test_top_avg_price_is_ordered(spark, sf001):
    rows = jobs.top_avg_price_by_event(spark, sf001, k=3).collect()
    assert len(rows) == 3
    averages = [r.avg_price for r in rows]
    assert averages == sorted(averages, reverse=True)


def test_only_late_keeps_late_rows(spark, sf001):
    late = jobs.delivery_status_labels(spark, sf001, only_late=True)
    statuses = {r.delivery_status for r in late.select("delivery_status").distinct().collect()}
    assert statuses == {"late"}
    assert late.filter("is_delayed IS NOT TRUE").count() == 0


def test_jsonl_lines_leave_out_nulls_and_appends_add_files(spark, tmp_path):
    import datetime as dt
    import json

    from orderlake.sinks.files import write_jsonl
    from orderlake.sources.files import read_jsonl

    utc = dt.timezone.utc
    # Made-up events: a null field, empty text, quotes and a line break, whole and fractional seconds.
    rows = [
        ("e1", None, "", 'say "hi"\nthere', dt.datetime(2024, 1, 2, 3, 4, 5, 123456, tzinfo=utc)),
        ("e2", "ORDER_CREATED", "SP", "ção", dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=utc)),
        ("e2", "ORDER_CREATED", "SP", "ção", dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=utc)),
    ]
    schema = "event_id string, event_type string, region string, note string, ingested_at timestamp"
    df = spark.createDataFrame(rows, schema)
    target = str(tmp_path / "events")
    write_jsonl(df.coalesce(1), target)
    first = {p.name: p.read_bytes() for p in (tmp_path / "events").glob("part-*")}
    lines = [json.loads(line) for b in first.values() for line in b.decode("utf-8").splitlines()]
    assert "event_type" not in lines[0]
    assert lines[0]["region"] == ""
    assert lines[0]["ingested_at"] == "2024-01-02T03:04:05.123456Z"
    assert lines[1]["ingested_at"] == "2024-01-02T03:04:05.000000Z"

    back = read_jsonl(spark, target, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())

    write_jsonl(df.coalesce(1), target)
    after = {p.name: p.read_bytes() for p in (tmp_path / "events").glob("part-*")}
    assert all(after[name] == data for name, data in first.items())
    assert len(after) == 2 * len(first)
    assert read_jsonl(spark, target, df.schema).count() == 2 * len(rows)
