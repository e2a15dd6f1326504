"""Order-line, catalog and batch jobs against reference SQL, and edge cases of filters, listings and files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, data_root
from orderlake.operators.ordering import with_positions
from orderlake.plans import batches, catalog, errors, layers, orders
from orderlake.sinks.files import write_csv
from orderlake.sources.files import read_csv_exact, read_csv_raw

CASES = [
    (orders.order_lines_status_country_in, orders.ORDER_LINES_STATUS_COUNTRY_IN_SQL),
    (orders.order_lines_status_contains, orders.ORDER_LINES_STATUS_CONTAINS_SQL),
    (orders.order_lines_status_like, orders.ORDER_LINES_STATUS_CONTAINS_SQL),
    (orders.order_lines_status_regex, orders.ORDER_LINES_STATUS_REGEX_SQL),
    (orders.order_lines_country_not_equal, orders.ORDER_LINES_COUNTRY_NOT_EQUAL_SQL),
    (orders.status_summary_having, orders.STATUS_SUMMARY_HAVING_SQL),
    (orders.status_summary_sorted, orders.STATUS_SUMMARY_SORTED_SQL),
    (orders.order_lines_preview, orders.ORDER_LINES_PREVIEW_SQL),
    (orders.order_lines_sorted, orders.ORDER_LINES_SORTED_SQL),
    (orders.duplicate_order_line_keys, orders.DUPLICATE_ORDER_LINE_KEYS_SQL),
    (orders.order_date_parts, orders.ORDER_DATE_PARTS_SQL),
    (orders.gold_orders_build, orders.GOLD_ORDERS_SQL),
    (orders.order_lines_csv_export, orders.SILVER_ORDERS_SQL),
    (catalog.catalog_id_prefix_suffix, catalog.CATALOG_ID_PREFIX_SUFFIX_SQL),
    (catalog.catalog_missing_names, catalog.CATALOG_MISSING_NAMES_SQL),
    (catalog.catalog_name_like, catalog.CATALOG_NAME_LIKE_SQL),
    (catalog.catalog_duplicate_names, catalog.CATALOG_DUPLICATE_NAMES_SQL),
    (catalog.catalog_category_summary, catalog.CATALOG_CATEGORY_SUMMARY_SQL),
    (catalog.silver_products_promote, catalog.SILVER_PRODUCTS_PROMOTE_SQL),
    (catalog.table_row_counts, catalog.TABLE_ROW_COUNTS_SQL),
    (batches.order_batches_typed, batches.ORDER_BATCHES_TYPED_SQL),
    (batches.batch_export_epoch_to_timestamp, batches.BATCH_EXPORT_EPOCH_TO_TIMESTAMP_SQL),
    (batches.batch_quality_report, batches.BATCH_QUALITY_REPORT_SQL),
    (batches.order_batches_append_new_keys, batches.APPEND_NEW_KEYS_SQL),
    (errors.error_log_collect, errors.ERROR_LOG_COLLECT_SQL),
    (errors.error_summary_by_job_day, errors.ERROR_SUMMARY_BY_JOB_DAY_SQL),
    (errors.error_top_functions, errors.ERROR_TOP_FUNCTIONS_SQL),
    (layers.silver_order_events_promote, layers.SILVER_ORDER_EVENTS_PROMOTE_SQL),
    (layers.event_dedup_silver, layers.EVENT_DEDUP_SILVER_SQL),
    (layers.bronze_event_quarantine, layers.BRONZE_EVENT_QUARANTINE_SQL),
    (layers.returned_orders_metric_check, layers.RETURNED_ORDERS_METRIC_CHECK_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, tables):
    folder = os.path.join(data_root(), tables)
    assert_same_rows(job(spark, folder), folder, sql)


def test_new_rows_keep_multiplicity_and_differ_from_new_keys(spark, sf001):
    by_key = batches.order_batches_append_new_keys(spark, sf001)
    by_row = batches.order_batches_append_new_rows(spark, sf001)
    appended_keys = by_key.filter("batch_id IS NOT NULL").count()
    appended_rows = by_row.filter("batch_id IS NOT NULL").count()
    # A known key that returns with another quantity is a new row but not a new key.
    assert appended_rows > appended_keys
    base = by_row.filter("batch_id IS NULL").count()
    assert base == spark.read.parquet(os.path.join(sf001, "silver_orders.parquet")).count()


def test_preview_is_totally_ordered(spark, sf001):
    rows = orders.order_lines_preview(spark, sf001).collect()
    assert [r.pos for r in rows] == list(range(1, 21))
    qty = [r.qty_ordered for r in rows]
    assert qty == sorted(qty, reverse=True)


def test_positions_are_dense_and_follow_the_order(spark):
    # Repeated and null values, more rows than partitions.
    values = [(i % 7 if i % 5 else None, f"k{i % 3}") for i in range(200)]
    df = spark.createDataFrame(values, "v int, k string")
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    numbered = with_positions(df, order, partitions=5).orderBy("pos").collect()
    assert [r.pos for r in numbered] == list(range(1, 201))
    expected = sorted(values, key=lambda t: (t[0] is None, -(t[0] or 0), t[1]))
    assert [(r.v, r.k) for r in numbered] == expected


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up rows with the awkward cases: quotes, commas, line breaks, spaces, empty text and null.
    rows = [
        (1, 'say "hi", then', "  padded  "),
        (2, "two\nlines", ""),
        (3, None, "España"),
        (4, "", None),
    ]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    path = os.path.join(scratch, "out")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv_exact(spark, path, "id bigint, a string, b string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_raw_csv_binds_columns_by_header_name(spark, scratch):
    df = spark.createDataFrame([("PRD-001", "Desk  ", "Home Office", "10.5")], "product_id string, "
                               "product_name string, category string, price string")
    path = os.path.join(scratch, "catalog")
    write_csv(df.select("price", "category", "product_name", "product_id"), path)
    back = read_csv_raw(spark, path, ["product_id", "product_name", "category", "price"])
    assert back.collect() == df.collect()


def test_status_contains_equals_like(spark, sf001):
    a = orders.order_lines_status_contains(spark, sf001)
    b = orders.order_lines_status_like(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_country_not_equal_drops_nulls(spark, sf001):
    kept = orders.order_lines_country_not_equal(spark, sf001)
    assert kept.filter("country IS NULL OR country = 'España'").count() == 0


def test_dates_reject_impossible_text(spark):
    from orderlake.functions.dates import parse_date

    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("05/03/2024",), ("",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_date("d")).collect()]
    assert str(got[0]) == "2024-02-29" and got[1:] == [None, None, None, None]


def test_integer_text_is_strict(spark):
    from orderlake.functions.text import integer_or_null, number_or_null

    df = spark.createDataFrame([(" 5 ",), ("5.0",), ("n/a",), ("1.5d",), ("-3",)], "t string")
    ints = [r[0] for r in df.select(integer_or_null("t")).collect()]
    nums = [r[0] for r in df.select(number_or_null("t")).collect()]
    assert ints == [5, None, None, None, -3]
    assert nums == [5.0, 5.0, None, None, -3.0]


def test_new_keys_equal_not_exists(spark, sf001):
    from orderlake.operators.incremental import ORDER_LINE_KEY, type_batches
    from orderlake.operators.joins import new_keys
    from orderlake.sources.lake import read_lake_table, register

    base = read_lake_table(spark, sf001, "silver_orders")
    batch = type_batches(read_lake_table(spark, sf001, "order_batches")).drop("exported_at", "exported_epoch")
    by_join = new_keys(batch, base, ORDER_LINE_KEY)
    register(base, "base_lines")
    register(batch, "batch_lines")
    by_sql = spark.sql(
        "SELECT * FROM batch_lines b WHERE NOT EXISTS (SELECT 1 FROM base_lines s "
        "WHERE s.order_number = b.order_number AND s.product_id = b.product_id)"
    )
    assert by_join.exceptAll(by_sql).count() == 0 and by_sql.exceptAll(by_join).count() == 0


def test_casts_strict_and_lenient(spark):
    from orderlake.functions.text import cast_columns

    df = spark.createDataFrame([("5",), ("5.0",)], "q string")
    assert [r.q for r in cast_columns(df, {"q": "int"}, strict=False).collect()] == [5, None]
    with pytest.raises(Exception):
        cast_columns(df, {"q": "int"}, strict=True).collect()
