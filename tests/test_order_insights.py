"""Order lifecycles, products bought together, returning buyers, table profiles and line histories."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, data_root
from orderlake.operators import changes as cdc
from orderlake.plans import changes, customers, profiles

CASES = [
    (customers.order_lifecycle_table, customers.ORDER_LIFECYCLE_TABLE_SQL),
    (customers.products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (customers.buyer_cohort_retention, customers.BUYER_COHORT_RETENTION_SQL),
    (profiles.layer_relationship_report, profiles.LAYER_RELATIONSHIP_REPORT_SQL),
    (changes.order_line_history, changes.ORDER_LINE_HISTORY_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, tables):
    folder = os.path.join(data_root(), tables)
    assert_same_rows(job(spark, folder), folder, sql)


def test_ties_among_partners_go_to_the_rarer_product(spark):
    # Made-up order lines: A is bought once with each of B, C and D; C also sells alone, and one line repeats.
    lines = [(1, "A"), (1, "B"), (1, "B"), (2, "A"), (2, "C"), (3, "C"), (4, "A"), (4, "D"), (None, "A"), (5, None)]
    frame = spark.createDataFrame(lines, "order_number long, product_id string")
    found = customers.bought_together(frame, partners=2).where("product_id = 'A'").orderBy("rank").collect()
    assert [(r.partner_id, r.shared_orders, r.orders) for r in found] == [("B", 1, 3), ("D", 1, 3)]
    assert found[0].confidence == pytest.approx(1 / 3) and found[0].lift == pytest.approx((1 / 3) / (1 / 4))


def test_history_holds_the_snapshot_of_a_version(spark, sf001):
    states = changes.order_line_history(spark, sf001)
    held = states.where("valid_from_version <= 12 and (valid_to_version is null or valid_to_version > 12)").select(*cdc.SILVER_COLUMNS)
    snapshot = changes.silver_snapshot_as_of_version(spark, sf001, 12).select(*cdc.SILVER_COLUMNS)
    assert held.exceptAll(snapshot).count() == 0 and snapshot.exceptAll(held).count() == 0


def test_profile_counts_each_column(spark, sf001):
    made = [("a", 1, 2.5), ("", None, -1.0), (None, 3, None), ("éé", 3, 2.5)]
    found = {r.column_name: r for r in profiles.column_profile(spark.createDataFrame(made, "t string, n long, d double"), "made").collect()}
    assert tuple(found["t"])[3:] == (4, 1, 3, 1, 0, 2, None, None)
    assert tuple(found["n"])[3:] == (4, 1, 2, None, None, None, 1.0, 3.0) and found["d"].min_number == -1.0
    rows = profiles.layer_column_profile(spark, sf001).collect()
    assert len({(r.table_name, r.column_name) for r in rows}) == len(rows) == 28
    products = next(r for r in rows if (r.table_name, r.column_name) == ("silver_products", "product_id"))
    assert abs(products.distinct_values / products.rows - 1) < 0.05


def test_relations_of_empty_tables_pass(spark):
    none = spark.createDataFrame([], "product_id string")
    assert tuple(profiles.orphans(none, "product_id", none, "product_id").first()) == (0, 0, 0, 0)
    some = spark.createDataFrame([("x",), ("x",), ("",), (None,)], "product_id string")
    assert tuple(profiles.orphans(some, "product_id", none, "product_id").first()) == (4, 1, 3, 2)


def test_the_lifecycle_table_is_replaced_with_its_schema(spark, sf0001):
    customers.order_lifecycle_table(spark, sf0001)
    from orderlake.sinks.tables import replace_table

    replace_table(spark.range(3).select(F.col("id").alias("other")), "gold.order_lifecycle")
    assert spark.table("gold.order_lifecycle").columns == ["other"]
    assert "lead_minutes" in customers.order_lifecycle_table(spark, sf0001).columns


def test_lifecycle_of_out_of_order_events(spark):
    # Made-up events: the delivery is stamped before the creation, and a later copy has no region.
    at = dt.datetime(2024, 1, 1, 12)
    rows = [("o", "u", "p", "ORDER_CREATED", 1.5, "SP", at, None, None), ("o", "u", "p", "ORDER_CREATED", 1.5, None, at, None, None),
            ("o", None, "p", "ORDER_DELIVERED", None, "RJ", at - dt.timedelta(minutes=90), False, True)]
    schema = "order_id string, user_id string, product_id string, event_type string, price double, region string, event_timestamp timestamp, is_delayed boolean, is_returned boolean"
    row = customers.order_lifecycles(spark.createDataFrame(rows, schema)).first()
    assert row.lead_minutes == -90.0 and row.region == "RJ" and row.is_delayed is False and row.is_returned and row.paid_at is None
