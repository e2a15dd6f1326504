"""Synthetic generators and streaming jobs on small inputs the tests write themselves."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from orderlake.plans import synthetic


def test_catalog_is_reproducible_and_complete(spark, sf001):
    a = synthetic.gen_product_catalog(spark, sf001, n=1200, seed=7)
    b = synthetic.gen_product_catalog(spark, sf001, n=1200, seed=7).repartition(3)
    c = synthetic.gen_product_catalog(spark, sf001, n=1200, seed=8)
    assert a.exceptAll(b).count() == 0 and a.count() == 1200
    assert a.exceptAll(c).count() > 0
    ids = {r.product_id for r in a.select("product_id").collect()}
    assert "PRD-001" in ids and "PRD-1000" in ids and "PRD-1200" in ids
    assert a.select("category").distinct().count() == 12
    prices = a.agg(F.min("price"), F.max("price")).first()
    assert prices[0] >= 20 and prices[1] <= 5000
    names_ok = a.filter(~F.col("product_name").rlike(r" ([1-9][0-9]?|100)$")).count()
    assert names_ok == 0


def test_order_events_shares_and_shape(spark, sf001):
    events = synthetic.gen_order_events(spark, sf001, n=20000, seed=7)
    orders = events.select("order_id").distinct().count()
    assert orders == 20000
    assert events.select("event_id").distinct().count() == events.count()
    delayed = events.filter("is_delayed").count() / orders
    returned = events.filter("is_returned").count() / orders
    assert abs(delayed - 0.10) <= 0.01 and abs(returned - 0.02) <= 0.005
    per_order = events.groupBy("order_id").agg(
        F.countDistinct("user_id", "product_id", "region", "price").alias("k")
    )
    assert per_order.filter("k != 1").count() == 0
    again = synthetic.gen_order_events(spark, sf001, n=20000, seed=7)
    assert events.exceptAll(again).count() == 0


def _land(folder: str, name: str, records: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        for record in records:
            out.write(json.dumps(record) + "\n")
