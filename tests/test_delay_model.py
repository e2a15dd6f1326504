"""The delay model on made-up examples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.operators.delay_model import score_delays


def test_examples_are_derived_once(spark):
    rows = [
        (f"o{k}", dt.datetime(2024, 9 + k % 4, 5), ("SP", "RJ")[k % 3 == 0], ("toys", "books")[k % 5 == 0], float(k % 3 == 0 and k % 2))
        for k in range(120)
    ]
    examples = spark.createDataFrame(rows, "order_id string, created_at timestamp, region string, category string, label double")
    derived = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(region):
        derived.add(1)
        return region

    scored = score_delays(examples.withColumn("region", seen.asNondeterministic()("region"))).collect()
    assert derived.value == len(rows)
    assert {r.order_id for r in scored} == {row[0] for row in rows if row[1].month >= 11}
    chances = {r.order_id: r.p_delayed for r in scored}
    assert all(0 <= p <= 1 for p in chances.values()) and chances["o3"] > chances["o2"]
