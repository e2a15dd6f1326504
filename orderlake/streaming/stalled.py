"""Alerts for orders without a delivery some time after they came in, raised as soon as that time has passed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import path_exists
from orderlake.streaming.runner import run_available, state_on_disk, write_batch_partition

ALERT_SCHEMA = "order_id string, opened_at timestamp, last_step string, resolved_at timestamp"
# Steps that an order without a delivery can have reached, in order.
STEPS = ("ORDER_CREATED", "PAYMENT_CONFIRMED", "ORDER_PACKED", "ORDER_SHIPPED", "ORDER_RETURNED")
DELIVERED = "ORDER_DELIVERED"


def first_loads(events: DataFrame) -> DataFrame:
    """Per order, when each step was first loaded, in a column named like the step, and the ``newest`` load time.

    Rows without an order id or a load time are left out.
    """
    return (
        events.where("order_id is not null and ingested_at is not null")
        .groupBy("order_id")
        .agg(
            *(F.min(F.when(F.col("event_type") == step, F.col("ingested_at"))).alias(step) for step in (*STEPS, DELIVERED)),
            F.max("ingested_at").alias("newest"),
        )
    )


def write_stalled_orders(
    events: DataFrame, table_path: str, checkpoint: str, wait_hours: int = 48, disorder_hours: int = 1
) -> None:
    """Append a row per order with no delivery loaded within ``wait_hours`` of its creation, and another when it comes after all.

    Only load times count. The stream's state keeps for good when each step of an
    order was first loaded, so copies change nothing. Orders whose time has not run
    out wait in a table beside ``table_path``, which every micro-batch looks through
    and writes anew; so an alert needs no other event of its order. Times pass with
    the newest load time less ``disorder_hours``, by which rows may arrive out of
    order. A micro-batch that runs again replaces its own rows.
    """
    spark = events.sparkSession
    waiting_path, times_path = f"{table_path.rstrip('/')}_waiting", f"{table_path.rstrip('/')}_times"
    if not path_exists(spark, table_path):
        write_batch_partition(spark.createDataFrame([], ALERT_SCHEMA), table_path, -1)
    loads = first_loads(events)
    steps = [*STEPS, DELIVERED]
    waiting_schema = ", ".join(["order_id string", *(f"{step} timestamp" for step in steps), "_batch bigint"])
    deadline = F.col(STEPS[0]) + F.expr(f"interval {wait_hours} hours")

    def follow(touched: DataFrame, batch_id: int) -> None:
        touched.persist()
        write_batch_partition(touched.agg(F.max("newest").alias("newest")), times_path, batch_id)
        newest = spark.read.schema("newest timestamp, _batch bigint").parquet(times_path).where(F.col("_batch") <= batch_id)
        now = newest.agg(F.max("newest") - F.expr(f"interval {disorder_hours} hours"))
        orders = touched.select("order_id", *steps)
        if path_exists(spark, waiting_path):
            waiting = spark.read.schema(waiting_schema).parquet(waiting_path).where(F.col("_batch") == batch_id - 1)
            orders = orders.unionByName(waiting.drop("_batch")).groupBy("order_id").agg(*(F.min(step).alias(step) for step in steps))
        late = orders.where(F.col(DELIVERED).isNull() | (F.col(DELIVERED) > deadline)).crossJoin(F.broadcast(now.toDF("now")))
        write_batch_partition(late.where(deadline >= F.col("now")).drop("now"), waiting_path, batch_id)

        reached = F.array_compact(F.array(*(F.when(F.col(step) <= deadline, F.lit(step)) for step in STEPS)))
        stalled = late.where(deadline < F.col("now")).select(
            "order_id", F.col(STEPS[0]).alias("opened_at"), F.element_at(reached, -1).alias("last_step"), F.col(DELIVERED).alias("resolved_at")
        )
        alerts = spark.read.schema(f"{ALERT_SCHEMA}, _batch bigint").parquet(table_path).where(F.col("_batch") < batch_id)
        told = alerts.groupBy("order_id").agg(F.count("resolved_at").alias("resolved"))
        news = F.col("resolved").isNull() | ((F.col("resolved") == 0) & F.col("resolved_at").isNotNull())
        write_batch_partition(stalled.join(told, "order_id", "left").where(news).drop("resolved"), table_path, batch_id)
        touched.unpersist()

    with state_on_disk(spark):
        run_available(loads.writeStream.outputMode("update").foreachBatch(follow).option("checkpointLocation", checkpoint))


def stalled_orders(alerts: DataFrame) -> DataFrame:
    """One row per order of the alert table; ``resolved_at`` is null until a delivery was loaded."""
    return alerts.groupBy("order_id").agg(
        F.min("opened_at").alias("opened_at"), F.max("last_step").alias("last_step"), F.min("resolved_at").alias("resolved_at")
    )
