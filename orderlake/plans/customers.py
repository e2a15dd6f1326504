"""What orders tell about products and buyers: lifecycle per order, items bought together, buyers who return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import minutes_between, month_start
from orderlake.operators.events import LIFECYCLE_STEPS, type_events
from orderlake.plans.events import TYPED_EVENTS_SQL
from orderlake.session import run_folder
from orderlake.sinks.tables import create_layer, replace_table
from orderlake.sources.lake import read_lake_table

STEP_TIMES = ("created_at", "paid_at", "packed_at", "shipped_at", "delivered_at", "returned_at")


def order_lifecycles(events: DataFrame) -> DataFrame:
    """One row per order of typed events: the earliest time of each step, lead time, delay and return.

    Everything is a minimum or maximum, so copies, late rows and their order
    change nothing, and each task reduces an order to one row before the shuffle.
    """
    times = [
        F.min(F.when(F.col("event_type") == step, F.col("event_timestamp"))).alias(name)
        for step, name in zip(LIFECYCLE_STEPS, STEP_TIMES)
    ]
    orders = events.where("order_id is not null").groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in ("user_id", "product_id", "region", "price")),
        *times,
        F.max(F.when(F.col("event_type") == "ORDER_DELIVERED", F.col("is_delayed"))).alias("is_delayed"),
        F.coalesce(F.max("is_returned"), F.lit(False)).alias("is_returned"),
    )
    lead = minutes_between("delivered_at", "created_at").alias("lead_minutes")
    return orders.select("order_id", "user_id", "product_id", "region", "price", *STEP_TIMES, lead, "is_delayed", "is_returned")


def order_lifecycle_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the lifecycle of every order as a managed gold table, replacing its rows and schema if it exists."""
    create_layer(spark, "gold", run_folder(spark, "lifecycle"))
    replace_table(order_lifecycles(type_events(read_lake_table(spark, folder, "order_events"))), "gold.order_lifecycle")
    return spark.table("gold.order_lifecycle")


ORDER_LIFECYCLE_TABLE_SQL = TYPED_EVENTS_SQL + """
SELECT * EXCLUDE (delayed, returned), (epoch_us(delivered_at) - epoch_us(created_at)) / 60000000.0 AS lead_minutes, delayed AS is_delayed,
       returned AS is_returned
FROM (SELECT order_id, MIN(user_id) AS user_id, MIN(product_id) AS product_id, MIN(region) AS region, MIN(price) AS price,
             MIN(event_timestamp) FILTER (WHERE event_type = 'ORDER_CREATED') AS created_at,
             MIN(event_timestamp) FILTER (WHERE event_type = 'PAYMENT_CONFIRMED') AS paid_at,
             MIN(event_timestamp) FILTER (WHERE event_type = 'ORDER_PACKED') AS packed_at,
             MIN(event_timestamp) FILTER (WHERE event_type = 'ORDER_SHIPPED') AS shipped_at,
             MIN(event_timestamp) FILTER (WHERE event_type = 'ORDER_DELIVERED') AS delivered_at,
             MIN(event_timestamp) FILTER (WHERE event_type = 'ORDER_RETURNED') AS returned_at,
             bool_or(is_delayed) FILTER (WHERE event_type = 'ORDER_DELIVERED') AS delayed,
             COALESCE(bool_or(is_returned), FALSE) AS returned
      FROM typed_all WHERE order_id IS NOT NULL GROUP BY order_id)
"""


def bought_together(lines: DataFrame, partners: int = 5) -> DataFrame:
    """For every product, the ``partners`` products that share most orders with it.

    Each pair is counted once per order, from its smaller product, and then
    turned round. A very large order is a hot key of the join with itself, which
    adaptive execution splits over several tasks; the pairs themselves are
    counted within each task before the shuffle. Ties go to the partner in fewer
    orders, then to the smaller id.
    """
    bought = lines.where("order_number is not null and product_id is not null").select("order_number", "product_id").distinct()
    other = bought.select("order_number", F.col("product_id").alias("partner_id"))
    pairs = bought.join(other, "order_number").where("product_id < partner_id")
    shared = pairs.groupBy("product_id", "partner_id").agg(F.count("*").alias("shared_orders"))
    shared = shared.unionAll(shared.select("partner_id", "product_id", "shared_orders"))
    orders = bought.groupBy("product_id").agg(F.count("*").alias("orders"))
    partner = orders.select(F.col("product_id").alias("partner_id"), F.col("orders").alias("partner_orders"))
    total = bought.agg(F.count_distinct("order_number").alias("all_orders"))
    place = Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "partner_orders", "partner_id")
    best = shared.join(partner, "partner_id").withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= partners)
    confidence = F.col("shared_orders") / F.col("orders")
    return best.join(orders, "product_id").join(F.broadcast(total)).select(
        "product_id",
        "rank",
        "partner_id",
        "shared_orders",
        "orders",
        confidence.alias("confidence"),
        (confidence / (F.col("partner_orders") / F.col("all_orders"))).alias("lift"),
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products most often ordered with each product, with confidence and lift."""
    return bought_together(read_lake_table(spark, folder, "silver_orders"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
  SELECT DISTINCT order_number, product_id FROM silver_orders WHERE order_number IS NOT NULL AND product_id IS NOT NULL
), sold AS (
  SELECT product_id, COUNT(*) AS orders FROM bought GROUP BY product_id
), shared AS (
  SELECT a.product_id, b.product_id AS partner_id, COUNT(*) AS shared_orders
  FROM bought a JOIN bought b ON a.order_number = b.order_number AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT s.product_id, row_number() OVER (PARTITION BY s.product_id ORDER BY shared_orders DESC, q.orders, partner_id) AS rank,
       partner_id, shared_orders, p.orders, shared_orders / p.orders AS confidence,
       shared_orders / p.orders / (q.orders / (SELECT COUNT(DISTINCT order_number) FROM bought)) AS lift
FROM shared s JOIN sold p ON p.product_id = s.product_id JOIN sold q ON q.product_id = s.partner_id
QUALIFY rank <= 5
"""


def cohort_retention(events: DataFrame) -> DataFrame:
    """Per month of first orders, the buyers who order again in that month and each later one.

    ``events`` is typed. A buyer is reduced to the set of their months, so
    however many orders one has, no task holds more than the months.
    """
    orders = events.where("event_type = 'ORDER_CREATED' and event_timestamp is not null and user_id is not null")
    months = orders.select("user_id", month_start("event_timestamp").alias("month"))
    buyers = months.groupBy("user_id").agg(F.collect_set("month").alias("months"))
    active = buyers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", later.cast("int").alias("months_later")).agg(F.count("*").alias("buyers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("buyers") / F.col("cohort_size"))


def buyer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the buyers who first ordered in a month, how many order again in each later month."""
    return cohort_retention(type_events(read_lake_table(spark, folder, "order_events")))


BUYER_COHORT_RETENTION_SQL = TYPED_EVENTS_SQL + """
, active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS month FROM typed_all
  WHERE event_type = 'ORDER_CREATED' AND event_timestamp IS NOT NULL AND user_id IS NOT NULL
), cohorts AS (SELECT user_id, MIN(month) AS cohort_month FROM active GROUP BY user_id)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, COUNT(*) AS buyers,
       ANY_VALUE(size) AS cohort_size, COUNT(*) / ANY_VALUE(size) AS retention
FROM active JOIN cohorts USING (user_id)
JOIN (SELECT cohort_month, COUNT(*) AS size FROM cohorts GROUP BY cohort_month) USING (cohort_month)
GROUP BY cohort_month, months_later
"""
