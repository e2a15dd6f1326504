"""How revenue figures settle after a day is over, and what each buyer is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.events import exact_sum, unique_typed_events
from orderlake.operators.joins import lookup_join
from orderlake.operators.ordering import rows_below
from orderlake.plans.events import TYPED_EVENTS_SQL
from orderlake.session import run_folder
from orderlake.sinks.tables import write_parquet
from orderlake.sources.lake import read_lake_table

REPORT_DAYS = (0, 1, 3, 7, 30)


def restated_revenue(events: DataFrame, report_days: tuple[int, ...] = REPORT_DAYS) -> DataFrame:
    """Each day's delivered, unreturned revenue as it was known some days later, beside the final figure.

    ``events`` is typed, with ``ingested_at`` and one row per event. An event is known
    to a report if it was loaded before the report's midnight. Deliveries are first
    reduced to one row per order and day, so a busy day is spread over all tasks.
    """
    events = events.where("order_id is not null")
    returns = events.where("is_returned").groupBy("order_id").agg(F.min("ingested_at").alias("return_known"))
    deliveries = events.where("event_type = 'ORDER_DELIVERED' and event_timestamp is not null")
    deliveries = deliveries.select("order_id", F.to_date("event_timestamp").alias("day"), "price", "ingested_at")

    def midnight(days_after: int):
        return F.date_add("day", days_after + 1).cast("timestamp")

    orders = deliveries.groupBy("order_id", "day").agg(
        F.min("ingested_at").alias("delivery_known"),
        exact_sum("price").alias("price"),
        *(exact_sum(F.when(F.col("ingested_at") < midnight(d), F.col("price"))).alias(f"price_{d}") for d in report_days),
    )
    reports = F.array(
        *(
            F.struct(
                F.lit(d).alias("days_after"),
                F.col(f"price_{d}").alias("known_price"),
                ((F.col("delivery_known") < midnight(d)) & (F.col("return_known").isNull() | (F.col("return_known") >= midnight(d)))).alias("sold"),
            )
            for d in report_days
        )
    )
    joined = orders.join(returns, "order_id", "left").select("day", "price", "return_known", F.inline(reports))
    return joined.groupBy("day", "days_after").agg(
        F.count(F.when(F.col("sold"), 1)).alias("orders"),
        F.coalesce(exact_sum(F.when(F.col("sold"), F.col("known_price"))), F.lit(0.0)).alias("revenue"),
        F.coalesce(exact_sum(F.when(F.col("return_known").isNull(), F.col("price"))), F.lit(0.0)).alias("final_revenue"),
    )


def revenue_restatement_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's revenue as reported at its end and 1, 3, 7 and 30 days later, with the final figure."""
    return restated_revenue(unique_typed_events(read_lake_table(spark, folder, "order_events"), keep=("ingested_at",)))


REVENUE_RESTATEMENT_BY_DAY_SQL = TYPED_EVENTS_SQL + """
, loaded AS (
  SELECT *, timezone('UTC', ingested_at) AS known FROM typed_all WHERE copy_rank = 1 AND order_id IS NOT NULL
), returns AS (
  SELECT order_id, MIN(known) AS return_known FROM loaded WHERE is_returned GROUP BY order_id
), reports AS (
  SELECT CAST(event_timestamp AS DATE) AS day, days_after, order_id, price, return_known,
         known < midnight AND (return_known IS NULL OR return_known >= midnight) AS sold
  FROM (SELECT *, CAST(CAST(event_timestamp AS DATE) AS TIMESTAMP) + to_days(days_after + 1) AS midnight
        FROM loaded LEFT JOIN returns USING (order_id) CROSS JOIN (SELECT unnest([0, 1, 3, 7, 30]) AS days_after)
        WHERE event_type = 'ORDER_DELIVERED' AND event_timestamp IS NOT NULL)
)
SELECT day, days_after, COUNT(DISTINCT order_id) FILTER (WHERE sold) AS orders,
       COALESCE(CAST(SUM(CAST(price AS DECIMAL(38,6))) FILTER (WHERE sold) AS DOUBLE), 0) AS revenue,
       COALESCE(CAST(SUM(CAST(price AS DECIMAL(38,6))) FILTER (WHERE return_known IS NULL) AS DOUBLE), 0) AS final_revenue
FROM reports GROUP BY day, days_after
"""


def buyer_totals(events: DataFrame) -> DataFrame:
    """Per buyer of typed events: the day of the last sale, orders and revenue; returned orders are no sales."""
    returned = events.where("is_returned and order_id is not null").select("order_id").distinct()
    sold = "event_type = 'ORDER_DELIVERED' and event_timestamp is not null and order_id is not null and user_id is not null"
    return events.where(sold).join(returned, "order_id", "left_anti").groupBy("user_id").agg(
        F.to_date(F.max("event_timestamp")).alias("last_sale"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.round(exact_sum("price"), 2), F.lit(0.0)).alias("revenue"),
    )


def with_fifths(rows: DataFrame, scores: dict[str, str]) -> DataFrame:
    """Add a score from 1 to 5 for each column, by the share of rows with a smaller value.

    ``scores`` names the new column per scored one. Equal values have equal scores.
    Scored columns are never null. ``rows`` is read several times, so pass a stored table.
    """
    n, scored = rows.count(), rows
    for column, score in scores.items():
        fifth = F.expr(f"5 * _below div {max(n, 1)} + 1").cast("int")
        below = rows_below(rows, column, "_below").select(column, fifth.alias(score))
        scored = lookup_join(scored, below, column)
    return scored


def buyer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer's scores from 1 to 5 by how recently, how often and for how much they bought."""
    path = run_folder(spark, "buyer-totals")
    write_parquet(buyer_totals(unique_typed_events(read_lake_table(spark, folder, "order_events"))), path)
    scores = {"last_sale": "recency_score", "orders": "frequency_score", "revenue": "value_score"}
    return with_fifths(spark.read.parquet(path), scores).select("user_id", *scores, *scores.values())


BUYER_VALUE_SCORES_SQL = TYPED_EVENTS_SQL + """
, buyers AS (
  SELECT user_id, CAST(MAX(event_timestamp) AS DATE) AS last_sale, COUNT(DISTINCT order_id) AS orders,
         COALESCE(CAST(ROUND(SUM(CAST(price AS DECIMAL(38,6))), 2) AS DOUBLE), 0) AS revenue
  FROM typed t
  WHERE event_type = 'ORDER_DELIVERED' AND event_timestamp IS NOT NULL AND order_id IS NOT NULL AND user_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM typed r WHERE r.order_id = t.order_id AND r.is_returned)
  GROUP BY user_id
)
SELECT *, CAST(5 * (rank() OVER (ORDER BY last_sale) - 1) // COUNT(*) OVER () + 1 AS INTEGER) AS recency_score,
       CAST(5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () + 1 AS INTEGER) AS frequency_score,
       CAST(5 * (rank() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () + 1 AS INTEGER) AS value_score
FROM buyers
"""
