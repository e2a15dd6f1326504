"""Order-event analytics jobs over the ``order_events`` table.

Each job takes a session and the folder holding the lake's input tables
and returns a DataFrame. Reference SQL for DuckDB sits beside the jobs it
states; it runs over views named like the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import calendar_fields, minutes_between, month_start
from orderlake.functions.text import normalize_region
from orderlake.operators import events as ev
from orderlake.operators.catalog import matched_categories, type_products
from orderlake.operators.filters import where_equal
from orderlake.operators.joins import lookup_join
from orderlake.session import run_folder
from orderlake.sinks.files import write_jsonl
from orderlake.sources.files import read_jsonl
from orderlake.sources.lake import read_lake_table

# DuckDB text of the event typing and copy selection, shared by the reference SQL below.
TYPED_EVENTS_SQL = r"""
WITH typed_all AS (
  SELECT event_id, user_id, order_id, product_id, event_type,
    CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
    upper(trim(region)) AS region,
    CASE WHEN regexp_matches(event_timestamp,
      '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\+00:00|[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z|[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})$')
      THEN TRY_CAST(replace(replace(event_timestamp, '+00:00', ''), 'Z', '') AS TIMESTAMP) END
      AS event_timestamp,
    CASE is_delayed WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_delayed,
    CASE is_returned WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_returned,
    ingested_at, source_file,
    row_number() OVER (
      PARTITION BY o.event_id
      ORDER BY o.ingested_at ASC NULLS LAST, o.source_file ASC NULLS LAST) AS copy_rank
  FROM order_events o
),
typed AS (
  SELECT * EXCLUDE (ingested_at, source_file, copy_rank) FROM typed_all WHERE copy_rank = 1
)
"""


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake_table(spark, folder, "order_events")


def top_avg_price_by_event(spark: SparkSession, folder: str, region: str = "SP", k: int = 10) -> DataFrame:
    """The ``k`` (event type, return flag) groups of a region with the highest average price."""
    return ev.top_avg_price(ev.unique_typed_events(_events(spark, folder)), region, k)


TOP_AVG_PRICE_BY_EVENT_SQL = TYPED_EVENTS_SQL + """
SELECT event_type, is_returned,
       CAST(SUM(CAST(price AS DECIMAL(38,6))) AS DOUBLE) / COUNT(price) AS avg_price
FROM typed WHERE region = 'SP'
GROUP BY event_type, is_returned
ORDER BY avg_price DESC NULLS LAST, event_type ASC NULLS FIRST, is_returned ASC NULLS FIRST
LIMIT 10
"""


def avg_price_by_event_type(spark: SparkSession, folder: str, region: str = "RJ") -> DataFrame:
    """Average price and event count per (event type, return flag) within one region."""
    return ev.avg_price_by_event(ev.unique_typed_events(_events(spark, folder)), region)


AVG_PRICE_BY_EVENT_TYPE_SQL = TYPED_EVENTS_SQL + """
SELECT event_type, is_returned,
       CAST(SUM(CAST(price AS DECIMAL(38,6))) AS DOUBLE) / COUNT(price) AS avg_price,
       COUNT(*) AS events
FROM typed WHERE region = 'RJ'
GROUP BY event_type, is_returned
"""


def returned_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Average price over all return events, with their number."""
    return ev.returned_avg_price(ev.unique_typed_events(_events(spark, folder)))


RETURNED_AVG_PRICE_SQL = TYPED_EVENTS_SQL + """
SELECT CAST(SUM(CAST(price AS DECIMAL(38,6))) AS DOUBLE) / COUNT(price) AS avg_price,
       COUNT(*) AS returns
FROM typed WHERE event_type = 'ORDER_RETURNED'
"""


def events_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Events per normalized region, each event counted once; null is a group."""
    return ev.count_by(ev.unique_typed_events(_events(spark, folder)), ["region"], "events")


EVENTS_PER_REGION_SQL = TYPED_EVENTS_SQL + """
SELECT region, COUNT(*) AS events FROM typed GROUP BY region
"""


def delivery_status_labels(spark: SparkSession, folder: str, only_late: bool = False) -> DataFrame:
    """Every event labelled late or on time by its delay flag."""
    events = ev.unique_typed_events(_events(spark, folder))
    return ev.delivery_status(events, only_late=only_late).select(
        "event_id", "order_id", "event_type", "is_delayed", "delivery_status"
    )


DELIVERY_STATUS_LABELS_SQL = TYPED_EVENTS_SQL + """
SELECT event_id, order_id, event_type, is_delayed,
       CASE WHEN is_delayed THEN 'late' ELSE 'on time' END AS delivery_status
FROM typed
"""


def return_rate_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders with a return per normalized region, rounded half up to 2 decimals."""
    events = ev.type_events(_events(spark, folder))
    return ev.return_rate(events, ["region"]).select(
        "region", "orders", "returned_orders", "return_rate"
    )


RETURN_RATE_BY_REGION_SQL = TYPED_EVENTS_SQL + """
SELECT region, orders, returned_orders,
       CASE WHEN orders > 0 THEN CAST((200 * returned_orders + orders) // (2 * orders) AS DOUBLE) / 100 END
         AS return_rate
FROM (SELECT region, COUNT(DISTINCT order_id) AS orders,
             COUNT(DISTINCT CASE WHEN is_returned THEN order_id END) AS returned_orders
      FROM typed_all GROUP BY region)
"""


def order_funnel_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per order region, distinct orders that reached each lifecycle step.

    The first aggregate is keyed by order id, a uniform key, and reduces the
    events to one row per order; the second works on that small table.
    """
    raw = _events(spark, folder).filter(F.col("order_id").isNotNull())
    flags = ev.step_flag_columns()
    per_order = raw.groupBy("order_id").agg(
        F.min(normalize_region("region")).alias("region"),
        *[F.max(F.when(c.isNotNull(), 1).otherwise(0)).alias(name) for name, c in flags.items()],
    )
    return per_order.groupBy("region").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.sum(name).cast("bigint").alias(name) for name in flags],
    )


ORDER_FUNNEL_BY_REGION_SQL = """
SELECT region, COUNT(*) AS orders,
       SUM(created)::BIGINT AS created, SUM(paid)::BIGINT AS paid, SUM(packed)::BIGINT AS packed,
       SUM(shipped)::BIGINT AS shipped, SUM(delivered)::BIGINT AS delivered,
       SUM(returned)::BIGINT AS returned
FROM (SELECT order_id, MIN(upper(trim(region))) AS region,
             MAX(CASE WHEN event_type = 'ORDER_CREATED' THEN 1 ELSE 0 END) AS created,
             MAX(CASE WHEN event_type = 'PAYMENT_CONFIRMED' THEN 1 ELSE 0 END) AS paid,
             MAX(CASE WHEN event_type = 'ORDER_PACKED' THEN 1 ELSE 0 END) AS packed,
             MAX(CASE WHEN event_type = 'ORDER_SHIPPED' THEN 1 ELSE 0 END) AS shipped,
             MAX(CASE WHEN event_type = 'ORDER_DELIVERED' THEN 1 ELSE 0 END) AS delivered,
             MAX(CASE WHEN event_type = 'ORDER_RETURNED' THEN 1 ELSE 0 END) AS returned
      FROM order_events WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY region
"""


def order_lead_times(raw: DataFrame) -> DataFrame:
    """Per order: region, creation-to-delivery microseconds and whether delivery was delayed.

    Orders without a readable creation or delivery time are left out.
    """
    typed = ev.type_events(raw).filter(F.col("order_id").isNotNull())
    ts = F.col("event_timestamp")
    per_order = typed.groupBy("order_id").agg(
        F.min("region").alias("region"),
        F.min(F.when(F.col("event_type") == "ORDER_CREATED", ts)).alias("created"),
        F.min(F.when(F.col("event_type") == "ORDER_DELIVERED", ts)).alias("delivered"),
        F.max(
            F.when((F.col("event_type") == "ORDER_DELIVERED") & (F.col("is_delayed") == F.lit(True)), 1)
        ).alias("_delayed"),
    )
    return per_order.filter(F.col("created").isNotNull() & F.col("delivered").isNotNull()).select(
        "order_id",
        "region",
        (F.unix_micros("delivered") - F.unix_micros("created")).alias("lead_micros"),
        minutes_between("delivered", "created").alias("lead_minutes"),
        F.coalesce(F.col("_delayed") == 1, F.lit(False)).alias("delayed"),
    )


def delivery_lead_time_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Average and longest creation-to-delivery minutes per region, with delayed-order counts."""
    leads = order_lead_times(_events(spark, folder))
    return leads.groupBy("region").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.sum("lead_micros").cast("double") / F.count(F.lit(1)) / F.lit(60_000_000.0)).alias("avg_minutes"),
        (F.max("lead_micros") / F.lit(60_000_000.0)).alias("max_minutes"),
        F.count(F.when(F.col("delayed"), 1)).alias("delayed_orders"),
    )


LEAD_TIMES_SQL = TYPED_EVENTS_SQL + """
, leads AS (
  SELECT order_id, region, epoch_us(delivered) - epoch_us(created) AS lead_micros, delayed
  FROM (SELECT order_id, MIN(region) AS region,
               MIN(CASE WHEN event_type = 'ORDER_CREATED' THEN event_timestamp END) AS created,
               MIN(CASE WHEN event_type = 'ORDER_DELIVERED' THEN event_timestamp END) AS delivered,
               COALESCE(BOOL_OR(event_type = 'ORDER_DELIVERED' AND is_delayed), FALSE) AS delayed
        FROM typed_all WHERE order_id IS NOT NULL GROUP BY order_id)
  WHERE created IS NOT NULL AND delivered IS NOT NULL
)
"""

DELIVERY_LEAD_TIME_BY_REGION_SQL = LEAD_TIMES_SQL + """
SELECT region, COUNT(*) AS orders,
       CAST(SUM(lead_micros) AS DOUBLE) / COUNT(*) / 60000000.0 AS avg_minutes,
       MAX(lead_micros) / 60000000.0 AS max_minutes,
       COUNT(*) FILTER (WHERE delayed) AS delayed_orders
FROM leads GROUP BY region
"""


def delivery_lead_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lead minutes per region.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    partial sketches, so a region holding most orders never has its values
    gathered into one task; accuracy 10000 bounds the rank error by 0.01%.
    """
    leads = order_lead_times(_events(spark, folder))
    q = F.percentile_approx("lead_minutes", [0.5, 0.9, 0.99], 10000)
    return leads.groupBy("region").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "region",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def order_current_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's latest lifecycle event, its time and the order's event count."""
    return current_status(ev.unique_typed_events(_events(spark, folder)))


def step_rank():
    """Lifecycle position of the event type: 1 for creation to 6 for return, 0 for others."""
    rank = F.lit(0)
    for i, step in reversed(list(enumerate(ev.LIFECYCLE_STEPS, start=1))):
        rank = F.when(F.col("event_type") == step, F.lit(i)).otherwise(rank)
    return rank


def current_status(events: DataFrame) -> DataFrame:
    """Latest event per order by time, then lifecycle step, then event id.

    A max over a struct is an ordinary aggregate: it is combined per input
    partition before the shuffle by order id.
    """
    usable = events.filter(
        F.col("order_id").isNotNull() & F.col("event_type").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    latest = F.max(F.struct(F.col("event_timestamp"), step_rank().alias("rank"), F.col("event_id"), F.col("event_type")))
    return usable.groupBy("order_id").agg(latest.alias("_latest"), F.count(F.lit(1)).alias("events")).select(
        "order_id",
        F.col("_latest.event_type").alias("current_status"),
        F.col("_latest.event_timestamp").alias("status_time"),
        "events",
    )


ORDER_CURRENT_STATUS_SQL = TYPED_EVENTS_SQL + """
SELECT order_id, arg_max(event_type, (event_timestamp, step_rank, event_id)) AS current_status,
       MAX(event_timestamp) AS status_time, COUNT(*) AS events
FROM (SELECT *, CASE event_type WHEN 'ORDER_CREATED' THEN 1 WHEN 'PAYMENT_CONFIRMED' THEN 2
                 WHEN 'ORDER_PACKED' THEN 3 WHEN 'ORDER_SHIPPED' THEN 4 WHEN 'ORDER_DELIVERED' THEN 5
                 WHEN 'ORDER_RETURNED' THEN 6 ELSE 0 END AS step_rank
      FROM typed
      WHERE order_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL)
GROUP BY order_id
"""


def incomplete_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders missing a lifecycle step up to delivery, or whose steps run out of time order."""
    typed = ev.type_events(_events(spark, folder)).filter(F.col("order_id").isNotNull())
    steps = ev.LIFECYCLE_STEPS
    kind = F.col("event_type")
    ts = F.col("event_timestamp")
    aggs = [F.max(F.when(kind == s, 1).otherwise(0)).alias(f"_has{i}") for i, s in enumerate(steps)]
    aggs += [F.min(F.when(kind == s, ts)).alias(f"_ts{i}") for i, s in enumerate(steps[:5])]
    per_order = typed.groupBy("order_id").agg(*aggs)
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"_has{i}") == 0, F.lit(s)) for i, s in enumerate(steps[:5])])
    )
    late_pairs = [
        F.col(f"_ts{j}") < F.col(f"_ts{i}") for i in range(5) for j in range(i + 1, 5)
    ]
    out_of_order = F.lit(False)
    for pair in late_pairs:
        out_of_order = out_of_order | F.coalesce(pair, F.lit(False))
    last_step = F.lit(None).cast("string")
    for i, s in enumerate(steps):
        last_step = F.when(F.col(f"_has{i}") == 1, F.lit(s)).otherwise(last_step)
    result = per_order.select(
        "order_id",
        missing.alias("missing"),
        out_of_order.alias("out_of_order"),
        last_step.alias("last_step"),
    )
    return result.filter((F.size("missing") > 0) | F.col("out_of_order"))


INCOMPLETE_ORDERS_SQL = TYPED_EVENTS_SQL + """
, per_order AS (
  SELECT order_id,
    BOOL_OR(event_type = 'ORDER_CREATED') AS h0, BOOL_OR(event_type = 'PAYMENT_CONFIRMED') AS h1,
    BOOL_OR(event_type = 'ORDER_PACKED') AS h2, BOOL_OR(event_type = 'ORDER_SHIPPED') AS h3,
    BOOL_OR(event_type = 'ORDER_DELIVERED') AS h4, BOOL_OR(event_type = 'ORDER_RETURNED') AS h5,
    MIN(CASE WHEN event_type = 'ORDER_CREATED' THEN event_timestamp END) AS t0,
    MIN(CASE WHEN event_type = 'PAYMENT_CONFIRMED' THEN event_timestamp END) AS t1,
    MIN(CASE WHEN event_type = 'ORDER_PACKED' THEN event_timestamp END) AS t2,
    MIN(CASE WHEN event_type = 'ORDER_SHIPPED' THEN event_timestamp END) AS t3,
    MIN(CASE WHEN event_type = 'ORDER_DELIVERED' THEN event_timestamp END) AS t4
  FROM typed_all WHERE order_id IS NOT NULL GROUP BY order_id
), labelled AS (
  SELECT order_id,
    list_filter([CASE WHEN NOT COALESCE(h0, FALSE) THEN 'ORDER_CREATED' END,
                 CASE WHEN NOT COALESCE(h1, FALSE) THEN 'PAYMENT_CONFIRMED' END,
                 CASE WHEN NOT COALESCE(h2, FALSE) THEN 'ORDER_PACKED' END,
                 CASE WHEN NOT COALESCE(h3, FALSE) THEN 'ORDER_SHIPPED' END,
                 CASE WHEN NOT COALESCE(h4, FALSE) THEN 'ORDER_DELIVERED' END], lambda x: x IS NOT NULL) AS missing,
    COALESCE(t1 < t0, FALSE) OR COALESCE(t2 < t0, FALSE) OR COALESCE(t3 < t0, FALSE)
      OR COALESCE(t4 < t0, FALSE) OR COALESCE(t2 < t1, FALSE) OR COALESCE(t3 < t1, FALSE)
      OR COALESCE(t4 < t1, FALSE) OR COALESCE(t3 < t2, FALSE) OR COALESCE(t4 < t2, FALSE)
      OR COALESCE(t4 < t3, FALSE) AS out_of_order,
    CASE WHEN h5 THEN 'ORDER_RETURNED' WHEN h4 THEN 'ORDER_DELIVERED' WHEN h3 THEN 'ORDER_SHIPPED'
         WHEN h2 THEN 'ORDER_PACKED' WHEN h1 THEN 'PAYMENT_CONFIRMED' WHEN h0 THEN 'ORDER_CREATED' END
      AS last_step
  FROM per_order
)
SELECT * FROM labelled WHERE len(missing) > 0 OR out_of_order
"""


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingestion day: rows, rows loaded over an hour after their event time, unreadable times, worst lateness."""
    typed = ev.type_events(_events(spark, folder), keep=("ingested_at",))
    lateness = F.unix_micros("ingested_at") - F.unix_micros("event_timestamp")
    return (
        typed.withColumn("_late", lateness)
        .groupBy(F.to_date("ingested_at").alias("ingest_day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_late") > 3_600_000_000, 1)).alias("late_rows"),
            F.count(F.when(F.col("event_timestamp").isNull(), 1)).alias("unreadable"),
            (F.max("_late") / F.lit(3_600_000_000.0)).alias("max_lateness_hours"),
        )
    )


LATE_ARRIVALS_REPORT_SQL = TYPED_EVENTS_SQL + """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_timestamp) > 3600000000) AS late_rows,
       COUNT(*) FILTER (WHERE event_timestamp IS NULL) AS unreadable,
       MAX(epoch_us(ingested_at) - epoch_us(event_timestamp)) / 3600000000.0 AS max_lateness_hours
FROM typed_all GROUP BY 1
"""


def sales(raw_events: DataFrame) -> DataFrame:
    """Delivered events of an order, with a readable time, whose order has no returned event.

    The returned orders are a small share of all orders; the anti join is
    keyed by order id, a uniform key.
    """
    events = ev.unique_typed_events(raw_events)
    returned = events.filter(F.col("is_returned") == F.lit(True)).select("order_id").distinct()
    delivered = events.filter(
        (F.col("event_type") == "ORDER_DELIVERED")
        & F.col("event_timestamp").isNotNull()
        & F.col("order_id").isNotNull()
    )
    return delivered.join(returned, delivered["order_id"] == returned["order_id"], "left_anti")


def delay_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, delayed ones and their share per product, with the product's category.

    Shows which products drive delivery delays and on how many orders each
    share rests. Deliveries are counted per (product, order) in one
    expand-and-aggregate, so a product holding a large share of the events
    is spread over many tasks. The category is joined to the per-product
    result, which is far smaller than the events; a product listed more
    than once in the catalog takes its smallest matched category name.
    """
    events = ev.unique_typed_events(_events(spark, folder))
    delivered = events.filter(
        (F.col("event_type") == "ORDER_DELIVERED") & F.col("order_id").isNotNull()
    )
    delayed_order = F.when(F.col("is_delayed") == F.lit(True), F.col("order_id"))
    per_product = delivered.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.count_distinct(delayed_order).alias("delayed_orders"),
    )
    categories = (
        matched_categories(
            type_products(read_lake_table(spark, folder, "product_catalog")),
            read_lake_table(spark, folder, "product_categories"),
        )
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("category_name").alias("category"))
    )
    return lookup_join(per_product, categories, "product_id", "left").select(
        "product_id",
        "category",
        "delivered_orders",
        "delayed_orders",
        ev.ratio_half_up(F.col("delayed_orders"), F.col("delivered_orders"), 4).alias("delay_rate"),
    )


DELAY_RATE_BY_PRODUCT_SQL = TYPED_EVENTS_SQL + """
, per_product AS (
  SELECT product_id, COUNT(DISTINCT order_id) AS delivered_orders,
         COUNT(DISTINCT CASE WHEN is_delayed THEN order_id END) AS delayed_orders
  FROM typed WHERE event_type = 'ORDER_DELIVERED' AND order_id IS NOT NULL
  GROUP BY product_id
),
categories AS (
  SELECT p.product_id, min(c.category_name) AS category
  FROM product_catalog p LEFT JOIN product_categories c
    ON lower(trim(p.category)) = lower(c.category_name)
  WHERE p.product_id IS NOT NULL
  GROUP BY p.product_id
)
SELECT pp.product_id, c.category, pp.delivered_orders, pp.delayed_orders,
       CAST((20000 * pp.delayed_orders + pp.delivered_orders) // (2 * pp.delivered_orders) AS DOUBLE) / 10000
         AS delay_rate
FROM per_product pp LEFT JOIN categories c ON pp.product_id = c.product_id
"""


def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered, unreturned revenue and orders per product category and delivery month."""
    sold = sales(_events(spark, folder))
    catalog = matched_categories(
        type_products(read_lake_table(spark, folder, "product_catalog")),
        read_lake_table(spark, folder, "product_categories"),
    ).select("product_id", "category_name")
    with_category = lookup_join(sold, catalog, "product_id", "left")
    return with_category.groupBy(
        F.col("category_name").alias("category"), month_start("event_timestamp").alias("month")
    ).agg(
        F.count_distinct("order_id").alias("orders"),
        ev.exact_sum("price").alias("revenue"),
    )


SALES_SQL = TYPED_EVENTS_SQL + """
, sales AS (
  SELECT * FROM typed
  WHERE event_type = 'ORDER_DELIVERED' AND event_timestamp IS NOT NULL AND order_id IS NOT NULL
    AND order_id NOT IN (SELECT order_id FROM typed WHERE is_returned AND order_id IS NOT NULL)
)
"""

REVENUE_BY_CATEGORY_MONTH_SQL = SALES_SQL + """
, catalog AS (
  SELECT p.product_id, c.category_name
  FROM product_catalog p LEFT JOIN product_categories c
    ON lower(trim(p.category)) = lower(c.category_name)
)
SELECT c.category_name AS category, CAST(date_trunc('month', s.event_timestamp) AS DATE) AS month,
       COUNT(DISTINCT s.order_id) AS orders,
       CAST(SUM(CAST(s.price AS DECIMAL(38,6))) AS DOUBLE) AS revenue
FROM sales s LEFT JOIN catalog c ON s.product_id = c.product_id
GROUP BY 1, 2
"""


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most delivered, unreturned revenue."""
    sold = sales(_events(spark, folder)).filter(F.col("product_id").isNotNull())
    per_product = sold.groupBy("product_id").agg(
        ev.exact_sum("price").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    top = per_product.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id")))
    )
    return ranked.select(F.col("rank").cast("int"), "product_id", "revenue", "orders")


TOP_PRODUCTS_BY_REVENUE_SQL = SALES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INT) AS rank,
       product_id, revenue, orders
FROM (SELECT product_id, CAST(SUM(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS revenue,
             COUNT(DISTINCT order_id) AS orders
      FROM sales WHERE product_id IS NOT NULL GROUP BY product_id)
ORDER BY rank LIMIT 10
"""


def top_returning_users(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` users with the most distinct returned orders, with their total orders.

    The top ``k`` is computed first; only those ``k`` users are then looked
    up again, through a broadcast of at most ``k`` rows.
    """
    typed = ev.type_events(_events(spark, folder)).filter(F.col("user_id").isNotNull())
    returned = typed.filter((F.col("is_returned") == F.lit(True)) & F.col("order_id").isNotNull())
    per_user = returned.groupBy("user_id").agg(F.count_distinct("order_id").alias("returned_orders"))
    top = per_user.orderBy(F.col("returned_orders").desc(), F.col("user_id").asc()).limit(k)
    totals = (
        typed.join(F.broadcast(top.select("user_id")), "user_id")
        .groupBy("user_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    ranked = top.join(F.broadcast(totals), "user_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("returned_orders").desc(), F.col("user_id")))
    )
    return ranked.select(
        F.col("rank").cast("int"), "user_id", "returned_orders", F.coalesce("orders", F.lit(0)).alias("orders")
    )


TOP_RETURNING_USERS_SQL = TYPED_EVENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY r.returned_orders DESC, r.user_id) AS INT) AS rank,
       r.user_id, r.returned_orders, t.orders
FROM (SELECT user_id, COUNT(DISTINCT order_id) AS returned_orders FROM typed_all
      WHERE is_returned AND order_id IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id) r
JOIN (SELECT user_id, COUNT(DISTINCT order_id) AS orders FROM typed_all
      WHERE user_id IS NOT NULL GROUP BY user_id) t ON r.user_id = t.user_id
ORDER BY rank LIMIT 20
"""


def events_with_catalog_price(spark: SparkSession, folder: str) -> DataFrame:
    """Events joined to their catalog product, with the catalog price, category and a price check."""
    events = ev.unique_typed_events(_events(spark, folder)).select("event_id", "product_id", "price")
    catalog = type_products(read_lake_table(spark, folder, "product_catalog")).select(
        "product_id", F.col("price").alias("catalog_price"), "category"
    )
    joined = lookup_join(events, catalog, "product_id", "inner")
    matches = F.when(
        F.col("price").isNotNull() & F.col("catalog_price").isNotNull(),
        F.col("price") == F.col("catalog_price"),
    )
    return joined.select(
        "event_id", "product_id", "price", "catalog_price", "category", matches.alias("price_matches")
    )


EVENTS_WITH_CATALOG_PRICE_SQL = TYPED_EVENTS_SQL + r"""
SELECT e.event_id, e.product_id, e.price, c.catalog_price, c.category,
       CASE WHEN e.price IS NOT NULL AND c.catalog_price IS NOT NULL THEN e.price = c.catalog_price END
         AS price_matches
FROM typed e JOIN (
  SELECT product_id, category,
         CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(price) AS DOUBLE) END AS catalog_price
  FROM product_catalog) c ON e.product_id = c.product_id
"""


def unknown_product_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event product ids missing from the catalog, with their rows and distinct orders.

    Events are counted per product first, so a product with very many of them is one row in the join.
    """
    counts = _events(spark, folder).filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders")
    )
    return counts.join(read_lake_table(spark, folder, "product_catalog").select("product_id"), "product_id", "left_anti")


UNKNOWN_PRODUCT_EVENTS_SQL = """
SELECT product_id, COUNT(*) AS rows, COUNT(DISTINCT order_id) AS orders
FROM order_events
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog)
GROUP BY product_id
"""


def distinct_buyers_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers per region and creation month, the null region included.

    Spark deals the rows by (region, month, user) before it counts, so a region
    with most of the buyers is spread over all tasks.
    """
    typed = ev.type_events(_events(spark, folder))
    created = typed.filter((F.col("event_type") == "ORDER_CREATED") & F.col("event_timestamp").isNotNull())
    return created.groupBy("region", month_start("event_timestamp").alias("month")).agg(
        F.count_distinct("user_id").alias("buyers")
    ).where("buyers > 0")


DISTINCT_BUYERS_BY_REGION_MONTH_SQL = TYPED_EVENTS_SQL + """
SELECT region, CAST(date_trunc('month', event_timestamp) AS DATE) AS month, COUNT(DISTINCT user_id) AS buyers
FROM typed_all
WHERE event_type = 'ORDER_CREATED' AND event_timestamp IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2
"""


def daily_order_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Orders created per UTC day, with the day's calendar fields."""
    typed = ev.type_events(_events(spark, folder))
    created = typed.filter(
        (F.col("event_type") == "ORDER_CREATED") & F.col("event_timestamp").isNotNull()
    )
    per_day = created.groupBy(F.to_date("event_timestamp").alias("date")).agg(
        F.count_distinct("order_id").alias("orders")
    )
    return per_day.select("date", "orders", *calendar_fields("date"))


DAILY_ORDER_CALENDAR_SQL = TYPED_EVENTS_SQL + """
SELECT date, orders, strftime(date, '%Y') AS year, strftime(date, '%m') AS month_number,
       strftime(date, '%B') AS month_name, CAST(day(date) AS VARCHAR) AS day,
       strftime(date, '%a') AS weekday_short, strftime(date, '%A') AS weekday_long,
       CAST((day(date) - 1) % 7 + 1 AS VARCHAR) AS aligned_day_of_week,
       CAST(dayofweek(date) + 1 AS INT) AS day_of_week
FROM (SELECT CAST(event_timestamp AS DATE) AS date, COUNT(DISTINCT order_id) AS orders
      FROM typed_all WHERE event_type = 'ORDER_CREATED' AND event_timestamp IS NOT NULL GROUP BY 1)
"""


def event_timestamp_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's UTC timestamp with its date and ``HH:mm:ss`` time of day."""
    typed = ev.type_events(_events(spark, folder)).select("event_id", "event_timestamp")
    return typed.select(
        "event_id",
        "event_timestamp",
        F.to_date("event_timestamp").alias("event_date"),
        F.date_format("event_timestamp", "HH:mm:ss").alias("event_time"),
    )


EVENT_TIMESTAMP_SPLIT_SQL = TYPED_EVENTS_SQL + """
SELECT event_id, event_timestamp, CAST(event_timestamp AS DATE) AS event_date,
       strftime(event_timestamp, '%H:%M:%S') AS event_time
FROM typed_all
"""


def events_type_region_equal(
    spark: SparkSession,
    folder: str,
    event_type: str = "ORDER_DELIVERED",
    region: str = "BA",
    is_delayed: bool = True,
) -> DataFrame:
    """Typed events matching equalities on event type, region and delay flag; nulls never match."""
    typed = ev.type_events(_events(spark, folder))
    return where_equal(typed, event_type=event_type, region=region, is_delayed=is_delayed)


EVENTS_TYPE_REGION_EQUAL_SQL = TYPED_EVENTS_SQL + """
SELECT event_id, user_id, order_id, product_id, event_type, price, region, event_timestamp,
       is_delayed, is_returned
FROM typed_all WHERE event_type = 'ORDER_DELIVERED' AND region = 'BA' AND is_delayed = TRUE
"""


def distinct_user_products(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, product) pairs over every event row; null is a value."""
    return _events(spark, folder).select("user_id", "product_id").distinct()


DISTINCT_USER_PRODUCTS_SQL = """
SELECT DISTINCT user_id, product_id FROM order_events
"""


def delivery_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of a delayed delivery for each order created from 2024-11-01, learned from earlier orders."""
    from orderlake.operators.delay_model import delivery_examples, score_delays

    events = ev.unique_typed_events(_events(spark, folder))
    catalog = type_products(read_lake_table(spark, folder, "product_catalog"))
    return score_delays(delivery_examples(events, catalog))


def order_events_jsonl_export(spark: SparkSession, folder: str) -> DataFrame:
    """Append the events as JSON Lines to a new folder and read them back with the table's schema.

    Null fields are left out of their objects and ``ingested_at`` is written
    in UTC with six fraction digits, so the files read back to the same rows.
    Each task writes its own files; an append to the folder adds files and
    leaves earlier ones as they are.
    """
    events = _events(spark, folder)
    target = f"{run_folder(spark, 'jsonl-export')}/order_events"
    write_jsonl(events, target, mode="append")
    return read_jsonl(spark, target, events.schema)


ORDER_EVENTS_JSONL_EXPORT_SQL = """
SELECT * FROM order_events
"""
