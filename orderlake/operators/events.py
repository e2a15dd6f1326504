"""Order-event operators: typing raw events, picking one copy per event, and analytics.

Raw events arrive as text (bronze). ``type_events`` gives the silver types;
``earliest_copies`` keeps one row per ``event_id``, the copy loaded first.
The analytics are grouped aggregates: each one aggregates partially before
its shuffle, so a hot product or user is reduced to one row per input
partition before it meets other partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_event_time
from orderlake.functions.text import normalize_region, number_or_null, text_flag

# The six lifecycle event names, in lifecycle order.
LIFECYCLE_STEPS = (
    "ORDER_CREATED",
    "PAYMENT_CONFIRMED",
    "ORDER_PACKED",
    "ORDER_SHIPPED",
    "ORDER_DELIVERED",
    "ORDER_RETURNED",
)

# The ten payload fields of an event, in bronze order.
BRONZE_EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "order_id",
    "product_id",
    "event_type",
    "price",
    "region",
    "event_timestamp",
    "is_delayed",
    "is_returned",
)

SILVER_EVENT_SCHEMA = (
    "event_id string, user_id string, order_id string, product_id string, "
    "event_type string, price double, region string, event_timestamp timestamp, "
    "is_delayed boolean, is_returned boolean"
)


def typed_event_columns() -> list[Column]:
    """The ten silver event columns computed from their raw text."""
    return [
        F.col("event_id"),
        F.col("user_id"),
        F.col("order_id"),
        F.col("product_id"),
        F.col("event_type"),
        number_or_null("price").alias("price"),
        normalize_region("region").alias("region"),
        parse_event_time("event_timestamp").alias("event_timestamp"),
        text_flag("is_delayed").alias("is_delayed"),
        text_flag("is_returned").alias("is_returned"),
    ]


def type_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw events into the silver shape; bad text becomes null, never an error.

    ``keep`` names extra raw columns (such as ``ingested_at``) to carry along.
    """
    return raw.select(*typed_event_columns(), *[F.col(c) for c in keep])


def earliest_copies(raw: DataFrame, copies: str | None = None) -> DataFrame:
    """One row per ``event_id``: the copy with the smallest ``ingested_at``.

    Ties go to the smallest ``source_file``; copies equal in both are the same
    row. Nothing else is compared, so columns that the caller doesn't use are
    neither read nor shuffled. The window is keyed by the
    event id, a uniform key; Spark plans the rank-1 filter as a group limit
    on both sides of the shuffle, so repeated copies are dropped early.
    With ``copies`` set, the number of rows of each event id is added under
    that name.
    """
    order = [F.col("ingested_at").asc_nulls_last(), F.col("source_file").asc_nulls_last()]
    by_event = Window.partitionBy("event_id")
    ranked = raw.withColumn("_copy_rank", F.row_number().over(by_event.orderBy(*order)))
    if copies:
        ranked = ranked.withColumn(copies, F.count(F.lit(1)).over(by_event))
    return ranked.filter(F.col("_copy_rank") == 1).drop("_copy_rank")


def unique_typed_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events with copies of one event id counted once."""
    return type_events(earliest_copies(raw), keep)


def exact_sum(c: Column | str) -> Column:
    """Sum of the non-null values; null when there are none.

    A double sum depends on the order rows are added in, which changes with
    partitioning. Values that a decimal holds without loss, which takes in any
    usual price, are therefore summed as decimals; the rest, such as 1e33, are
    added as doubles, so that no value is cut or stops the job.
    """
    value = F.col(c) if isinstance(c, str) else c
    fixed = value.try_cast("decimal(28,18)")
    fits = F.coalesce(fixed.cast("double") == value, F.lit(False))
    exact = F.sum(F.when(fits, fixed)).cast("double")
    rest = F.sum(F.when(~fits, value))
    return F.coalesce(exact + rest, exact, rest)


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values from their :func:`exact_sum`; null when there are none."""
    return exact_sum(c) / F.count(c)


def avg_price_by_event(events: DataFrame, region: str) -> DataFrame:
    """Average price and event count per (event type, return flag) within a region.

    ``events`` is typed (region already normalized); ``region`` is compared
    after trimming and upper-casing. Null keys form their own groups.
    """
    wanted = region.strip().upper()
    return (
        events.filter(F.col("region") == wanted)
        .groupBy("event_type", "is_returned")
        .agg(exact_mean("price").alias("avg_price"), F.count(F.lit(1)).alias("events"))
    )


def top_avg_price(events: DataFrame, region: str, k: int = 10) -> DataFrame:
    """The ``k`` (event type, return flag) groups of a region with the highest average price.

    Ties are broken by the group keys, so the top ``k`` is a total order;
    Spark plans the sort and limit as one top-k without a range shuffle.
    """
    grouped = avg_price_by_event(events, region).select("event_type", "is_returned", "avg_price")
    return grouped.orderBy(
        F.col("avg_price").desc_nulls_last(),
        F.col("event_type").asc_nulls_first(),
        F.col("is_returned").asc_nulls_first(),
    ).limit(k)


def returned_avg_price(events: DataFrame) -> DataFrame:
    """Average price over return events, and their number; null average when there is none."""
    return events.filter(F.col("event_type") == "ORDER_RETURNED").agg(
        exact_mean("price").alias("avg_price"), F.count(F.lit(1)).alias("returns")
    )


def count_by(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per group; null is a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def delivery_status(
    events: DataFrame, late: str = "late", on_time: str = "on time", only_late: bool = False
) -> DataFrame:
    """Label each event by its delay flag; a null flag counts as on time.

    Events other than deliveries carry no flag, so they are labelled on time.
    """
    labelled = events.withColumn(
        "delivery_status",
        F.when(F.col("is_delayed") == F.lit(True), F.lit(late)).otherwise(F.lit(on_time)),
    )
    if only_late:
        labelled = labelled.filter(F.col("delivery_status") == late)
    return labelled


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up; null when the denominator is 0 or null."""
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    return F.when(den != 0, F.round(num / den, scale).cast("double"))


def return_rate(events: DataFrame, keys: list[str], scale: int = 2) -> DataFrame:
    """Distinct returned orders over distinct orders per group, rounded half up.

    Both distinct counts are planned as one expand-and-aggregate, which
    shuffles on (group, order id) and so stays balanced even when one group
    holds most orders.
    """
    order = F.col("order_id")
    returned = F.when(F.col("is_returned") == F.lit(True), order)
    return events.groupBy(*keys).agg(
        F.count_distinct(order).alias("orders"),
        F.count_distinct(returned).alias("returned_orders"),
    ).withColumn("return_rate", ratio_half_up(F.col("returned_orders"), F.col("orders"), scale))


def step_flag_columns() -> dict[str, Column]:
    """Per lifecycle step, the order id when the row is that step, else null."""
    names = ("created", "paid", "packed", "shipped", "delivered", "returned")
    return {
        name: F.when(F.col("event_type") == step, F.col("order_id"))
        for name, step in zip(names, LIFECYCLE_STEPS)
    }
