"""Repairing events from the other events of their order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import REGIONS, normalize_region, number_or_null
from orderlake.operators.joins import lookup_join

# What all events of an order share, in the order in which repairs are named.
SHARED_COLUMNS = ("price", "product_id", "region", "user_id")


def valid_values(events: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Raw events' order ids with their shared columns, null where the value breaks a rule.

    Prices are compared as numbers and regions trimmed and in upper case.
    """
    known = catalog_ids.select(F.col("product_id").alias("_known_id")).distinct()
    joined = lookup_join(events, known, events["product_id"] == known["_known_id"], "left")
    region = normalize_region("region")
    return joined.select(
        "order_id",
        number_or_null("price").alias("price"),
        F.col("_known_id").alias("product_id"),
        F.when(region.isin(*REGIONS), region).alias("region"),
        "user_id",
    )


def repaired_events(broken: DataFrame, events: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Raw ``broken`` events with invalid shared values filled from their order, and the names of the filled columns.

    A value is filled if the order's valid ones are all the same. Only orders
    of broken events are read from ``events``, and they are reduced to one row
    each, so an order with very many events stays small. Events without an
    order id stay as they are; further columns of ``broken`` are kept.
    """
    orders = broken.where("order_id is not null").select("order_id").distinct()
    same = [F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_order_{c}") for c in SHARED_COLUMNS]
    theirs = lookup_join(events, orders, "order_id", "left_semi")
    agreed = valid_values(theirs, catalog_ids).groupBy(F.col("order_id").alias("_order")).agg(*same)
    known = catalog_ids.select(F.col("product_id").alias("_known_id")).distinct()
    joined = lookup_join(broken, known, broken["product_id"] == known["_known_id"], "left")
    joined = joined.join(agreed, joined["order_id"] == agreed["_order"], "left")
    invalid = {
        "price": number_or_null("price").isNull(),
        "product_id": F.col("_known_id").isNull(),
        "region": ~F.coalesce(normalize_region("region").isin(*REGIONS), F.lit(False)),
        "user_id": F.col("user_id").isNull(),
    }
    filled = {c: invalid[c] & F.col(f"_order_{c}").isNotNull() for c in SHARED_COLUMNS}
    values = [
        F.when(filled[c], F.col(f"_order_{c}").cast("string")).otherwise(F.col(c)).alias(c) if c in filled else F.col(c)
        for c in broken.columns
    ]
    names = F.array_compact(F.array(*[F.when(filled[c], F.lit(c)) for c in SHARED_COLUMNS]))
    return joined.select(*values, names.alias("repaired"))
