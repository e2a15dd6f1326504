"""Synthetic data jobs: a product catalog from the category table, and order events from a catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.catalog import type_products
from orderlake.operators.synthetic import order_events, product_catalog
from orderlake.sources.lake import read_lake_table


def gen_product_catalog(spark: SparkSession, folder: str, n: int = 5000, seed: int = 7) -> DataFrame:
    """A reproducible catalog of ``n`` products over the categories of ``product_categories``."""
    return product_catalog(spark, read_lake_table(spark, folder, "product_categories"), n, seed)


def gen_order_events(
    spark: SparkSession,
    folder: str,
    n: int = 100_000,
    seed: int = 7,
    start: dt.datetime = dt.datetime(2024, 6, 1),
    p_delay: float = 0.10,
    p_return: float = 0.02,
) -> DataFrame:
    """Reproducible lifecycle events of ``n`` orders of priced products of the typed catalog."""
    catalog = type_products(read_lake_table(spark, folder, "product_catalog"))
    return order_events(catalog, n, seed, start, p_delay, p_return)
