"""Product catalog operators: typing raw catalog text and matching category rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import name_key, number_or_null
from orderlake.operators.events import exact_mean
from orderlake.operators.joins import lookup_join

PRODUCT_COLUMNS = ("product_id", "product_name", "category", "price")


def type_products(raw: DataFrame) -> DataFrame:
    """Silver catalog: text kept exactly as given, price as the number its text denotes."""
    return raw.select(
        "product_id", "product_name", "category", number_or_null("price").alias("price")
    )


def matched_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with the category row whose name equals their category, trimmed and ignoring case.

    The category table is a small reference table and is broadcast while
    Catalyst estimates it below the broadcast limit; an unmatched or null
    category gives nulls in the category columns.
    """
    cats = categories.select(
        F.lower(F.col("category_name")).alias("_category_key"),
        "category_id",
        "category_name",
        "parent_name",
    )
    keyed = products.withColumn("_category_key", F.lower(F.trim("category")))
    return lookup_join(keyed, cats, "_category_key", "left").drop("_category_key")


def category_summary(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products, priced products and price range per matched category and its parent."""
    matched = matched_categories(products, categories)
    return matched.groupBy(F.col("category_name").alias("category"), "parent_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("price").alias("priced"),
        exact_mean("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def duplicate_names(products: DataFrame) -> DataFrame:
    """Names, ignoring case and surrounding spaces, held by more than one product, with their ids."""
    keyed = products.select(name_key("product_name").alias("name_key"), "product_id").filter(
        F.col("name_key").isNotNull()
    )
    grouped = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("products"), F.array_sort(F.collect_list("product_id")).alias("product_ids")
    )
    return grouped.filter(F.col("products") >= 2)
