"""Erasing the ids of inactive buyers from stored tables, as data-retention rules demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup_join
from orderlake.session import path_exists
from orderlake.sinks.tables import write_parquet

REPORT_SCHEMA = "table_name string, erased_buyers bigint, changed_rows bigint"


def inactive_buyers(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The ``user_id`` of buyers whose latest readable ``event_timestamp`` lies before ``cutoff``.

    Buyers without any readable time are not among them.
    """
    latest = events.where("user_id is not null").groupBy("user_id").agg(F.max("event_timestamp").alias("latest"))
    return latest.where(F.col("latest") < F.lit(cutoff)).select("user_id")


def without_buyers(events: DataFrame, buyers: DataFrame) -> DataFrame:
    """All rows of ``events``, with ``user_id`` null where it is one of ``buyers``."""
    marked = buyers.select(F.col("user_id").alias("_erased"))
    joined = lookup_join(events, marked, events["user_id"] == marked["_erased"], "left")
    kept = F.when(F.col("_erased").isNull(), F.col("user_id")).alias("user_id")
    return joined.select(*[kept if c == "user_id" else F.col(c) for c in events.columns])


def erase_inactive_buyers(
    spark: SparkSession, tables: dict[str, tuple[str, Column]], cutoff: dt.datetime, state: str
) -> DataFrame:
    """Erase inactive buyers' ids from parquet tables in place; returns erased buyers and changed rows per table.

    ``tables`` gives each table's path and its event time as a timestamp column.
    A buyer is judged by the events of all tables together. Erased copies of all
    tables are written below ``state`` first and the report after them; only
    then does each copy replace its table. A call after a stop, with the same
    ``state``, either starts anew from untouched tables or goes on replacing.
    Neither the report nor the copies hold an erased id.
    """
    report = f"{state}/report"
    if not path_exists(spark, f"{report}/_SUCCESS"):
        stored = {name: spark.read.parquet(path) for name, (path, _) in tables.items()}
        times = [stored[name].select("user_id", time.alias("event_timestamp")) for name, (_, time) in tables.items()]
        events = times[0]
        for more in times[1:]:
            events = events.unionAll(more)
        buyers = inactive_buyers(events, cutoff).persist()
        counts = None
        for name, table in stored.items():
            write_parquet(without_buyers(table, buyers), f"{state}/erased/{name}")
            changed = lookup_join(table.select("user_id"), buyers, "user_id", "left_semi").agg(
                F.lit(name).alias("table_name"),
                F.count_distinct("user_id").alias("erased_buyers"),
                F.count("*").alias("changed_rows"),
            )
            counts = changed if counts is None else counts.unionAll(changed)
        write_parquet(counts.coalesce(1), report)
        buyers.unpersist()
    for name, (path, _) in tables.items():
        write_parquet(spark.read.parquet(f"{state}/erased/{name}"), path)
    return spark.read.schema(REPORT_SCHEMA).parquet(report)
