"""The daily refresh of the lakehouse: loads what has arrived, checks it and brings gold up to date.

All tables lie in folders below one lasting state. What a run adds to a table
is a partition named after the run, and a step that is repeated after a stop
replaces that partition, so nothing is added twice. Tables are found by path:
a run can be resumed in a new session, whose catalog is empty.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import changes as cdc
from orderlake.operators.catalog import PRODUCT_COLUMNS, type_products
from orderlake.operators.errorlog import split_error_records
from orderlake.operators.events import BRONZE_EVENT_COLUMNS, type_events
from orderlake.operators.gold import gold_orders
from orderlake.operators.quality import checks_from_rules, run_checks
from orderlake.session import path_exists, run_folder
from orderlake.sources.files import read_csv_raw, read_jsonl_raw
from orderlake.sources.lake import read_lake_table

# A row per finished step: rows it added, rows of its table afterwards, and for gold the version it reflects.
REPORT_SCHEMA = (
    "run string, step string, rows bigint, total bigint, version bigint, seconds double, finished_at timestamp"
)
# Gold starts as the silver order lines, which are version 1 of the change log.
FIRST_VERSION = 1


def refresh(spark: SparkSession, state: str, run: str, arrived: dict[str, DataFrame]) -> DataFrame:
    """Load what ``arrived`` since the last run into the tables below ``state``; return the report of all runs.

    ``arrived`` has new rows of ``order_events``, ``order_changes`` and
    ``job_errors``, and the whole ``product_catalog``, ``silver_orders`` and
    ``quality_rules``. Changes may be given again: only versions above gold's
    mark are applied. The steps run in the order in which they are listed; those
    that the report has for this ``run`` are skipped, so a repeated run changes
    nothing and a stopped one goes on where it ended.
    """
    report_path, gold_state = f"{state}/report", f"{state}/gold"
    reported = spark.read.schema(REPORT_SCHEMA).parquet(report_path).collect() if path_exists(spark, report_path) else []
    finished = {row.step for row in reported if row.run == run}
    synced = max([FIRST_VERSION, *(row.version for row in reported if row.version is not None)])
    cdc.initialise(spark, gold_state, gold_orders(arrived["silver_orders"]), FIRST_VERSION)

    def part(table: str) -> str:
        return f"{state}/{table}/run={run}"

    def whole(table: str) -> DataFrame:
        return spark.read.parquet(f"{state}/{table}").drop("run")

    def add(table: str, rows: DataFrame) -> tuple[int, int, None]:
        rows.write.mode("overwrite").parquet(part(table))
        return spark.read.parquet(part(table)).count(), whole(table).count(), None

    def check() -> tuple[int, int, None]:
        tables = {
            "bronze_order_events": whole("bronze/order_events"),
            "silver_order_events": whole("silver/order_events"),
            "bronze_products": spark.read.parquet(part("bronze/products")),
            "silver_products": spark.read.parquet(part("silver/products")),
            "silver_orders": arrived["silver_orders"],
            "gold_orders": cdc.current_table(spark, gold_state, cdc.ORDER_LINE_KEY, gold_orders),
        }
        return add("check_log", run_checks(spark, checks_from_rules(arrived["quality_rules"]), tables))

    def log_errors() -> tuple[int, int, None]:
        parsed, unreadable = split_error_records(arrived["job_errors"])
        add("error_log_quarantine", unreadable)
        return add("error_log", parsed)

    def sync() -> tuple[int, int, int]:
        changes = arrived["order_changes"].select(*cdc.CHANGE_COLUMNS)
        gold, version = cdc.sync(spark, gold_state, changes, cdc.ORDER_LINE_KEY, gold_orders)
        applied = changes.filter(F.col("_commit_version") > synced).agg(F.count_distinct("_commit_version")).first()[0]
        return applied, gold.count(), version

    steps: dict[str, Callable[[], tuple[int, int, int | None]]] = {
        "bronze_events": lambda: add("bronze/order_events", arrived["order_events"].select(*BRONZE_EVENT_COLUMNS)),
        "bronze_products": lambda: add("bronze/products", arrived["product_catalog"].select(*PRODUCT_COLUMNS)),
        "silver_events": lambda: add("silver/order_events", type_events(spark.read.parquet(part("bronze/order_events")))),
        "silver_products": lambda: add("silver/products", type_products(spark.read.parquet(part("bronze/products")))),
        "quality_suite": check,
        "gold_sync": sync,
        "error_log": log_errors,
    }
    for step, work in steps.items():
        if step in finished:
            continue
        start = time.perf_counter()
        counts = work()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = (run, step, *counts, time.perf_counter() - start, now)
        spark.createDataFrame([row], REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(report_path)
    return spark.read.schema(REPORT_SCHEMA).parquet(report_path)


def daily_refresh(
    spark: SparkSession, folder: str, event_landing: str, product_landing: str, state: str, run: str
) -> DataFrame:
    """Refresh from landed files: the day's JSON Lines event files and the catalog CSV; other tables come from ``folder``."""
    arrived = {
        name: read_lake_table(spark, folder, name)
        for name in ("silver_orders", "order_changes", "job_errors", "quality_rules")
    }
    arrived["order_events"] = read_jsonl_raw(spark, event_landing, BRONZE_EVENT_COLUMNS)
    arrived["product_catalog"] = read_csv_raw(spark, product_landing, PRODUCT_COLUMNS)
    return refresh(spark, state, run, arrived)


# Columns that tell when a row of a table arrived.
ARRIVAL = {"order_events": "ingested_at", "order_changes": "_commit_timestamp", "job_errors": "received_at"}


def arrivals(spark: SparkSession, folder: str, since: str | None, until: str | None) -> dict[str, DataFrame]:
    """The tables of a refresh, those of ``ARRIVAL`` with the rows from ``since`` until before ``until`` (UTC).

    Rows without a time count as there from the start.
    """
    found = {name: read_lake_table(spark, folder, name) for name in ("silver_orders", "product_catalog", "quality_rules")}
    for name, column in ARRIVAL.items():
        rows, when = read_lake_table(spark, folder, name), F.col(column)
        if since:
            rows = rows.filter(when >= F.lit(since).cast("timestamp"))
        if until:
            early = when < F.lit(until).cast("timestamp")
            rows = rows.filter(early if since else early | when.isNull())
        found[name] = rows
    return found


def lakehouse_repeated_refresh(
    spark: SparkSession, folder: str, cuts: tuple[str, ...] = ("2024-12-01 00:00:00", "2025-01-06 12:00:00")
) -> DataFrame:
    """Refresh one state once per period between the ``cuts`` and report what each run loaded, checked and applied."""
    state = run_folder(spark, "repeated-refresh")
    for run, (since, until) in enumerate(zip((None, *cuts), (*cuts, None)), 1):
        report = refresh(spark, state, str(run), arrivals(spark, folder, since, until))

    def of(step: str, column: str, name: str):
        return F.max(F.when(F.col("step") == step, F.col(column))).alias(name)

    return report.groupBy(F.col("run").cast("int").alias("run")).agg(
        of("bronze_events", "rows", "new_events"),
        of("silver_events", "total", "silver_events"),
        of("quality_suite", "rows", "checks"),
        of("gold_sync", "rows", "new_versions"),
        of("gold_sync", "total", "gold_rows"),
        of("error_log", "total", "error_rows"),
    )
