"""Error-log jobs: collecting error records into the typed error-log table, and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.errorlog import (
    ERROR_LOG_COLUMNS,
    ERROR_LOG_SCHEMA,
    parsed_fields,
    split_error_records,
)
from orderlake.operators.templates import message_templates
from orderlake.session import shared_folder
from orderlake.sinks.tables import append_table
from orderlake.sources.lake import read_lake_table


def _errors(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake_table(spark, folder, "job_errors")


def current_user(spark: SparkSession) -> str:
    """The session's user name, as SQL's ``current_user()`` gives it."""
    return spark.range(1).select(F.current_user()).first()[0]


def user_log_location(spark: SparkSession, root: str | None = None) -> str:
    """The per-user folder of the error-log tables below the shared folder (or ``root``)."""
    base = (root or f"{shared_folder(spark)}/orderlake").rstrip("/")
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in current_user(spark))
    return f"{base}/users/{safe}"


def collect_errors(
    spark: SparkSession,
    records: DataFrame,
    table: str = "error_log",
    persist: bool = True,
    root: str | None = None,
) -> DataFrame:
    """Parse error records; with ``persist``, append them to the user's error-log table.

    Unparseable records go to a quarantine table beside it. Both tables are
    attached to their existing files before appending, so records appended
    by earlier sessions are kept. Without ``persist`` the parsed records are
    returned unwritten.
    """
    parsed, quarantine = split_error_records(records)
    parsed = parsed.select(*ERROR_LOG_COLUMNS)
    if not persist:
        return parsed
    location = user_log_location(spark, root)
    append_table(parsed, table, f"{location}/{table}")
    append_table(quarantine.select("error_id", "job_name", "received_at", "payload"), f"{table}_quarantine",
                 f"{location}/{table}_quarantine")
    return spark.table(table)


def error_log_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Typed error-log rows of every record whose payload is a JSON object, from a fresh log table.

    The library call appends to the user's log; this job reads back only
    the rows of this run by writing to a log table of its own.
    """
    from orderlake.session import run_folder, unique_name

    name = unique_name("error_log")
    root = run_folder(spark, "error-log")
    collect_errors(spark, _errors(spark, folder), table=name, persist=True, root=root)
    return spark.read.schema(ERROR_LOG_SCHEMA).parquet(f"{user_log_location(spark, root)}/{name}")


PARSED_ERRORS_SQL = """
WITH checked AS (
  SELECT error_id, job_name, timezone('UTC', received_at) AS received_at, payload,
    CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END AS ok
  FROM job_errors
), parsed AS (
  SELECT *, CASE WHEN ok THEN payload ELSE '{}' END AS j FROM checked
), fields AS (
  SELECT error_id, job_name, received_at, ok,
    j->>'$.asctime' AS asctime,
    j->>'$.levelname' AS levelname,
    j->>'$.function_name' AS function_name,
    CASE WHEN json_type(j, '$.line_number') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(j->>'$.line_number' AS BIGINT)
         WHEN json_type(j, '$.line_number') = 'VARCHAR' AND regexp_matches(j->>'$.line_number', '^[0-9]+$')
           THEN TRY_CAST(j->>'$.line_number' AS BIGINT) END AS line_number,
    j->>'$.error_message' AS error_message,
    j->>'$.notebook_path' AS notebook_path
  FROM parsed
)
"""

ERROR_LOG_COLLECT_SQL = PARSED_ERRORS_SQL + """
SELECT error_id, job_name, received_at, asctime, levelname, function_name, line_number, error_message,
       notebook_path
FROM fields WHERE ok
"""


def error_summary_by_job_day(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per job, UTC day and level, with distinct functions and first and last receipt."""
    raw = _errors(spark, folder)
    _, fields = parsed_fields(F.col("payload"))
    parsed = raw.select("job_name", "received_at", *fields)
    return parsed.groupBy("job_name", F.to_date("received_at").alias("day"), "levelname").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("function_name").alias("functions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


ERROR_SUMMARY_BY_JOB_DAY_SQL = PARSED_ERRORS_SQL + """
SELECT job_name, CAST(received_at AS DATE) AS day, levelname, COUNT(*) AS records,
       COUNT(DISTINCT function_name) AS functions, MIN(received_at) AS first_received,
       MAX(received_at) AS last_received
FROM fields GROUP BY ALL
"""


def error_top_functions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` (function, notebook) pairs with the most parsed error records."""
    parsed, _ = split_error_records(_errors(spark, folder))
    usable = parsed.filter(F.col("function_name").isNotNull() & F.col("notebook_path").isNotNull())
    counts = usable.groupBy("function_name", "notebook_path").agg(F.count(F.lit(1)).alias("records"))
    order = [F.col("records").desc(), F.col("function_name").asc(), F.col("notebook_path").asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "function_name", "notebook_path", "records")


ERROR_TOP_FUNCTIONS_SQL = PARSED_ERRORS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY records DESC, function_name, notebook_path) AS INT) AS rank,
       function_name, notebook_path, records
FROM (SELECT function_name, notebook_path, COUNT(*) AS records FROM fields
      WHERE ok AND function_name IS NOT NULL AND notebook_path IS NOT NULL GROUP BY ALL)
ORDER BY rank LIMIT 10
"""


def error_message_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Error messages that differ only in numbers, names or paths, as one template each, with records and jobs."""
    parsed, _ = split_error_records(_errors(spark, folder))
    return message_templates(parsed)
