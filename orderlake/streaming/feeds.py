"""Streaming jobs over committed change rows and error records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import changes as cdc
from orderlake.operators.errorlog import ERROR_LOG_COLUMNS, split_error_records
from orderlake.streaming.runner import run_available, write_batch_partition


def apply_change_stream(spark: SparkSession, changes: DataFrame, state_path: str, checkpoint: str) -> None:
    """Apply change rows to the gold table under ``state_path`` as micro-batches arrive.

    Each micro-batch applies its rows whose version is at least the stored
    mark: a version split across micro-batches is applied part by part, and
    a version arriving again after a later one was applied is ignored. The
    mark is stored after the write of the batch's decisive rows, so a rerun
    micro-batch repeats a step that is harmless to repeat.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        marks = f"{state_path}/marks"
        version, table_path = cdc.read_mark(spark, marks)
        fresh = batch.filter(F.col("_commit_version") >= version)
        top = fresh.agg(F.max("_commit_version")).first()[0]
        if top is None:
            return
        cdc.store_decided(spark, state_path, f"b{int(batch_id):09d}", fresh)
        cdc.store_mark(spark, marks, int(max(top, version)), table_path)

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    run_available(writer)


def ingest_error_stream(spark: SparkSession, records: DataFrame, log_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Parse error records as they arrive into the error-log table; unparseable ones go to quarantine.

    Both tables get one partition per micro-batch, replaced if the batch
    runs again, so a restart neither loses nor repeats a record.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed, bad = split_error_records(batch)
        write_batch_partition(parsed.select(*ERROR_LOG_COLUMNS), log_path, batch_id)
        write_batch_partition(bad.select("error_id", "job_name", "received_at", "payload"), quarantine_path, batch_id)

    writer = records.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    run_available(writer)
