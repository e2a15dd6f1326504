"""Running streaming queries to completion of the data available now, and idempotent batch writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, timeout_seconds: int | None = None) -> StreamingQuery:
    """Start a stream that processes everything available now in micro-batches, then stops.

    The checkpoint given to the writer keeps the progress, so the next run
    resumes after the last committed micro-batch.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query


@contextmanager
def _options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """The session has these options inside, and its own again afterwards."""
    before = {key: spark.conf.get(key) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams that start inside keep their state in RocksDB on the executors' disks, not in their heaps.

    For state that grows with the number of orders. A stream that has a
    checkpoint stays with the store it began with.
    """
    store = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    return _options(spark, {"spark.sql.streaming.stateStore.providerClass": store})


def many_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams that run inside deal their files to a few tasks per core, for files of a few lines each.

    Otherwise Spark looks up to 10,000 files up in as many tasks, and reads only
    some 30 files per task, each of which writes a file of its own.
    """
    return _options(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
            # Opening a file counts as much as reading this many bytes.
            "spark.sql.files.openCostInBytes": "128k",
        },
    )


def write_batch_partition(batch: DataFrame, path: str, batch_id: int, column: str = "_batch") -> None:
    """Write one micro-batch's rows into its own partition, replacing an earlier attempt of that batch.

    A micro-batch that is run again after a failure writes the same
    partition, so the table never holds a batch twice.
    """
    (
        batch.selectExpr("*", f"CAST({int(batch_id)} AS BIGINT) AS {column}")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
