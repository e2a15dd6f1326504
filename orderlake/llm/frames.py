"""Running a function over slices of a frame's rows, and tables that cut a job's lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.session import run_folder

# Rows that a task holds as Python objects at a time; long texts make more than this costly.
SLICE_ROWS = 256
# Rows that Spark hands to a task's Python process at a time. Its default of 10,000 texts takes tens of MB, several times over.
BATCH_ROWS = 1024
# Rows that a task's Python process hands back at a time, which Spark holds outside of its heap.
RESULT_ROWS = 65536


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def map_slices(frame: DataFrame, function: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``function`` to the columns of a few hundred rows at a time, on the executors.

    The function gets a list per column and returns a list per column of ``schema``.
    """
    return map_partitions(frame, lambda slices: map(function, slices), schema)


def map_partitions(
    frame: DataFrame, function: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, list]]], schema: str
) -> DataFrame:
    """As ``map_slices``, for functions that carry something from one slice of a partition to the next."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, SLICE_ROWS).to_pydict()
            for batch in batches
            for start in range(0, batch.num_rows, SLICE_ROWS)
        )
        for columns in function(slices):
            found = pa.RecordBatch.from_pydict(columns, schema=arrow)
            yield from (found.slice(start, RESULT_ROWS) for start in range(0, found.num_rows, RESULT_ROWS))

    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return frame.mapInArrow(run, schema)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame below the cluster's shared folder and read it back.

    What follows starts from the written files, so a lost executor repeats
    only the work since then.
    """
    path = run_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def set_aside(frame: DataFrame, names: list[str]) -> DataFrame:
    """Rename the frame's own columns of these names, so that an operator can add its own."""
    return frame.withColumnsRenamed({name: f"own_{name}" for name in names if name in frame.columns})


def put_back(frame: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns alone, with those that were set aside under their names again."""
    return frame.select(
        *(F.col(f"`own_{c}`" if c not in frame.columns or f"own_{c}" in frame.columns else f"`{c}`").alias(c) for c in columns)
    )
