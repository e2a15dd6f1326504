"""Columns of vectors as whole numbers, and functions over matrices of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Components beyond this would need products past 64 bits.
LARGEST = 65536


def whole_numbers(rows: DataFrame, factor: int) -> DataFrame:
    """``vec_id`` and ``vector``, the components of ``embedding`` times ``factor``, rounded down.

    Vectors that are null or empty, or hold a null, non-finite or oversized
    component, are left out. Shorter vectors are filled up with zeros.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) <= LARGEST))
    kept = rows.select("vec_id", "embedding").where((F.size("embedding") > 0) & usable)
    sizes = kept.agg(F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * factor).cast("int"))
    if sizes[0] != sizes[1]:
        numbers = F.concat(numbers, F.array_repeat(F.lit(0), F.lit(sizes[1]) - F.size("embedding")))
    return kept.select("vec_id", numbers.alias("vector"))


def map_matrices(
    frame: DataFrame, function: Callable[[Iterator[list[np.ndarray]]], Iterator[list[np.ndarray]]], schema: str
) -> DataFrame:
    """Apply a function to the batches of each partition; columns are arrays, and columns of vectors are matrices."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def read(column: pa.Array) -> np.ndarray:
        if pa.types.is_list(column.type):
            return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        return column.to_numpy(zero_copy_only=False)

    def write(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        if values.ndim == 2:
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            return pa.ListArray.from_arrays(ends, pa.array(values.ravel(), kind.value_type)).cast(kind)
        return pa.array(values, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = ([read(column) for column in batch.columns] for batch in batches if batch.num_rows)
        for columns in function(filled):
            yield pa.RecordBatch.from_arrays([write(c, field.type) for c, field in zip(columns, arrow)], schema=arrow)

    return frame.mapInArrow(run, schema)
