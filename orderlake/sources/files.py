"""File sources: typed and all-text CSV, all-text JSON Lines, inferred JSON, literal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.sinks.files import CSV_NULL_MARKER, MICROS_TIMESTAMP_FORMAT


def from_rows(spark: SparkSession, rows, schema=None) -> DataFrame:
    """A frame from literal rows, with a declared schema (DDL text or struct) or an inferred one."""
    return spark.createDataFrame(rows, schema)


def all_text_schema(columns) -> T.StructType:
    """A schema of nullable string fields with the given names, in order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_csv(
    spark: SparkSession,
    path: str,
    schema,
    sep: str = ",",
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS",
    mode: str = "PERMISSIVE",
    multiline: bool = False,
) -> DataFrame:
    """CSV with a header into a declared typed schema, columns bound by position.

    In ``PERMISSIVE`` mode a value that does not fit its type becomes null
    and the rest of its row is kept. Empty fields are null.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", mode)
        .option("enforceSchema", "true")
        .option("timestampFormat", timestamp_format)
        .option("multiLine", str(multiline).lower())
        .csv(path)
    )


def csv_header(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Column names from the header line of the CSV files under ``path``."""
    first = spark.read.option("header", "false").option("sep", sep).option("quote", '"').csv(path).first()
    return [] if first is None else [str(v) for v in first]


def read_csv_raw(
    spark: SparkSession,
    path: str,
    columns,
    sep: str = ",",
    keep_empty_text: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """CSV with a header into all-text columns, bound by header name.

    The header fixes the order of a declared all-text schema, which Spark
    then checks against every file's header; no type is inferred. A null
    field is null, and so is an empty quoted field unless
    ``keep_empty_text`` is set, in which case it stays empty text.
    """
    header = csv_header(spark, path, sep)
    reader = (
        spark.read.schema(all_text_schema(header))
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(multiline).lower())
    )
    if keep_empty_text:
        reader = reader.option("nullValue", CSV_NULL_MARKER)
    return reader.csv(path).select(*columns)


def read_csv_exact(spark: SparkSession, path: str, schema, multiline: bool = True) -> DataFrame:
    """Read back CSV written by :func:`orderlake.sinks.files.write_csv` with a declared schema.

    Unquoted empty fields are null and quoted empty fields are empty text,
    so text round-trips exactly; quoted fields may span lines.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", CSV_NULL_MARKER)
        .option("multiLine", str(multiline).lower())
        .option("timestampFormat", MICROS_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_jsonl_raw(spark: SparkSession, path: str, columns) -> DataFrame:
    """JSON Lines into all-text columns: a missing field is null, unknown fields are ignored.

    The schema is declared, so nothing is inferred and only the named
    fields are parsed.
    """
    return spark.read.schema(all_text_schema(columns)).json(path)


def read_jsonl(spark: SparkSession, path: str, schema, timestamp_format: str = MICROS_TIMESTAMP_FORMAT) -> DataFrame:
    """JSON Lines into a declared schema."""
    return spark.read.schema(schema).option("timestampFormat", timestamp_format).json(path)


def read_json(
    spark: SparkSession, path: str, multiline: bool = False, corrupt_column: str = "corrupt_record"
) -> DataFrame:
    """JSON records with an inferred schema; lines that are not JSON objects land in ``corrupt_column``.

    Inferred fields come in alphabetical order. When no line is corrupt the
    corrupt column is still present, as null.
    """
    df = (
        spark.read.option("multiLine", str(multiline).lower())
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt_column)
        .json(path)
    )
    if corrupt_column not in df.columns:
        df = df.withColumn(corrupt_column, F.lit(None).cast("string"))
    fields = sorted(c for c in df.columns if c != corrupt_column)
    return df.select(*fields, corrupt_column)
