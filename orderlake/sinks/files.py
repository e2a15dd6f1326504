"""File sinks: UTF-8 CSV with a header and JSON Lines, both readable back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Microsecond timestamps with their UTC offset, e.g. 2024-03-05T10:15:00.123456Z.
MICROS_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Text standing for null while CSV is read back, so that an unquoted empty
# field (null) and a quoted empty field (empty text) stay different. It is a
# control character that does not occur in order or product text.
CSV_NULL_MARKER = "\u0001"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    # RFC 4180 quoting: quotes inside a field are doubled.
    "quote": '"',
    "escape": '"',
    # Keep text as given; Spark trims fields by default when writing.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": MICROS_TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV files with a header: null as an empty field, empty text as ``""``.

    ``overwrite`` replaces an earlier write to the same folder.
    """
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write JSON Lines that leave null fields out, with microsecond UTC timestamps.

    ``append`` adds new files and leaves earlier ones untouched.
    """
    (
        df.write.mode(mode)
        .option("ignoreNullFields", "true")
        .option("timestampFormat", MICROS_TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .json(path)
    )


def write_text(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write one text column as lines, unchanged."""
    df.select(column).write.mode(mode).text(path)
