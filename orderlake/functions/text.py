"""Column functions that read raw text into typed values without failing.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific number text, e.g. 129.9, 129.90, -3, .5, 1e3.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Plain integer text, e.g. 42, -7, +5.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# The five regions orders come from.
REGIONS = ("SP", "RJ", "MG", "RS", "BA")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_or_null(c: Column | str) -> Column:
    """The double that trimmed number text denotes, else null.

    Spark's own cast also accepts forms such as ``1.5d``, ``NaN`` and
    ``Infinity``; the pattern keeps only plain number text.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def integer_or_null(c: Column | str) -> Column:
    """The integer that trimmed text denotes, else null (``'5.0'`` and ``'n/a'`` give null)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def text_flag(c: Column | str) -> Column:
    """``'true'`` gives true, ``'false'`` gives false, any other text or null gives null."""
    text = _col(c)
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def normalize_region(c: Column | str) -> Column:
    """Region code with surrounding spaces removed and upper-cased; null stays null."""
    return F.upper(F.trim(_col(c)))


def name_key(c: Column | str) -> Column:
    """Name compared ignoring case and surrounding spaces; empty names give null."""
    key = F.lower(F.trim(_col(c)))
    return F.when(key != "", key)


def cast_columns(df, types: dict[str, str], strict: bool = True):
    """Cast named columns to Spark types; with ``strict`` off, text that does not fit becomes null.

    Strict casts follow the session's ANSI setting, under which bad text
    raises an error; non-strict casts use ``try_cast``.
    """
    return df.withColumns(
        {name: (F.col(name).cast(t) if strict else F.col(name).try_cast(t)) for name, t in types.items()}
    )
