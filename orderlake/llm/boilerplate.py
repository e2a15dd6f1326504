"""Removal of lines that many sites share.

A line that one site repeats may be its content; a line found on many sites is a
licence, a menu or a notice. Short sentences recur by chance, so short lines need
a wider spread. For each line hash, a HyperLogLog sketch of the
sites is aggregated. Where the estimate is too near the threshold to be sure, the
sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.frames import documents, stored

LG_BUCKETS = 12
# Six standard errors of a sketch with 2^12 buckets: an estimate further off the threshold is on the right side.
UNSURE = 6 * 1.04 / 2 ** (LG_BUCKETS / 2)


def plain_line(line: Column) -> Column:
    """A line in lower case, without outer white space and with single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))


def line_hash(plain: Column) -> Column:
    """A hash of a plain line, as text of 24 hex digits."""
    return F.concat(F.lpad(F.hex(F.xxhash64(plain)), 16, "0"), F.lpad(F.hex(F.hash(plain)), 8, "0"))


def shared_lines(lines: DataFrame) -> DataFrame:
    """``line`` of the hashes found on as many sites as they need, from rows of ``line``, ``site`` and ``needed``."""
    needed = F.col("needed")
    spread = stored(
        lines.groupBy("line", "needed")
        .agg(F.count("*").alias("n"), F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_BUCKETS))).alias("sites"))
        .where(F.col("n") >= needed)
        .where(F.col("sites") >= needed * (1 - UNSURE) - 1),
        "line-spread",
    )
    sure = F.col("sites") > needed * (1 + UNSURE) + 1
    near = lines.join(spread.where(~sure).select("line"), "line", "left_semi").distinct().groupBy("line", "needed").count()
    return spread.where(sure).select("line").unionAll(near.where(F.col("count") >= needed).select("line"))


def without_shared_lines(docs: DataFrame, min_sites: int = 10, short_chars: int = 20, short_sites: int = 30) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_removed`` and ``text`` without lines found on ``min_sites`` or more sources.

    Lines are equal without regard to case and white space. Those of fewer than
    ``short_chars`` characters need ``short_sites`` sources, and blank ones stay.
    ``source`` is the site; null is one of its own. A null text stays null, with no
    lines; a text of shared lines alone becomes empty. Rows that repeat a
    ``doc_id`` are cleaned alike. An empty table gives an empty result; other
    columns are not looked at. Texts of any length are read whole.
    """
    split = F.split("text", "\n")
    needed = F.when(F.length("plain") < short_chars, short_sites).otherwise(min_sites)
    lines = stored(
        docs.where("text is not null")
        .select("doc_id", F.coalesce("source", F.lit("")).alias("site"), F.explode(F.array_distinct(split)).alias("line"))
        .select("doc_id", "site", plain_line(F.col("line")).alias("plain"))
        .where("plain != ''")
        .select("doc_id", "site", needed.alias("needed"), line_hash(F.col("plain")).alias("line")),
        "document-lines",
    )
    shared = stored(shared_lines(lines.select("line", "site", "needed")), "shared-lines")
    found = lines.join(shared, "line").groupBy("doc_id").agg(F.collect_set("line").alias("shared"))
    joined = docs.select("doc_id", "text").join(
        found.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")), "left"
    )
    kept = F.when(F.col("shared").isNull(), split).otherwise(
        F.filter(split, lambda line: ~F.array_contains("shared", line_hash(plain_line(line))))
    )
    return joined.select("doc_id", "text", kept.alias("kept")).select(
        "doc_id",
        F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(split) - F.size("kept"), F.lit(0)).cast("long").alias("n_removed"),
        F.array_join("kept", "\n").alias("text"),
    )


def document_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return without_shared_lines(documents(spark, folder))
