"""Mixing documents to target shares of sources, languages and kinds of text.

Wanted shares are stated for each of these by itself. Iterative proportional
fitting finds token weights for their combinations that meet all of them at once
and stay as close as possible to the data: the weights of each source are scaled
to its target, then those of each language, then those of each kind, again and
again. Documents are then drawn, or repeated where they are scarce, at the rate
that yields those weights within a budget of tokens. No document is repeated more
than a few times: what scarce ones can't fill goes to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import documents, put_back, set_aside, stored

# The share of a value follows its tokens to this power: below 1, large ones give way to small ones.
POWERS = {"source": 0.5, "lang": 0.7, "topic": 0.8}
CELL = list(POWERS)
# Turns over all columns between two writes of the weights.
TURNS = 4
# Copies of a document that the mix may have.
MOST_COPIES = 4
# A text with fewer spaces than one per so many bytes is written without them, and has a token per character of 3 bytes.
LONGEST_WORDS = 16


def count_of(text: Column, part: str) -> Column:
    """How often a single ASCII character occurs in a text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))


def token_count(text: Column) -> Column:
    """Words of a text, taken as its spaces and line ends and one more; 0 for null and blank texts.

    Scripts that are written without spaces count by their characters.
    """
    words = count_of(text, " ") + count_of(text, "\n") + 1
    tokens = F.when(words * LONGEST_WORDS < F.octet_length(text), F.ceil(F.octet_length(text) / 3)).otherwise(words)
    return F.when(text.rlike(r"\S"), tokens).otherwise(0).cast("double")


def text_topic(text: Column) -> Column:
    """What a text mainly consists of: a table, marked-up text, short notes or prose."""
    marks = sum((count_of(text, mark) for mark in "#$%&"), F.lit(0))
    return (
        F.when(count_of(text, "|") * 40 > F.octet_length(text), "table")
        .when(marks * 40 > F.octet_length(text), "markup")
        .when(F.octet_length(text) >= 1000, "prose")
        .otherwise("note")
    )


def targets(cells: DataFrame, column: str, power: float, total: float) -> DataFrame:
    """``target_<column>`` of each value: its tokens to a power, scaled so that all targets make up ``total``.

    No target is over what the value's cells can have at ``most``; what that cuts off is shared by the others.
    """
    values = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"), F.sum("most").alias("most"))
    values = stored(values, "mixing-values")
    factor = 0.0
    while True:
        full = F.col("share") * factor >= F.col("most")
        cut, shares = values.agg(F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)), F.sum(F.when(~full, F.col("share")))).first()
        if not shares or (raised := (total - cut) / shares) <= factor * (1 + 1e-9):
            break
        factor = raised
    return values.select(column, F.least(F.col("share") * factor, "most").alias(f"target_{column}"))


def rake(cells: DataFrame, columns: list[str], tolerance: float = 0.005, most_rounds: int = 10) -> DataFrame:
    """Scale ``weight`` of the cells, up to ``most``, until its sum per value of each column ``c`` meets ``target_c``.

    A cell is a combination of values, so there are few of them next to the
    documents; a value's cells stream through one task, which spills beyond its
    memory. Stops when no sum is further off than ``tolerance``, or after
    ``most_rounds`` of ``TURNS`` turns: targets that contradict each other are met
    as nearly as they can be.
    """
    for _ in range(most_rounds):
        for turn in range(TURNS):
            off = F.lit(0.0)
            for column in columns:
                now = F.sum("weight").over(Window.partitionBy(column))
                scale = F.when(now > 0, F.col(f"target_{column}") / now).otherwise(0.0)
                cells = cells.withColumn("scale", scale).withColumn("weight", F.least(F.col("weight") * F.col("scale"), "most"))
                off = F.greatest(off, F.abs(F.col("scale") - 1))
                if turn == TURNS - 1:
                    cells = cells.withColumn("off", off)
                    off = F.col("off")
        cells = stored(cells.drop("scale"), "mixing-weights")
        if (cells.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
            break
    return cells


def mixing_rates(
    docs: DataFrame, powers: dict[str, float] = POWERS, budget: float | None = None, most_copies: int = MOST_COPIES
) -> DataFrame:
    """The documents with ``tokens``, ``mix_rate`` and ``copies``, how often the mix has them.

    The rates make the mix ``budget`` tokens large, or as large as the documents
    if that is None. A rate is a combination's weight over its tokens: below 1,
    its documents are drawn with that probability; above, each is taken as often
    as the whole part says and drawn once more with the rest as probability. So a
    small combination with a large share repeats its own documents, up to
    ``most_copies`` times, and costs the others none. The draw is a hash of ``doc_id`` and text: it is the same on
    every run, and equal rows get equal copies.

    Null sources and languages are values of their own. Null and empty texts
    have no tokens, no weight and are never taken. An empty table gives an empty
    result. All rows and columns stay; columns with the new names are replaced.
    """
    marked = docs.select(
        *(F.col(f"`{name}`") for name in docs.columns if name not in ("tokens", "mix_rate", "copies")),
        token_count(F.col("text")).alias("tokens"),
        F.struct(
            F.coalesce("source", F.lit("")).alias("source"),
            F.coalesce("lang", F.lit("")).alias("lang"),
            F.coalesce(text_topic(F.col("text")), F.lit("")).alias("topic"),
        ).alias("_cell"),
    )
    sums = marked.where("tokens > 0").groupBy("_cell").agg(F.sum("tokens").alias("tokens"))
    cells = stored(sums.select("_cell.*", "tokens", F.col("tokens").alias("weight")), "mixing-cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    scale = 1.0 if budget is None else budget / (total or 1.0)
    aimed = cells = cells.withColumn("most", F.col("tokens") * (most_copies / max(scale, 1e-12)))
    for column, power in powers.items():
        aimed = aimed.join(targets(cells, column, power, total), column)
    rates = rake(stored(aimed, "mixing-targets"), list(powers)).select(F.struct(*CELL).alias("_cell"), (F.col("weight") / F.col("tokens")).alias("rate"))
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    whole = F.floor("mix_rate")
    rate = F.when(F.col("tokens") > 0, F.coalesce(F.col("rate") * scale, F.lit(0.0))).otherwise(0.0)
    return (
        marked.join(rates, "_cell", "left")
        .withColumn("mix_rate", rate)
        .withColumn("copies", F.least(whole + (draw < F.col("mix_rate") - whole).cast("int"), F.lit(most_copies)).cast("int"))
        .drop("_cell", "rate")
    )


def mixed_documents(docs: DataFrame, budget: float | None = None) -> DataFrame:
    """The documents, each as often as the mix has it, so that their tokens have the target shares."""
    found = mixing_rates(set_aside(docs, ["tokens", "mix_rate", "copies", "rate", "_cell", "_copy"]), budget=budget)
    taken = found.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return put_back(taken, docs.columns)


def document_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens, rate and copies of every document."""
    return mixing_rates(documents(spark, folder).drop("n_chars")).drop("text")
