"""Message templates: messages that differ only in numbers, names or paths are one recurring message.

Distinct messages are compared, not records, and only those that can be
alike meet: two messages of n words that differ in at most d of them agree on
at least one of d + 1 parts of their words. Messages are dealt to groups by
such parts. A group that is still large is dealt again by parts of the words
not yet compared, until it is small enough for one task or no more than d
words are left, when all its messages are alike without a comparison.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.sinks.tables import stored

# Two messages are alike if they differ in at most one word of this many.
WORDS_PER_DIFFERENCE = 5
# Messages that one task compares; larger groups are dealt again.
GROUP_MESSAGES = 2000
PLACEHOLDER = "<*>"


def message_words(message: Column) -> Column:
    """The words of a message's last non-blank line, each word with a digit as an empty text; null if all is blank.

    Of a traceback, the last line holds the error itself.
    """
    lines = F.filter(F.split(message, r"[\r\n]+"), lambda line: line.rlike(r"[^ \t]"))
    words = F.filter(F.split(F.try_element_at(lines, F.lit(-1)), r"[ \t]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.when(word.rlike("[0-9]"), "").otherwise(word))


def alike_messages(messages: DataFrame, group_messages: int = GROUP_MESSAGES) -> DataFrame:
    """Links ``(a, b)`` that connect all alike messages, directly or through others.

    ``messages`` is a stored table of distinct ``words`` with an ``id``. The links
    form chains and stars, not all pairs.
    """
    none_known = F.lit(None).cast("array<struct<at:int,word:string>>")
    waiting = messages.where(F.size("words") >= WORDS_PER_DIFFERENCE).select(
        "id", "words", F.coalesce(none_known, F.array()).alias("known")
    )
    links = None
    while links is None or not waiting.isEmpty():
        dealt = stored(_dealt(waiting), "message-groups")
        groups = dealt.groupBy("length", "known").agg(F.count("*").alias("members"), F.min("id").alias("first"))
        grouped = dealt.join(groups.where("members > 1"), ["length", "known"])
        all_alike = F.col("length") - F.size("known") <= _allowed(F.col("length"))
        small = F.col("members") <= group_messages
        stars = grouped.where(all_alike).select(F.col("id").alias("a"), F.col("first").alias("b"))
        compared = (
            grouped.where(~all_alike & small)
            .select("length", F.xxhash64("known").alias("group"), "id", "words")
            .groupBy("length", "group")
            .applyInPandas(_links_within, "a long, b long")
        )
        found = stored(stars.unionAll(compared).distinct(), "message-links")
        links = found if links is None else links.unionAll(found)
        waiting = grouped.where(~all_alike & ~small).select("id", "words", "known")
    return links


def _allowed(length: Column) -> Column:
    return F.floor(length / WORDS_PER_DIFFERENCE).cast("int")


def _dealt(messages: DataFrame) -> DataFrame:
    """Each message once per part of its words that are not yet known to agree, with that part added to ``known``."""
    at = F.sequence(F.lit(0), F.size("words") - 1)
    known_at = F.col("known.at")
    parts = _allowed(F.size("words")) + 1
    dealt = messages.withColumn("_open", F.filter(at, lambda i: ~F.array_contains(known_at, i))).select(
        "*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part")
    )
    chosen = F.filter("_open", lambda _, i: i % parts == F.col("_part"))
    added = F.transform(chosen, lambda i: F.struct(i.alias("at"), F.get("words", i).alias("word")))
    return dealt.select(
        "id", "words", F.size("words").alias("length"), F.array_sort(F.concat("known", added)).alias("known")
    ).dropDuplicates(["id", "known"])


def _links_within(group: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the alike ones of a few equally long messages.

    A message that was reached is not compared again, so a group of alike messages takes one pass.
    """
    ids = group["id"].to_numpy()
    words = np.array(group["words"].tolist(), dtype=object)
    codes = pd.factorize(words.ravel())[0].reshape(words.shape)
    allowed = words.shape[1] // WORDS_PER_DIFFERENCE
    links, left, reached = [], np.arange(len(ids)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        current = reached.pop()
        near = (codes[left] != codes[current]).sum(axis=1) <= allowed
        links += [(ids[current], ids[other]) for other in left[near]]
        reached += left[near].tolist()
        left = left[~near]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def group_templates(messages: DataFrame, groups: DataFrame) -> DataFrame:
    """``id`` and ``template`` of each message: its group's words, with a placeholder where they vary.

    ``groups`` names the ``component`` of each ``node`` that has alike messages.
    """
    grouped = messages.join(groups, messages["id"] == groups["node"], "left").select(
        "id", "words", F.coalesce("component", "id").alias("group")
    )
    words = grouped.select("group", F.posexplode("words").alias("at", "word")).groupBy("group", "at")
    fixed = F.when((F.col("low") == F.col("high")) & (F.col("low") != ""), F.col("low")).otherwise(PLACEHOLDER)
    joined = words.agg(F.min("word").alias("low"), F.max("word").alias("high")).groupBy("group").agg(
        F.array_sort(F.collect_list(F.struct("at", fixed.alias("word")))).alias("words")
    )
    templates = joined.select("group", F.array_join("words.word", " ").alias("template"))
    return grouped.select("id", "group").join(templates, "group").select("id", "template")


def message_templates(records: DataFrame, group_messages: int = GROUP_MESSAGES) -> DataFrame:
    """Per template: records, distinct jobs, and when it was first and last received.

    ``records`` has ``error_message``, ``job_name`` and ``received_at``. Records are
    counted per distinct message and job first, so a message that makes up most
    of the log is one row from there on. Null and blank messages are left out.
    """
    counted = stored(
        records.select(message_words(F.col("error_message")).alias("words"), "job_name", "received_at")
        .where(F.size("words") > 0)
        .groupBy("words", "job_name")
        .agg(F.count("*").alias("records"), F.min("received_at").alias("first"), F.max("received_at").alias("last")),
        "message-counts",
    )
    messages = stored(counted.select("words").distinct().withColumn("id", F.monotonically_increasing_id()), "messages")
    templates = group_templates(messages, connected_components(alike_messages(messages, group_messages)))
    return (
        counted.join(messages, "words")
        .join(templates, "id")
        .groupBy("template")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("job_name").alias("jobs"),
            F.min("first").alias("first_received"),
            F.max("last").alias("last_received"),
        )
    )
