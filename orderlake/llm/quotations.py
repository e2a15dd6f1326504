"""Conversations in reply order, from messages that quote each other.

A reply quotes what it answers behind ``>`` marks, and quotes within quotes
behind more of them. So a quoted passage with the deeper quote below it names one
message: the one with that text and that quote of its own, even where others of the
conversation say the same. Quotes that were shortened are matched line by line.
Following those links gives a message's place in the conversation; its text is
kept without the quotes.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import map_slices, stored

MARKS = re.compile(r"^(?:\s?>)+")
PLACES = (
    "conversation long, message long, role string, text string, own array<long>, quoted array<struct<level: int, line: long>>, "
    "said long, heard long, below long, heard_first long, below_first long"
)


def hashed(text: str) -> int:
    """A signed 64-bit hash."""
    return xxhash.xxh64_intdigest(text.encode()) - (1 << 63)


def parse_quotes(text: str | None) -> dict[str, object]:
    """A text without quotes, and hashes of what it says and quotes.

    ``own`` has its own lines, ``quoted`` the quoted ones with the number of marks
    before them. ``said`` stands for all own lines together, ``heard`` for those
    quoted with the fewest marks and ``below`` for those with the next number of
    marks; ``heard_first`` and ``below_first`` stand for the first lines of these.
    Case and white space don't count in a hash, and blank lines have none. What is
    missing is 0.
    """
    own, lines, passages = [], [], {0: []}
    for line in (text or "").split("\n"):
        marks = MARKS.match(line)
        level = marks.group().count(">") if marks else 0
        plain = " ".join((line[marks.end() :] if marks else line).lower().split())
        if not level:
            own.append(line)
        if plain:
            lines.append((level, hashed(plain)))
            passages.setdefault(level, []).append(plain)
    said, heard, below = ([*(passages[level] for level in sorted(passages)), [], []])[:3]
    return {
        "text": None if text is None else "\n".join(own).strip("\n"),
        "own": [line for level, line in lines if not level],
        "quoted": [{"level": level, "line": line} for level, line in lines if level],
        **{name: hashed("\n".join(part)) if part else 0 for name, part in (("said", said), ("heard", heard), ("below", below))},
        **{name: hashed(part[0]) if part else 0 for name, part in (("heard_first", heard), ("below_first", below))},
    }


def writers_of(said: DataFrame, key: list[str]) -> DataFrame:
    """One row per key with the two messages at the ends of those that wrote it: a message that says what it quotes
    answers another one. However many messages share a key, each quote of it is joined once."""
    return said.groupBy(*key).agg(F.min("writer").alias("writer"), F.max("writer").alias("other"))


def other_writer(first: str = "writer", last: str = "other"):
    """The first writer that isn't the message itself, or null."""
    return F.when(F.col(f"{first}.message") != F.col("message"), F.col(first)).when(
        F.col(f"{last}.message") != F.col("message"), F.col(last)
    )["message"]


def reply_order(messages: DataFrame) -> DataFrame:
    """Messages ``(conversation, message, role, text)`` with ``reply_to``, ``position`` and their text without quotes.

    A message answers the one whose whole text it quotes with the fewest marks and
    whose own first quote it has below that. If there is none, it answers the writer
    of most of the lines that it quotes with the fewest marks; on a tie, the smaller
    ``message``. A line belongs to a message that quotes the same line below it, or
    else to any that wrote it. Among messages that are alike in all this, the one
    with the fewest levels of quotes is taken, then the smallest. ``position`` is
    the number of messages between it and the first one, which has 0.

    A message without quotes, or whose quotes nobody wrote, begins at 0 with no
    ``reply_to``. So does the smallest message of a circle of quotes; the others keep
    their links. Null texts stay null. Rows that repeat a message get equal places;
    rows without conversation or message have none to link to. An empty table gives
    an empty result.
    """

    def parse(rows: dict[str, list]) -> dict[str, list]:
        parsed = [parse_quotes(text) for text in rows["text"]]
        return {**rows, **{name: [p[name] for p in parsed] for name in parse_quotes(None)}}

    parsed = stored(map_slices(messages.select("conversation", "message", "role", "text"), parse, PLACES), "messages")
    levels = F.size(F.array_distinct("quoted.level"))
    marked = parsed.where("message is not null").withColumn("writer", F.struct(levels.alias("levels"), "message"))

    passage = ["conversation", "heard", "below"]
    whole = writers_of(
        marked.where("said != 0").select("conversation", F.col("said").alias("heard"), F.col("heard").alias("below"), "writer"), passage
    )
    quoting = marked.where("heard != 0").drop("writer").join(whole, passage, "left").withColumn("reply_to", other_writer())
    quoting = stored(quoting.select("conversation", "message", "quoted", "below_first", "reply_to"), "quoting-messages")
    exact = quoting.where("reply_to is not null").groupBy("conversation", "message").agg(F.min("reply_to").alias("reply_to"))

    line = ["conversation", "line"]
    near = writers_of(
        marked.select("conversation", F.explode("own").alias("line"), F.col("heard_first").alias("below_first"), "writer"),
        [*line, "below_first"],
    )
    ends = F.explode(F.array("writer", "other")).alias("writer")
    anyone = writers_of(near.select(*line, ends), line).withColumnsRenamed({"writer": "any_writer", "other": "any_other"})
    quotes = quoting.where("reply_to is null").select("conversation", "message", "below_first", F.explode("quoted").alias("q"))
    votes = (
        quotes.select("conversation", "message", "below_first", "q.level", "q.line")
        .join(near, [*line, "below_first"], "left").join(anyone, line)
        .withColumn("writer", F.coalesce(other_writer(), other_writer("any_writer", "any_other"))).where("writer is not null")
        .groupBy("conversation", "message", "level", "writer").agg(F.count("*").alias("n"))
    )
    best = F.min(F.struct("level", (-F.col("n")).alias("n"), "writer"))
    voted = votes.groupBy("conversation", "message").agg(best.alias("best")).select("conversation", "message", "best.writer")
    voted = voted.join(exact, ["conversation", "message"], "left_anti")
    places = follow_links(stored(exact.union(voted), "reply-links"))
    return parsed.join(places, ["conversation", "message"], "left").select(
        "conversation", "message", "role", "reply_to", F.coalesce("position", F.lit(0)).alias("position"), "text"
    )


def follow_links(links: DataFrame) -> DataFrame:
    """Links ``(conversation, message, reply_to)`` with ``position``, the number of links to the first message.

    Of each circle, the link of the smallest message is left out.
    """
    key = ["conversation", "message"]
    steps = links.select(
        *key, "reply_to", F.col("reply_to").alias("up"), F.lit(1).cast("long").alias("position"), F.col("message").alias("least")
    )
    # Each turn doubles the number of links that a row has followed. Once nothing changes, only circles and what leads
    # to them are left: every row has ended within its circle and knows the smallest message on its way.
    before, left = None, unfinished(steps)
    while left[0] and left != before:
        above = steps.select(
            "conversation", F.col("message").alias("up"), F.col("up").alias("next"), F.col("position").alias("more"),
            F.col("least").alias("least_above"),
        )
        far = steps.where("up is not null").join(above, ["conversation", "up"], "left").select(
            *key, "reply_to", F.col("next").alias("up"), (F.col("position") + F.coalesce("more", F.lit(0))).alias("position"),
            F.least("least", "least_above").alias("least"),
        )
        steps = stored(far.unionByName(steps.where("up is null")), "reply-links")
        before, left = left, unfinished(steps)
    if left[0]:
        circles = steps.where("up is not null").select("conversation", F.col("up").alias("message")).distinct()
        cut = steps.where("up is not null and least = message").join(circles, key, "left_semi")
        return follow_links(stored(links.join(cut.select(*key), key, "left_anti"), "reply-links"))
    return steps.select(*key, "reply_to", "position")


def unfinished(steps: DataFrame) -> tuple:
    """How many rows haven't reached a first message, at how many messages they are, and a sum over the smallest on their ways."""
    smallest = F.sum(F.xxhash64("conversation", "message", "least").cast("decimal(38,0)"))
    return tuple(steps.where("up is not null").agg(F.count("*"), F.count_distinct("conversation", "up"), smallest).first())
