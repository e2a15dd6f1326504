"""Repetition inside a text, measured on the suffix array of its words.

Sorting all suffixes of the word sequence puts equal beginnings next to each
other; the longest common prefix of two neighbours is then a repeated passage.
The union of those passages says how much of a text is said more than once,
and the longest of them whether a whole section was pasted twice.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.frames import documents, map_slices

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "longest_repeat long, base_failed boolean, kept boolean"
)


def suffix_array(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of a sequence, and each suffix's common prefix length with the next one.

    Ranks of prefixes of 1, 2, 4 ... items come from sorting pairs of shorter
    ranks. They are kept, as the common prefix of two suffixes is the sum of
    the longest equal steps, taken from long to short.
    """
    n = len(ids)
    ranks = [np.unique(ids, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max(initial=0) < n - 1:
        step = 1 << (len(ranks) - 1)
        after = np.zeros(n, np.int64)  # 0: the text ends before the second half begins
        after[: max(0, n - step)] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1].astype(np.int64))
    order = np.argsort(ranks[-1])
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(0, n - 1), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step = 1 << level
        inside = np.flatnonzero((left + step <= n) & (right + step <= n))
        equal = inside[ranks[level][left[inside]] == ranks[level][right[inside]]]
        for moved in (left, right, common):
            moved[equal] += step
    return order, common


def repeated_words(words: list[bytes], least: int) -> tuple[int, int]:
    """How many words lie in passages of ``least`` or more words that occur twice, and the longest such passage.

    Occurrences may overlap. Most texts repeat nothing: a hash of every window
    shows that without sorting suffixes; equal hashes are then checked exactly.
    """
    n = len(words)
    if n <= least:
        return 0, 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(word, len(known)) for word in words], np.int64)
    hashes = np.zeros(n - least + 1, np.uint64)
    for k in range(least):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + ids[k : n - least + 1 + k].astype(np.uint64)
    hashes.sort()
    if not (hashes[1:] == hashes[:-1]).any():
        return 0, 0
    order, common = suffix_array(ids)
    longest = np.zeros(n, np.int64)  # the longest passage from each word on that occurs elsewhere too
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    starts = np.flatnonzero(longest >= least)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + longest[starts], -1)
    return int((np.cumsum(edges)[:n] > 0).sum()), int(longest.max()) if len(starts) else 0


def repetition_rules(
    docs: DataFrame,
    min_words: int = 20,
    window: int = 8,
    max_repeat_percent: int = 30,
    max_longest_repeat: int = 50,
) -> DataFrame:
    """Counts and a verdict per document; columns as in ``RESULT``.

    A text fails the base rule with fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` of its words in repeated passages of ``window``
    words. It is kept if it passes and its longest repeated passage has at most
    ``max_longest_repeat`` words.

    Words are runs of characters other than ASCII white space. A null or empty
    text has no words and fails. Every row is judged by itself, so repeated
    rows give repeated results, and an empty table gives none. Columns other
    than ``doc_id`` and ``text`` are not looked at.
    """

    def judge(rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in RESULT.replace(",", "").split()[::2]}
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            text = text or ""
            words = text.encode().split()
            lines = [line for line in text.split("\n") if line.strip(SPACES)]
            repeated, longest = repeated_words(words, window)
            failed = len(words) < min_words or 100 * repeated > max_repeat_percent * len(words)
            row = (
                doc_id,
                len(words),
                len(text) - sum(map(text.count, SPACES)),
                sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated,
                longest,
                failed,
                not failed and longest <= max_longest_repeat,
            )
            for column, value in zip(out.values(), row):
                column.append(value)
        return out

    return map_slices(docs.select("doc_id", "text"), judge, RESULT)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    return repetition_rules(documents(spark, folder))
