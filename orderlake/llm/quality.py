"""A quality classifier from weak labels.

Several rough rules vote on a text, or abstain. No rule is trusted beforehand:
expectation-maximisation finds, from how they agree and disagree over all
documents, how often each is right, and thereby how likely each combination of
votes marks a good text. Those chances are the labels from which a linear scorer
over hashed n-grams is trained; it scores texts on which the rules abstain, too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.frames import documents, map_slices, stored
from orderlake.llm.ngrams import class_profiles, fit_probability, hashed_ngrams, probability, sample_rows

GOOD, BAD, NONE = "+", "-", "0"


def byte_sets() -> dict[str, np.ndarray]:
    """The bytes that the rules count. In UTF-8, a byte from 0xC0 on begins a letter outside of ASCII, nearly always."""
    sets = {
        "letters": b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0xC0, 0x100)),
        "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "symbols": b"#*$%&|<>{}[]\\^~=_@",
        "stops": b".!?",
        "gaps": b" \n\t",
        "continued": bytes(range(0x80, 0xC0)),  # the bytes of a character after its first
    }
    return {name: np.frombuffer(members, np.uint8) for name, members in sets.items()}


BYTES = byte_sets()


def votes_on(text: str | None) -> str:
    """The votes of all rules on a text, a character each: good, bad or none."""
    text = text or ""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(data, minlength=256)
    found = {name: int(counts[members].sum()) for name, members in BYTES.items()}
    length = max(1, len(data) - found["continued"])
    letters, capitals, symbols = (found[name] / length for name in ("letters", "capitals", "symbols"))
    words, stops = found["gaps"] + 1, found["stops"]
    lines = text.split("\n")
    repeated = 1 - len(set(lines)) / len(lines)

    def vote(good: bool, bad: bool) -> str:
        return BAD if bad else GOOD if good else NONE

    return "".join((
        vote(symbols < 0.001, symbols > 0.02),
        vote(letters > 0.7, letters < 0.55),
        vote(capitals < 0.06, capitals > 0.2),
        vote(3 <= words / (1 + stops) <= 30, stops > 0.05 * length or stops < words / 60),
        vote(len(lines) > 2 and repeated == 0, repeated > 0.3),
        vote(4 <= length / words <= 9, not 3 <= length / words <= 14),
    ))


def vote_chances(patterns: dict[str, int], turns: int = 100) -> tuple[dict[str, float], np.ndarray]:
    """The chance that each pattern of votes marks a good text, and each rule's accuracy where it votes.

    ``patterns`` counts texts by their votes, a character per rule. Given the
    truth, rules are taken as independent, each with its own rates of votes on
    good and on bad texts: a rule that nearly always votes good says little by
    it, and much when it votes bad. At first, a text is taken as bad if any rule
    says so.
    """
    names = sorted(patterns)
    if not names:
        return {}, np.zeros(0)
    votes = np.array([[(BAD, NONE, GOOD).index(v) for v in name] for name in names])
    cast = votes[:, :, None] == np.arange(3)  # pattern, rule, vote
    counts = np.array([patterns[name] for name in names], float)
    chance = np.where((votes == 0).any(axis=1), 0.2, 0.9)
    for _ in range(turns):
        classes = np.stack([1 - chance, chance]) * counts
        rates = np.einsum("yp,pjv->yjv", classes, cast) + 1
        rates /= rates.sum(axis=2, keepdims=True)
        logs = np.einsum("yjv,pjv->yp", np.log(rates), cast) + np.log(classes.sum(axis=1) + 1)[:, None]
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    right = np.where(votes == 2, chance[:, None], 1 - chance[:, None]) * (votes != 1)
    return dict(zip(names, chance.tolist())), (counts @ right) / np.maximum(counts @ (votes != 1), 1e-9)


def score_quality(docs: DataFrame, sample_docs: int = 10_000, least: float = 0.3) -> DataFrame:
    """``doc_id``, ``votes``, ``vote_score``, ``score`` (0 to 1) and ``kept`` (score from ``least`` on) of every row.

    The rules' accuracies come from all documents, the scorer from about
    ``sample_docs`` of them, chosen by a hash of ``doc_id``. Null and empty texts
    score 0 and go. Repeated rows get equal results; an empty table gives none.
    Other columns are not looked at.
    """
    docs = docs.select("doc_id", "text")
    filled = docs.where("text != ''")
    voted = map_slices(filled.select("text"), lambda rows: {"votes": [votes_on(text) for text in rows["text"]]}, "votes string")
    patterns = {row.votes: row["count"] for row in voted.groupBy("votes").count().collect()}  # 3 to the rules at most
    chances, _ = vote_chances(patterns)
    if not chances:
        return docs.select(
            "doc_id", F.lit("").alias("votes"), F.lit(0.0).alias("vote_score"), F.lit(0.0).alias("score"),
            F.lit(False).alias("kept"),
        )

    def label(rows: dict[str, list]) -> dict[str, list]:
        good = [chances[votes_on(text)] for text in rows["text"]]
        return {"text": rows["text"], "weights": [[1 - chance, chance] for chance in good]}

    sample = sample_rows(filled, sample_docs).select("text")
    examples = stored(map_slices(sample, label, "text string, weights array<double>"), "quality-examples")
    profiles, _ = class_profiles(examples, 2)
    ratio = np.log((profiles[1] + 1e-5) / (profiles[0] + 1e-5))
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def mean_ratio(text: str) -> float:
        return float(shared.value[hashed_ngrams(text)].mean())

    def weigh(rows: dict[str, list]) -> dict[str, list]:
        return {"x": [mean_ratio(text) for text in rows["text"]], "y": [weights[1] for weights in rows["weights"]]}

    pairs = np.array([tuple(row) for row in map_slices(examples, weigh, "x double, y double").collect()]).reshape(-1, 2)
    curve = fit_probability(pairs[:, 0], pairs[:, 1])

    def score(rows: dict[str, list]) -> dict[str, list]:
        votes = [votes_on(text) for text in rows["text"]]
        chance = [chances[v] if text else 0.0 for text, v in zip(rows["text"], votes)]
        scores = [probability(mean_ratio(text), curve) if text else 0.0 for text in rows["text"]]
        kept = [bool(text) and s >= least for text, s in zip(rows["text"], scores)]
        return {"doc_id": rows["doc_id"], "votes": votes, "vote_score": chance, "score": scores, "kept": kept}

    return map_slices(docs, score, "doc_id long, votes string, vote_score double, score double, kept boolean")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned without labels."""
    return score_quality(documents(spark, folder))
