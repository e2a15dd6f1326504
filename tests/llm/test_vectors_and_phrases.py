"""Vector search, whitening and phrases on small made-up rows, against plain counts of the same."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import collocations, top_scores, whitening

VECTORS = "vec_id long, embedding array<float>, label int, node string, vector string, x string"


def vector_rows(n: int = 230, size: int = 6):
    """Made-up vectors with copies, ties, nulls, an infinite and a short one, and clashing columns."""
    draw = np.random.default_rng(1)
    made = [(k, draw.normal(0, 0.4, size).round(2).tolist()) for k in range(n)]
    made += [(n + k, made[10][1]) for k in range(20)] + [(n + 20, made[10][1]), (n + 20, made[10][1])]
    made += [(300, None), (301, [0.1] * (size - 1) + [None]), (302, [float("inf")] * size), (303, []), (350, [0.5, -0.25]), (None, made[3][1])]
    return [(*row, 1, "a", "b", "c") for row in made]


def complete(rows, factor):
    """Ids and whole numbers of the vectors that take part."""
    size = max(len(v) for _, v, *_ in rows if v)
    kept = [(i, v) for i, v, *_ in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    return [(i, tuple(int(np.floor(factor * float(np.float32(c)))) for c in v) + (0,) * (size - len(v))) for i, v in kept]


@pytest.mark.parametrize("block", [4, 8192])
def test_top_scores_equal_a_comparison_with_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(top_scores, "BLOCK_QUERIES", block)
    monkeypatch.setattr(top_scores, "FIRST_PARTS", 3)
    rows = vector_rows()
    found = top_scores.top_scores(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0).collect()
    vectors = sorted({(i, v) for i, v in complete(rows, 256) if i is not None})
    wanted = []
    for query, own in vectors:
        if query % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors if i != query)[:5]
            wanted += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, found)) == wanted and len(wanted) == 7 * 5


def test_top_scores_of_few_rows(spark):
    frame = spark.createDataFrame(vector_rows()[:3], VECTORS)
    found = top_scores.top_scores(frame, F.col("vec_id") == 0)
    assert sorted(r["rank"] for r in found.collect()) == [1, 2]
    assert top_scores.top_scores(frame.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("by_count", [False, True])
def test_whitened_components_equal_those_of_one_matrix(spark, by_count):
    rows = vector_rows()
    kept = [(i, np.array(v) + 1_000_000) for i, v in complete(rows, 64)]
    fit = [v for _, v in kept] if by_count else [np.array(v) for v in {tuple(v) for _, v in kept}]
    n, sums = len(fit), np.sum(fit, axis=0)
    values, axes = np.linalg.eigh(np.cov(np.array(fit, float), rowvar=False, bias=True))
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS), most_components=4, by_count=by_count).collect()
    assert len(found) == 4 * len(kept) and {r.n for r in found} == {n} and all(r.identity_error < 1e-9 for r in found)
    by_id = {(r.vec_id, r.component): r for r in found}
    for component in range(1, 5):
        axis, value = axes[:, -component], values[-component]
        signs = set()
        for vec_id, v in kept:
            row, plain = by_id[vec_id, component], (v - sums / n) @ axis / value**0.5
            assert abs(abs(row.whitened) - abs(plain)) < 1e-6 and row.deviation == int(((n * v - sums) ** 2).sum())
            assert abs(row.explained - value / values.sum()) < 1e-9
            signs.add(np.sign(row.whitened * plain) if abs(plain) > 1e-6 else 0)
        assert len(signs - {0}) == 1


def test_whitening_without_variance(spark):
    frame = spark.createDataFrame(vector_rows(), VECTORS)
    assert whitening.whiten(frame.limit(0)).count() == 0
    assert whitening.whiten(frame.where("vec_id in (10, 231, 232)")).count() == 0
    assert {r.component for r in whitening.whiten(frame.where("vec_id in (1, 2, 3)")).collect()} == {1, 2}


def test_matrices_are_added_in_one_job_however_many_tasks_there_are(spark):
    rows = spark.range(40).selectExpr("id % 3 + 1 as weight", "array(id, id * id % 7, 1) as x")
    context, before = spark.sparkContext, {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", 30)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    context.setJobGroup("matrix-products", "")
    try:
        total = whitening.products(rows, np.array([1.0, 2.0, 3.0]))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    plain = np.array([[1, k - 1, k * k % 7 - 2, -2] for k in range(40)], float)
    assert np.array_equal(total, (plain * np.array([[k % 3 + 1] for k in range(40)])).T @ plain)
    assert len(context.statusTracker().getJobIdsForGroup("matrix-products")) == 1


def test_counting_keeps_distinct_words_only():
    # Made-up text: a few words, each very often.
    text = " ".join(f"word{k % 50}" for k in range(10_000))
    rows = {"lang": ["en"] * 90, "text": [text] * 90}
    tracemalloc.start()
    try:
        (chunk,) = collocations._chunks(iter([rows]))
        assert len(chunk.pair_bins()) == 90 * 10_001 and len(chunk.words) == 51
        assert tracemalloc.get_traced_memory()[1] < 35_000_000
    finally:
        tracemalloc.stop()


def plain_collocations(rows, least, top):
    """The same phrases by direct counting."""
    counts = Counter()
    for text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", "all"] += len(words)
            counts.update((lang or "und", tuple(words[k : k + n])) for n in range(1, 5) for k in range(len(words) - n + 1))
    chosen = {key: a for key, a in counts.items() if key[1] != "all" and len(key[1]) > 1 and a >= least}
    inside = set()
    for (lang, words), longer in chosen.items():
        for n in range(2, len(words)):
            for k in range(len(words) - n + 1):
                if 100 * longer >= 80 * chosen[lang, words[k : k + n]]:
                    inside.add((lang, words[k : k + n]))
    out = {}
    for (lang, words), a in chosen.items():
        if (lang, words) not in inside:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return [
        (lang, rank + 1, phrase.decode(), -a, left, right, counts[lang, "all"], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top])
    ]


@pytest.mark.parametrize("chunk", [50, 4_000_000])
def test_phrases_equal_a_direct_count(spark, monkeypatch, chunk):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk)
    draw = random.Random(3)
    marks = [" "] * 12 + [", ", ".\n", "\t", " New York City ", "\x00 ", "\r", "É é "]  # made up, with odd characters
    rows = [("".join(draw.choice("aBcd") + draw.choice(marks) for _ in range(draw.randrange(60))), draw.choice(["en", "de", None])) for _ in range(150)]
    rows += [(None, "en"), ("", "de"), (" \n.", "fr"), ("x y " * 20_000, "long"), *rows[:3]]
    frame = spark.createDataFrame([(*row, "p", "w") for row in rows], "text string, lang string, phrase string, words string")
    for top in (2000, 7):
        found = collocations.collocations(frame, least=5, top=top).collect()
        assert sorted(map(tuple, found)) == sorted(plain_collocations(rows, 5, top)) and len(found) > 20
    assert collocations.collocations(frame.limit(0)).count() == 0
