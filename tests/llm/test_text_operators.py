"""The text operators on small made-up rows, odd ones included, against plain recounts, round trips and planted cases."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlake.llm import (
    boilerplate,
    decontamination,
    language,
    mixing,
    quality,
    quotations,
    repetition,
    simhash,
    token_planes,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, bits string, tokens string, score string, text_hash string"
ENGLISH = "the cat and the dog went over to the house with that other one of them when it was this late again".split()
GERMAN = "der hund und die katze gingen nicht zum haus weil es schon spät war und sie müde wurden für heute".split()


def rows(n: int = 60):
    """Made-up documents in two languages, with nulls, an empty, a very long and a repeated text, and clashing columns."""
    draw = random.Random(1)
    made = []
    for k in range(n):
        words = GERMAN if k % 3 == 0 else ENGLISH
        text = " ".join(draw.choice(words) + draw.choice(["", "", "s", "x"]) for _ in range(40 + k))
        made.append((k, text, "de" if k % 3 == 0 else "en", f"s{k % 4}"))
    made += [(n, None, None, None), (n + 1, "", "en", "s0"), (n + 2, "1234 !?", "en", None), (n + 3, made[5][1], "en", "s1"),
             (n + 4, " ".join(draw.choice(ENGLISH) for _ in range(50_000)), "en", "s2"), (None, "no id here at all", "en", "s3")]
    return [(*row, "b", "t", "s", "h") for row in made]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_repeats(words, least):
    windows = {}
    for k in range(len(words) - least + 1):
        windows.setdefault(tuple(words[k : k + least]), []).append(k)
    return len({p for places in windows.values() if len(places) > 1 for k in places for p in range(k, k + least)})


def test_repeated_words_equal_a_count_of_windows():
    draw = random.Random(2)
    for size in (0, 3, 9, 60, 400):
        for letters in ("ab", "abcdefgh"):
            words = [draw.choice(letters).encode() for _ in range(size)]
            assert repetition.repeated_words(words, 4)[0] == brute_repeats(words, 4)
    assert repetition.repeated_words([b"a"] * 10, 4) == (10, 9)


def test_repetition_of_odd_rows(docs, none):
    found = {r.doc_id: r for r in repetition.repetition_rules(docs).collect()}
    assert found[60].base_failed and found[61].n_words == 0 and found[0].kept
    assert repetition.repetition_rules(none).count() == 0


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, docs, none):
    draw = random.Random(3)
    values = [draw.getrandbits(64) for _ in range(60)]
    values += [v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for v in values[:30]] + [0, 7, 56]
    values = np.array(sorted(set(values)), np.uint64)
    groups = [set(map(int, g)) for g in simhash.linked_groups(values, 3)]
    near = {(a, b) for a in range(len(values)) for b in range(a) if (int(values[a]) ^ int(values[b])).bit_count() <= 3}
    assert near and all(any({a, b} <= g for g in groups) for a, b in near)
    assert all(any((max(a, b), min(a, b)) in near for b in g if b != a) for g in groups for a in g)
    frame = spark.createDataFrame([(int(v.view(np.int64)), k) for k, v in enumerate(values)], "bits long, representative long")
    linked = {tuple(r) for r in simhash.near_links(frame, 3).collect()}
    assert {x for pair in linked for x in pair} == {x for pair in near for x in pair}
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[63].component_id == 5 and found[60].fingerprint == "0" * 16 and found[60].component_id == 60
    assert found[61].component_id == 60
    assert simhash.fingerprint("One two", 3) == np.uint64(xxhash.xxh64_intdigest(b"one two", 42)).view(np.int64)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {63, 61}.isdisjoint(r.doc_id for r in kept.collect())
    assert simhash.near_duplicates(none).count() == 0 and simhash.without_near_duplicates(none).count() == 0


def test_full_nodes_are_dealt_again_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "FULL_NODE", 20)
    draw = random.Random(8)
    values = {draw.getrandbits(48) << 16 | 7 for _ in range(60)} | {draw.getrandbits(48) | 5 << 48 for _ in range(60)}
    for value in list(values):
        values.add(value ^ sum(1 << bit for bit in draw.sample(range(64), 3)))
    frame = spark.createDataFrame([(v - (1 << 64) * (v >> 63), k) for k, v in enumerate(sorted(values))], "bits long, representative long")
    near = {k for a, v in enumerate(sorted(values)) for b, w in enumerate(sorted(values)) if a < b and (v ^ w).bit_count() <= 3 for k in (a, b)}
    assert {x for pair in simhash.near_links(frame, 3).collect() for x in pair} == near and len(near) >= 240


def test_near_duplicates_are_dropped_by_id_and_text(spark):
    words = ["one two three four five six", "seven eight nine ten eleven twelve", "red green blue white black pink"]
    # Made-up documents: id 1 has two texts, the second a copy of id 0; everything is loaded twice.
    made = [(0, words[0], "a"), (1, words[1], "b"), (1, words[0], "c"), (None, words[2], "d")] * 2
    frame = spark.createDataFrame(made, "doc_id long, text string, _row string")
    kept = simhash.without_near_duplicates(frame.withColumnRenamed("_row", "source"))
    assert sorted(r.source for r in kept.collect()) == ["a", "b", "d"]


def test_language_of_odd_rows(spark, docs, none):
    model = language.fit_languages(docs)
    found = {r.doc_id: r for r in language.identify(docs.select("doc_id", "text"), model).collect()}
    assert sum(found[k].lang_pred == ("de" if k % 3 == 0 else "en") for k in range(60)) >= 58
    assert {found[k].lang_pred for k in (60, 61, 62)} == {"und"}
    odd = ["½ ² 12", "мы идем гулять", "今天我们去公园", "qxz vkj"]  # made up: no letter, and languages that nobody taught
    judged = language.identify(spark.createDataFrame([(k, t) for k, t in enumerate(odd)], "doc_id long, text string"), model)
    assert [r.lang_pred in ("de", "en") for r in judged.orderBy("doc_id").collect()] == [False, True, True, True]
    kept = language.with_language(docs)
    assert kept.columns == docs.columns and {r.score for r in kept.collect()} == {"s"}
    assert language.with_language(none).count() == 0
    assert language.codewords(12).shape[0] == 12 and language.codewords(1).shape == (1, 0)


def test_texts_in_no_known_language_go(spark):
    draw = random.Random(5)
    french = "le chat et la maison sont dans une rue avec des arbres qui ne sont pas très grands mais beaux".split()
    spanish = "el gato y la casa están en una calle con los árboles que no son muy grandes pero sí hermosos".split()
    words = {"en": ENGLISH, "de": GERMAN, "fr": french, "es": spanish}
    made = [(k, " ".join(draw.choice(words[lang]) for _ in range(80)), lang) for k, lang in enumerate([*words] * 150)]
    # Made up for the test: random letters and a language without labels.
    odd = ["".join(draw.choice("bcdfghjklmnpqrstvwxz ") for _ in range(400)), "мы сегодня идем гулять в парк " * 14]
    made += [(1000 + k, text, None) for k, text in enumerate(odd)] + [(2000, "12 34", "en")]
    made += [(600, f"{made[0][1]} {made[2][1]}", "en")]  # half English, half French
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.with_language(frame).collect()} == set(range(601))
    unlabelled = frame.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in language.with_language(unlabelled).collect()} == {*range(601), 1000, 1001}


def test_benchmark_windows_equal_a_search_of_all_places(spark, docs, none):
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    items = [(1, " ".join(texts[7].upper().split()[5:25])), (1, texts[8][:60]), (2, "late again"), (3, None), (None, ""), (4, "zzz")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    windows = [(str(i), w[k : k + 10]) for i, t in items if (w := decontamination.words_of(t)) for k in range(max(1, len(w) - 9))]
    for doc_id, text in texts.items():
        words, hit, owners = decontamination.words_of(text), set(), set()
        if len(words) < 1000:
            for item, window in windows:
                for k in range(len(words) - len(window) + 1):
                    if words[k : k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        owners.add(item)
            assert (found[doc_id].n_words, found[doc_id].n_hit, found[doc_id].items) == (len(words), len(hit), sorted(owners))
    assert found[7].contaminated and not found[60].contaminated
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and 7 not in {r.doc_id for r in kept.collect()}
    assert decontamination.benchmark_hits(none, benchmark).count() == 0


def test_token_files_give_back_the_ids(spark, docs, none, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_planes.write_token_planes(docs, path, f"{scratch}/ids")
    found = token_planes.read_token_planes(spark, f"{scratch}/ids").orderBy("start").collect()
    direct, start = Tokenizer.from_file(path), 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert [r.doc_id for r in found] == sorted(texts, key=lambda k: -1 if k is None else k)
    for row in found:
        assert row.start == start and row.ids == [*direct.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        start += row.n_tokens
    ids = np.arange(100, dtype="<u4") * 70_001
    for bits in (1, 8):
        assert (token_planes.from_planes(token_planes.to_planes(ids, bits), 100, bits) == ids).all()
    token_planes.write_token_planes(none, path, f"{scratch}/none")
    assert token_planes.token_checksums(spark, f"{scratch}/none").count() == 0


def test_common_words_are_encoded_once(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(token_planes, "KNOWN_WORDS", 40)
    encoder, direct, learned = token_planes.WordEncoder(path), Tokenizer.from_file(path), []
    keep = encoder._keep
    monkeypatch.setattr(encoder, "_keep", lambda words, *ids: (learned.extend(words), keep(words, *ids)))
    common = ["The ship's late (again), isn't it?!", "caf\u00e9, \u0130zmir 42.", "<|endoftext|> The end.", " \t", None]
    for k in range(5):
        rare = [" ".join(chr(97 + k) + chr(97 + i % 26) + "q" * (1 + i // 26) for i in range(50))]  # made up for the test
        for texts in (common, rare):
            for text, ids in zip(texts, encoder.encode(texts)):
                assert ids.tolist() == direct.encode(text or "", add_special_tokens=False).ids
    assert len(learned) == len(set(learned)) > 250


def test_mixing_meets_its_targets(docs, none):
    # The very long text is the only prose; its source can't meet its own target and that of prose at once.
    even = docs.where("doc_id is null or doc_id != 64")
    found = mixing.mixing_rates(even).collect()
    sums = {}
    for row in found:
        sums[row.source or ""] = [a + b for a, b in zip(sums.get(row.source or "", (0, 0)), (row.tokens, row.tokens * row.mix_rate))]
    wanted = {k: before**0.5 for k, (before, _) in sums.items()}
    total, whole = sum(after for _, after in sums.values()), sum(wanted.values())
    assert all(abs(after / total - wanted[k] / whole) < 0.02 for k, (_, after) in sums.items())
    assert all(0 <= row.mix_rate and row.copies - row.mix_rate < 1 and row.mix_rate - row.copies < 1 for row in found)
    assert len(found) == even.count() and abs(total / sum(before for before, _ in sums.values()) - 1) < 0.01
    kept = mixing.mixed_documents(docs)
    assert kept.columns == docs.columns and {r.tokens for r in kept.collect()} <= {"t"}
    assert mixing.mixing_rates(none).count() == 0


def test_tokens_of_texts_without_spaces_are_characters(spark):
    made = [(0, "今天我们去公园" * 100), (1, " \n\n\t"), (2, "two words"), (3, None), (4, "")]
    frame = spark.createDataFrame(made, "doc_id long, text string").select("doc_id", mixing.token_count(F.col("text")).alias("n"))
    assert [r.n for r in frame.orderBy("doc_id").collect()] == [700, 0, 2, 0, 0]


def test_a_small_source_costs_the_others_no_documents(spark):
    made = [(k, f"{k} " + "word " * 50, "en", "small" if k < 4 else "large") for k in range(2000)]
    frame = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    found = mixing.mixing_rates(frame).collect()
    assert all(2 <= row.copies <= mixing.MOST_COPIES for row in found if row.source == "small")
    tokens = sum(row.tokens for row in found)
    assert abs(sum(row.tokens * row.mix_rate for row in found) / tokens - 1) < 0.01  # the others take over what is cut off
    assert sum(row.copies > 0 for row in found if row.source == "large") > 1800
    mixed = mixing.mixed_documents(frame)
    assert mixed.columns == frame.columns and mixed.count() == sum(row.copies for row in found)
    assert abs(mixing.mixed_documents(frame, budget=52 * 1000).count() - 1000) < 100


def test_lines_of_many_sites_go(spark, none):
    notice = "All rights reserved by the makers of this page."
    made = [(k, f"Own line number {k} of this page\n{notice}\nshort\n", None, f"s{k}") for k in range(12)]
    made += [(20 + k, f"{notice[::-1]}\nanother line", None, "s1") for k in range(30)] + [(90, None, None, None), (91, notice.upper(), None, "s1")]
    frame = spark.createDataFrame([(*row, "", "", "", "") for row in made], SCHEMA)
    found = {r.doc_id: r for r in boilerplate.without_shared_lines(frame).collect()}
    assert found[3].text == "Own line number 3 of this page\nshort\n" and found[3].n_removed == 1
    assert found[20].n_removed == 0 and found[90].text is None and found[91].text == ""
    assert boilerplate.without_shared_lines(none).count() == 0


def test_shared_lines_equal_a_count_of_their_sites(spark):
    # Made-up pages: line k is on k sites, in a long and a short form, and one long text repeats a line.
    made = [(s, "\n".join([f"A line on {k} of all the sites" for k in range(s + 1, 51)] + [f"On {k}." for k in range(s + 1, 51)]), f"s{s}") for s in range(50)]
    made.append((99, "Only here, again and again\n" * 20_000, "s0"))
    frame = spark.createDataFrame(made, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in boilerplate.without_shared_lines(frame).collect()}
    assert found[0].split("\n") == [f"A line on {k} of all the sites" for k in range(1, 10)] + [f"On {k}." for k in range(1, 30)]
    assert found[99] == made[-1][1]


def test_replies_are_ordered_by_their_quotes(spark):
    # Made-up messages whose ids don't follow their order.
    made = [(1, 30, "user", "How are you?\nTell me"), (1, 10, "assistant", "Fine.\n> How are you?\n> Tell me"),
            (1, 20, "user", "Good.\n> Fine.\n>> How are you?"), (1, 40, "user", None), (2, 5, "user", "Mine\n> Fine."),
            (3, 1, "user", "a\n> b"), (3, 2, "user", "b\n> a"), (None, None, None, "")]
    frame = spark.createDataFrame(made, "conversation long, message long, role string, text string")
    found = {(r.conversation, r.message): r for r in quotations.reply_order(frame).collect()}
    assert [found[1, m].position for m in (30, 10, 20, 40)] == [0, 1, 2, 0]
    assert found[1, 20].reply_to == 10 and found[1, 20].text == "Good." and found[2, 5].reply_to is None
    assert found[3, 1].reply_to is None and len(found) == len(made)
    assert quotations.reply_order(frame.limit(0)).count() == 0


def test_replies_to_repeated_lines_keep_their_order(spark):
    # Made-up conversations, whose turns quote the two before them, under ids in both orders.
    talks = [["Why?", "So.", "Continue", "More.", "Continue", "The end."], ["Yes", "Yes", "No", "Thanks\nYes", "Yes", "Bye"]]
    made = []
    for k, turns in enumerate(talks * 2):
        for turn, text in enumerate(turns):
            for back in (1, 2):
                if turn >= back:
                    text += "".join(f"\n{'>' * back} {line}" for line in turns[turn - back].split("\n"))
            made.append((k, turn if k < 2 else 9 - turn, "user", text))
    # A circle of equal exchanges, with a reply to it.
    made += [(9, 1, "user", "a\n> b"), (9, 2, "user", "b\n> a"), (9, 3, "user", "c\n> b\n>> a")]
    frame = spark.createDataFrame(made, "conversation long, message long, role string, text string")
    found = {(r.conversation, r.message): r for r in quotations.reply_order(frame).collect()}
    for k in range(4):
        ids = [turn if k < 2 else 9 - turn for turn in range(6)]
        assert [found[k, m].position for m in ids] == list(range(6))
        assert [found[k, m].reply_to for m in ids] == [None, *ids[:-1]]
    assert [(found[9, m].reply_to, found[9, m].position) for m in (1, 2, 3)] == [(None, 0), (1, 1), (2, 2)]


def test_toxic_and_poor_texts_are_told_apart(spark, docs, none):
    draw = random.Random(4)
    insults = ["blockhead", "numbskull", "halfwit"]  # stand-ins, made up for the test
    made = []
    for k in range(400):
        words = [draw.choice(ENGLISH) + draw.choice("abcdefg") for _ in range(40)]
        if k % 4 == 0:
            words[::8] = [draw.choice(insults) for _ in words[::8]]
        made.append((k, " ".join(words), int(k % 4 == 0)))
    model = toxicity.fit_toxicity(spark.createDataFrame(made[:300], "doc_id long, text string, toxic int"))
    right = [(model.score(text) >= 0.3) == bool(toxic) for _, text, toxic in made[300:]]
    assert sum(right) >= 95
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.score_toxicity(none, model).count() == 0
    judged = {r.doc_id: r for r in quality.score_quality(docs).collect()}
    assert judged[60].score == 0 and len(judged) == docs.count() and quality.score_quality(none).count() == 0
    chances, accuracy = quality.vote_chances({"+++": 80, "---": 15, "-++": 3, "+-0": 2})
    assert chances["+++"] > 0.9 > 0.1 > chances["---"] and (accuracy > 0.8).all()


def test_pipeline_runs_through(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "a passage that no document here has")], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet"
    )
    found = corpus_pipeline.run(spark, scratch).collect()
    assert found and {"doc_id", "start", "n_tokens"} <= set(found[0].asDict())
