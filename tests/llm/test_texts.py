"""Quality, toxicity, mixing and encoding of documents.  All texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexitrace.llm import mixing, piece_coding, quality_rules, queries, rule_ensemble, text_measures, toxicity

DOCS = "doc_id long, text string, source string, n_words string, row int"
ODD = [None, "", " \n\t", "a", "a b c a b c", "x\n\nx\n x\nx", "# % a&b |<>|", "Ä ß 漢 字 " * 30, "long " * 20_000]


def expected_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(frame):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices("the of a to in it".split(), k=n)) for n in range(3, 60)]
    rows = [(i, t, None, "clash", 0) for i, t in enumerate(texts)]
    found = quality_rules.judge_documents(frame(rows, DOCS)).collect()
    assert len(found) == len(texts)
    for r in found:
        measures = expected_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures
        assert r.base_failed == (measures[0] < 50 or 100 * measures[4] > 50 * measures[0])
        assert not (r.base_failed and r.kept)


def test_rules_keep_prose_and_any_order_gives_the_same_verdict(frame):
    rng = random.Random(2)
    prose = " ".join("".join(rng.choices("aeiourstln", k=rng.randrange(2, 9))) for _ in range(200))
    rows = [(0, prose, "s", "clash", 1), (1, prose.upper(), "s", None, 2), (2, prose.replace(" ", "### "), "s", None, 3), (3, None, None, None, None)]
    docs = frame(rows, DOCS)
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [rows[0]]
    rules = quality_rules.standard_rules()
    measured = quality_rules.base_measures(docs.select("doc_id", "text"))
    orders = [list(rules), list(rules)[::-1]]
    verdicts = [[tuple(r) for r in measured.orderBy("doc_id").select(quality_rules.cascade(rules, o)).collect()] for o in orders]
    assert verdicts[0] == verdicts[1]
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0


def test_windows_count_as_repeated_only_if_all_hash_bits_agree(spark):
    # Made-up hashes that differ in a single low or high bit, as those of very long texts may.
    windows = [(8 + i % 2, i) for i in range(2)] + [(2**62, 2), (2**62 + 1, 3), (7, 4), (7, 9), (7, 10)]
    df = spark.createDataFrame([(sorted(windows),)], "w array<struct<hash: long, at: int>>")
    assert df.select(text_measures._covered_words(F.col("w"))).first()[0] == 3 + 4


def test_rules_are_ordered_by_documents_that_pass_the_base_check(frame):
    prose = " ".join(map(plain_word, range(60)))
    rows = [(i, f"{prose} {i}" if i % 3 else f"{i} !!! " * 3, None, None, 0) for i in range(60)]
    slow = F.length(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3000)), lambda i: F.sha2(F.concat("text", i.cast("string")), 256)), "")) < 0
    rules = {
        "never": F.lit(False),
        "short": F.length("text") < 50,
        "slow": slow | F.col("text").endswith("1"),
        "quick": F.col("text").endswith("2"),
    }
    for _ in range(2):
        # The short documents fail the base check already, so that rule rejects nothing.
        assert quality_rules.order_rules(frame(rows, DOCS), rules) == ["quick", "slow", "never", "short"]


def plain_word(i):
    return "".join(chr(97 + i // 26**k % 26) for k in range(3))


def failed_rules(docs):
    measured = quality_rules.base_measures(docs.select("doc_id", "text"))
    rules = quality_rules.standard_rules()
    return {r.doc_id: {name for name in rules if r[name]} for r in measured.select("doc_id", *[c.alias(n) for n, c in rules.items()]).collect()}


def test_a_short_line_that_returns_does_not_reject_a_document(frame):
    text = " ".join(map(plain_word, range(80)))
    rows = [(1, f"Our title\n{text}\nOur title", None, None, 0), (2, f"{text}\n{text}\nOur title", None, None, 0)]
    assert failed_rules(frame(rows, DOCS)) == {1: set(), 2: {"repeated_lines"}}


def test_long_documents_may_repeat_their_words(frame):
    text = lambda distinct: " ".join(plain_word(i % distinct) for i in range(40_000))
    rows = [(1, text(3000), None, None, 0), (2, text(1000), None, None, 0)]
    assert failed_rules(frame(rows, DOCS)) == {1: set(), 2: {"few_distinct_words"}}


def test_toxicity_finds_the_sentence(frame):
    rng = random.Random(4)
    sentence = lambda: " ".join("".join(rng.choices("aeioursn", k=6)) for _ in range(8))
    texts = [". ".join(sentence() for _ in range(6)) for _ in range(300)]
    texts = [t + (". you blorken zark" if i % 5 == 0 else "") for i, t in enumerate(texts)]
    model = toxicity.fit(texts, [int(i % 5 == 0) for i in range(300)])
    score, sentences = model.score("Good words here. What a Blorken it is! Fine.")
    assert score > 0.5 and [(a, b) for a, b, _ in sentences] == [(16, 38)]
    docs = frame([(1, "a blorken", "s", "c", 1), (2, None, "s", "c", 1), (3, "", None, None, None)], DOCS)
    scores = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert scores[1].predicted == 1 and scores[2].score == scores[3].score < 0.3
    assert sorted(r.doc_id for r in toxicity.drop_toxic(docs, model).collect()) == [2, 3]
    assert toxicity.fit([], []).score("any")[0] == 0


def held_out_accuracy(spark, scored, data_dir, label):
    rows = scored.where("held_out").join(queries.table(spark, data_dir, "labels"), "doc_id").where(F.col(label).isNotNull())
    return rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_held_out_accuracy(spark, data_root):
    for query, label in ((queries.document_toxicity, "toxic"), (queries.quality_classifier, "quality")):
        assert held_out_accuracy(spark, query(spark, f"{data_root}/sf0.1"), f"{data_root}/sf0.1", label) > 0.95


def test_tree_paths():
    text = "Tree 0 (weight 1.0):\n  If (feature 0 <= 1.5)\n   Predict: 0.0\n  Else (feature 0 > 1.5)\n   If (feature 1 <= 2.0)\n    Predict: 1.0"
    paths = rule_ensemble.tree_paths(text, ["a", "b"])
    assert paths == [(("a", "<=", 1.5),), (("a", ">", 1.5),), (("a", ">", 1.5), ("b", "<=", 2.0))]


def test_mixing_meets_the_weights_and_repeats_exactly(frame):
    rows = [(i, "ten chars!", "big" if i % 4 else "small", "c", i) for i in range(8000)] + [(9000, None, None, None, None)]
    docs = frame(rows, DOCS)
    first = mixing.mix_sources(docs, {"big": 1, "small": 1})
    counts = {r.source: r["count"] for r in first.groupBy("source").count().collect()}
    assert first.columns == docs.columns and abs(counts["big"] - 4000) < 250 and abs(counts["small"] - 4000) < 250
    again = mixing.mix_sources(docs.repartition(5), {"big": 1, "small": 1})
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_poisson_steps(spark):
    steps = spark.range(1).select(mixing.poisson_steps(F.lit(2.0))).first()[0]
    assert steps[:3] == pytest.approx([0.1353353, 0.4060058, 0.6766764]) and steps[-1] == pytest.approx(1)


def test_chunked_encoding_equals_the_library(frame):
    rng = random.Random(6)
    parts = ["the", "ing", " ", "  ", "漢", "é", "\n", "1", "!!", "x" * 9, "ß", " of"]
    texts = [None, "", " "] + ["".join(rng.choices(parts, k=n)) for n in (1, 5, 300, 400, 900)]
    texts += [texts[-1], "漢字かな" * 120, "word " * 80 + "漢字" * 90 + " end" * 50]
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = frame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    coded = piece_coding.encode_documents(docs, model_file, giant_chars=200, chunk_chars=50)
    found = {r.doc_id: r for r in coded.select("doc_id", "tokens", piece_coding.decoded(F.col("tokens"), model_file).alias("text")).collect()}
    with open(model_file, "rb") as stream:
        library = piece_coding.load_model(stream.read()).library
    for i, text in enumerate(texts):
        assert found[i].tokens == library.encode(text or "") and found[i].text == (text or "")
