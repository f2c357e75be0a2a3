"""Quality rules, classifier and language scores."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chatpulse.llm import class_model, quality_classifier, rule_votes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words, lines, seen, repeated = WORD.findall(text or ""), [], set(), set()
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    for i in range(len(words) - 4):
        if windows[tuple(words[i:i + 5])] > 1:
            repeated.update(range(i, i + 5))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_rule_measures_and_verdicts(spark, docs):
    found = rule_votes.judged(spark, docs).select("row.doc_id", "row.text", *rule_votes.MEASURES, "base_failed", "kept").collect()
    assert len(found) == docs.count() and all(tuple(r)[2:8] == measures(r.text) for r in found)
    assert not any(r.kept for r in found if r.base_failed or (r.text or "").startswith("$$$"))
    assert all(r.kept for r in found if not r.base_failed and r.text.isascii() and r.text[0].isalpha())
    left = rule_votes.good_documents(spark, docs)
    assert left.schema.names == docs.schema.names and left.count() == sum(r.kept for r in found)


@pytest.fixture(scope="module")
def corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_classifier_on_held_out_labels(spark, corpus):
    docs, labels = corpus
    scored = quality_classifier.scored_documents(spark, docs, labels).join(labels, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)
    good, bad = ([r.score for r in scored if r.held_out and r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.95 * len(good) * len(bad)


def test_long_words_count_in_full():
    """A run of made-up junk weighs as much as all the subwords in it."""
    junk = "".join(chr(33 + i * i % 89) for i in range(70_000))
    texts = ["some plain words " * 5 + junk, "一二三四五六七八九十" * 4 + " end", "naïve 😀été " + "一é😀x" * 20_000, "short"]
    weights = np.random.default_rng(1).normal(0.3, 1, quality_classifier.BUCKETS)
    for text, score in zip(texts, next(quality_classifier.QualityModel(weights, 0.1).scores(iter([pd.Series(texts)])))):
        framed = [f"<{w}>" for w in WORD.findall(text)]
        runs = framed + [w[i:i + n] for w in framed for n in (3, 4, 5) for i in range(len(w) - n + 1)]
        expected = Counter(zlib.crc32(r.encode()) % quality_classifier.BUCKETS for r in runs)
        assert score == pytest.approx(1 / (1 + math.exp(-weights[[*expected.elements()]].mean() - 0.1)))
        found = quality_classifier.bag_of(text).reshape(2, -1)
        assert dict(found.T.tolist()) == expected


def test_classifier_without_labels_or_texts(spark, docs, no_docs):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert {r.score for r in quality_classifier.scored_documents(spark, docs, labels).collect()} == {0.5}
    assert quality_classifier.scored_documents(spark, no_docs, labels).isEmpty()


def test_language_scores(spark, corpus, docs, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT_WORDS", 2000)  # so that rare words take the join
    for table in (corpus[0], docs):
        rows = table.select("doc_id", "text").collect()
        words = [[*WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in r.text or "")), None] for r in rows]
        held = [zlib.crc32(("" if r.doc_id is None else str(r.doc_id)).encode()) % 7 == 2 for r in rows]
        counts = Counter(w for own, out in zip(words, held) if not out for w in own)
        total, distinct = sum(counts.values()), len(counts)
        expected = sorted((str(r.doc_id), out, len(own), sum(w in counts for w in own), total,
                           round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), 4))
                          for r, own, out in zip(rows, words, held))
        found = class_model.scored_texts(spark, table).collect()
        assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens) for r in found) == [e[:5] for e in expected]
        assert sum(r.base_score for r in found) == pytest.approx(sum(e[5] for e in expected), abs=0.01)
        if table is corpus[0]:
            assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)


def test_words_beyond_the_most_frequent_are_clustered(spark, monkeypatch):
    """Made-up nouns and verbs take turns.  Their endings tell nothing, their neighbours all."""
    monkeypatch.setattr(class_model, "SINGLE_WORDS", 60)
    monkeypatch.setattr(class_model, "ITEMS", 60 + class_model.ENDINGS + 1)
    monkeypatch.setattr(class_model, "END", 60 + class_model.ENDINGS)
    monkeypatch.setattr(class_model, "FREQUENT_WORDS", 100)  # so that most classes take the join
    chance = random.Random(4)
    kinds = [[f"{kind}{i}xyz" for i in range(300)] for kind in "nv"]
    shares = [1 / (i + 10) for i in range(300)]
    rows = [(i, " ".join(chance.choices(kinds[j % 2], shares)[0] for j in range(40))) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    counts = class_model.word_counts(table, "text")
    classes = class_model.word_classes(spark, counts, table, "text")[0].collect()
    found = Counter((r["class"], r.word[0]) for r in classes if r.n >= class_model.LEAST_COUNT)
    assert found.total() > 500
    assert sum(min(found[c, "n"], found[c, "v"]) for c in range(class_model.CLASSES)) < 0.05 * found.total()
    gains = [r.score - r.base_score for r in class_model.scored_texts(spark, table).collect() if r.held_out]
    assert sum(gains) / len(gains) > 40 * math.log10(2) / 2  # half of what knowing the kind is worth


def test_scores_follow_from_classes_and_counts(spark, docs, monkeypatch):
    """The chance of each class after the last, times that of the word in its class."""
    monkeypatch.setattr(class_model, "FREQUENT_WORDS", 7)  # so that most words take the join
    table = docs.where("length(text) < 100000 or text is null")
    own = [[w.encode() for w in WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in r.text or ""))] for r in table.collect()]
    counts = Counter(w for words in own for w in words)
    words, _, pairs = class_model.word_classes(spark, class_model.word_counts(table, "text"), table, "text")
    of = {r.word.encode(): r["class"] for r in words.collect()}
    assert {r.word.encode(): r.n for r in words.collect()} == counts
    last = class_model.CLASSES - 1
    follows, within = np.zeros((last + 1, last + 1)), Counter(of.values()) + Counter([last])
    for text in own:
        path = [last, *(of[w] for w in text), last]
        for a, b in zip(path, path[1:]):
            follows[a, b] += 1
    assert (pairs == follows).all()
    totals = pairs.sum(axis=0)
    share = (totals + 1) / (totals.sum() + last + 1)
    expected = []
    for text in own:
        score, before = 0, last
        for word in [*text, None]:
            now, n = (of[word], counts[word]) if word else (last, len(own))
            score += math.log10((pairs[before, now] + 5 * share[now]) / (pairs[before].sum() + 5))
            score += math.log10((n + 1) / (totals[now] + within[now] + 1))
            before = now
        expected.append(score)
    found = class_model.scored_texts(spark, table, held_out=F.lit(False)).collect()
    assert sorted(r.score for r in found) == pytest.approx(sorted(expected))


def test_moves_make_texts_more_likely():
    """Against the likelihood of all texts with the word in each class."""
    chance = np.random.default_rng(2)
    kinds = chance.integers(0, 5, 300)   # words of a kind stand beside the same words
    pairs = chance.poisson(chance.gamma(1, 1, (5, 5))[kinds][:, kinds]).astype(float)
    of = np.where(chance.random(300) < 0.7, kinds, chance.integers(0, 5, 300))
    of[-1] = 5

    def table(of):
        one = np.eye(6)[of]
        return one.T @ pairs @ one

    def likelihood(of):
        t = table(of)
        return sum(sign * (x * np.log(np.maximum(x, 1))).sum() for sign, x in ((1, t), (-1, t.sum(axis=0)), (-1, t.sum(axis=1))))

    best = 0
    for word in range(100):
        near = np.concatenate([np.bincount(of, pairs[word], 6), np.bincount(of, pairs[:, word], 6)])
        beside = np.flatnonzero(near)
        new = class_model.best_classes(table(of), of[[word]], np.zeros(len(beside), int), beside, near[beside])[0]
        worth = [likelihood(np.where(np.arange(300) == word, c, of)) for c in range(5)]
        assert worth[new] >= worth[of[word]]
        best += worth[new] == max(worth)
    assert best > 95


def test_empty_tables(spark, no_docs):
    assert rule_votes.judged(spark, no_docs).isEmpty()
    assert class_model.scored_texts(spark, no_docs).isEmpty()
