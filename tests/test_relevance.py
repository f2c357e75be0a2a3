"""Keyword search over messages against scoring every message for every query."""

import math
from collections import Counter, defaultdict

import brute
import pytest
from landed_tables import data_dir

from chatpulse.operators import relevance
from chatpulse.plans.search import searched_messages
from chatpulse.sources.tables import read_table
from chatpulse.streaming.indexing import documents


@pytest.mark.parametrize("scale, block", [("odd", 20_000), ("sf0.01", 50)])
def test_most_relevant_messages(spark, scale, block, monkeypatch):
    monkeypatch.setattr(relevance, "QUERY_BLOCK", block)
    folder = data_dir(scale)
    docs = [(r, brute.clean(r.input_text).split()) for r in documents(read_table(spark, folder, "result_records")).collect()]
    docs = [(r, Counter(words), len(words)) for r, words in docs if words]
    mean = sum(n for *_, n in docs) / len(docs)
    held = defaultdict(list)
    for i, (_, words, _) in enumerate(docs):
        for w in words:
            held[w].append(i)
    queries = {brute.clean(r.query) for r in read_table(spark, folder, "search_pages").select("query").collect()} - {"", None}
    expected = {}
    for query in queries:
        scores = Counter()
        for w in set(query.split()):
            rarity = math.log(1 + (len(docs) - len(held[w]) + 0.5) / (len(held[w]) + 0.5))
            for i in held[w]:
                times = docs[i][1][w]
                scores[i] += rarity * times / (times + 1.2 * (0.25 + 0.75 * docs[i][2] / mean))
        best = sorted((-round(s, 6), docs[i][0].message_id) for i, s in scores.items())[:10]
        expected |= {(query, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    found = searched_messages(spark, folder).collect()
    assert {(r.query, r["rank"]): r.message_id for r in found} == {key: i for key, (i, _) in expected.items()} and expected
    assert all(r.score == pytest.approx(expected[r.query, r["rank"]][1], abs=2e-6) for r in found)
    texts = {r.message_id: (r.input_text, r.sentiment) for r, *_ in docs}
    assert all(texts[r.message_id] == (r.input_text, r.sentiment) for r in found)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([("a", "!!"), ("b", None)], "message_id string, input_text string")
    queries = spark.createDataFrame([("Word",), (None,), ("?",)], "query string")
    assert relevance.most_relevant(spark, docs, queries).isEmpty()
    assert relevance.most_relevant(spark, docs, queries.limit(0)).isEmpty()
