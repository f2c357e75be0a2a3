"""Keyword search over many texts at once: the k most relevant documents for each of many queries.

Relevance is BM25 (Robertson and Zaragoza, "The probabilistic relevance framework: BM25 and
beyond", 2009): rare words count more, repeats count less and less, and long texts need more
of them.  Each task turns its documents into an inverted index, in batches, looks up every query
there and keeps the k best for each.  So what is shuffled follows the number of queries, not how
many documents hold a common word.  Queries are answered in blocks of bounded size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.functions.text import clean_text, words
from chatpulse.session import scratch_path, ship_package

QUERY_BLOCK = 20_000           # queries that every task knows at once
SATURATION, LENGTH_SHARE = 1.2, 0.75


@dataclass
class QueryBlock:
    """Queries by number, and each of their words with its weight and the queries that hold it."""

    numbers: dict[str, int]                   # of words
    weights: np.ndarray                       # by word
    queries: list[np.ndarray]                 # word numbers of each query
    holders: list[list[int]]                  # queries of each word
    mean_length: float

    @classmethod
    def of(cls, rows: list, documents: int, mean_length: float) -> QueryBlock:
        """From rows of a query's number and its words with the documents that hold them."""
        numbers: dict[str, int] = {}
        weights: list[float] = []
        holders: dict[int, list[int]] = defaultdict(list)
        queries = []
        for number, row in enumerate(rows):
            for w in row.terms:
                if w.word not in numbers:
                    numbers[w.word] = len(weights)
                    weights.append(float(np.log1p((documents - w.held + 0.5) / (w.held + 0.5))))
                holders[numbers[w.word]].append(number)
            queries.append(np.array([numbers[w.word] for w in row.terms]))
        return cls(numbers, np.array(weights), queries, [holders[i] for i in range(len(weights))], mean_length)

    def postings(self, texts: pd.Series) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """By word, the places of the texts that hold it, in order, and what it adds to their scores."""
        found: dict[int, tuple[list[int], list[float]]] = defaultdict(lambda: ([], []))
        for place, text in enumerate(texts):
            own = text.split(" ")
            damped = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * len(own) / self.mean_length)
            for word, times in Counter(own).items():
                number = self.numbers.get(word)
                if number is not None:
                    places, parts = found[number]
                    places.append(place)
                    parts.append(times / (times + damped))
        return {n: (np.array(places), self.weights[n] * np.array(parts)) for n, (places, parts) in found.items()}


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        return np.concatenate([above, level[np.argsort(ids[level], kind="stable")[:k - len(above)]]])
    return np.arange(len(scores))


def _ranked(block: QueryBlock, k: int):
    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            ids, postings = batch.iloc[:, 0].to_numpy(), block.postings(batch.iloc[:, 1])
            for query in {q for word in postings for q in block.holders[word]}:
                parts = [postings[w] for w in block.queries[query] if w in postings]
                places, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
                scores, own = np.round(np.bincount(at, np.concatenate([s for _, s in parts])), 6), ids[places]
                if query in kept:
                    scores, own = np.concatenate([kept[query][0], scores]), np.concatenate([kept[query][1], own])
                best = _best(scores, own, k)
                kept[query] = scores[best], own[best]
        for query, (scores, own) in kept.items():
            yield pd.DataFrame({"number": query, "id": own, "score": scores})

    return rank


def most_relevant(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "message_id",
                  text: str = "input_text", query: str = "query") -> DataFrame:
    """For each distinct cleaned text in column ``query`` of ``queries``, the k best of ``docs`` among those that
    hold one of its words: ``query``, ``rank`` from 1 (ties by key), the columns of ``docs``, ``score``."""
    ship_package(spark)
    path = scratch_path(spark, "searched-texts")
    (docs.select(key, clean_text(F.col(text)).alias("cleaned")).where("cleaned <> ''").write.parquet(path))
    texts = spark.read.parquet(path)
    asked = queries.select(clean_text(F.col(query)).alias("query")).where("query <> ''").distinct()
    terms = asked.select("query", F.explode(F.array_distinct(words("query"))).alias("word"))
    documents, mean_length = texts.agg(F.count("*"), F.avg(F.size(words("cleaned")))).first()
    held = (texts.select(F.explode(F.array_distinct(words("cleaned"))).alias("word"))
            .join(terms.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("held")))
    weighed_path = scratch_path(spark, "queries")
    (terms.join(held, "word", "left").groupBy("query")   # a query has few words
     .agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("held", F.lit(0)).alias("held")))).alias("terms"))
     .write.parquet(weighed_path))
    weighed = spark.read.parquet(weighed_path)
    blocks = -(-weighed.count() // QUERY_BLOCK)
    found = spark.createDataFrame([], f"query string, {key} string, score double")
    for number in range(blocks if documents else 0):
        rows = weighed.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == number).collect()  # about QUERY_BLOCK rows
        rank = _ranked(QueryBlock.of(rows, documents, mean_length), k)
        names = spark.createDataFrame([(i, r.query) for i, r in enumerate(rows)], "number long, query string")
        best = texts.mapInPandas(rank, "number long, id string, score double")
        found = found.unionByName(best.join(F.broadcast(names), "number").select("query", F.col("id").alias(key), "score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), key)
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return docs.join(top, key).select("query", F.col("rank").cast("int"), *docs.columns, "score")
