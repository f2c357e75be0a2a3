"""Vocabularies and id encoding.

Two vocabularies exist:

* the capped one (``fit_capped_vocabulary``): cleaned words ranked by frequency, ties by
  first appearance in (row id, position) order, ids from 1, id 0 reserved for padding;
* the full one (``fit_full_vocabulary``): every experimental token ranked by frequency,
  ties by code point, ids from 0, no cap.

Encoding against a capped vocabulary is a map-only, Arrow-batched dictionary lookup
(the dictionary is bounded by the cap).  Encoding against the unbounded full vocabulary
is a join: the most frequent ``hot_size`` tokens are looked up in a broadcast table and
the long tail in a shuffled one, so no join key can hold more than 1/hot_size of the token
occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.functions.text import words
from chatpulse.operators.ranking import global_rank
from chatpulse.session import ship_package
from chatpulse.sources.batches import append_once


def word_occurrences(df: DataFrame, id_col: str, cleaned_col: str) -> DataFrame:
    """One row per word of cleaned text: (id, position, token)."""
    return (df.select(F.col(id_col), F.posexplode(words(F.col(cleaned_col))).alias("position", "token"))
              .where(F.col("token") != ""))


def word_statistics(df: DataFrame, id_col: str, cleaned_col: str) -> DataFrame:
    """(token, freq, first_seen): occurrences and first place, as (row_id, position), of each word.

    Counting uses partial aggregation, so hot words never gather in one task."""
    return word_occurrences(df, id_col, cleaned_col).groupBy("token").agg(
        F.count(F.lit(1)).alias("freq"),
        F.min(F.struct(F.col(id_col).alias("row_id"), F.col("position"))).alias("first_seen"))


def ranked_vocabulary(statistics: DataFrame, cap: int = 5000) -> DataFrame:
    """(token, token_id, freq): ids 1..cap-1 by frequency desc, ties by first appearance.

    The top-(cap-1) cut is a bounded top-k, after which one ordered window numbers at most
    cap-1 rows.
    """
    order = [F.col("freq").desc(), F.col("first_seen").asc()]
    top = statistics.orderBy(*order).limit(max(cap - 1, 0))
    return (top.withColumn("token_id", F.row_number().over(Window.orderBy(*order)).cast("int"))
               .select("token", "token_id", F.col("freq").cast("bigint")))


def fit_capped_vocabulary(df: DataFrame, id_col: str, cleaned_col: str, cap: int = 5000) -> DataFrame:
    """(token, token_id, freq) of the most frequent words of ``df``; see ``ranked_vocabulary``."""
    return ranked_vocabulary(word_statistics(df, id_col, cleaned_col), cap)


def stored_statistics(spark: SparkSession, store: str) -> DataFrame:
    """``word_statistics`` over all texts that ``take_texts`` has taken into ``store``."""
    return spark.read.parquet(f"{store}/words").groupBy("token").agg(
        F.sum("freq").alias("freq"), F.min("first_seen").alias("first_seen"))


def take_texts(df: DataFrame, id_col: str, cleaned_col: str, store: str, batch: str, cap: int = 5000) -> DataFrame:
    """Take new texts into the word counts in ``store``, write the vocabulary as of now there under the
    name ``batch``, and return it.  Earlier texts aren't read again, and taking a batch twice, or
    batches in another order, changes nothing in the end."""
    append_once(word_statistics(df, id_col, cleaned_col), f"{store}/words", batch)
    append_once(ranked_vocabulary(stored_statistics(df.sparkSession, store), cap), f"{store}/vocabularies", batch)
    return stored_vocabulary(df.sparkSession, store, batch)


def stored_vocabulary(spark: SparkSession, store: str, batch: str) -> DataFrame:
    return spark.read.parquet(f"{store}/vocabularies/batch={batch}")


def vocabulary_changes(spark: SparkSession, store: str, before: str, after: str) -> DataFrame:
    """(token, old_id, new_id, freq) for the words of two stored vocabularies; ``freq`` counts all texts taken."""
    old, new = (stored_vocabulary(spark, store, batch).select("token", F.col("token_id").alias(name))
                for batch, name in ((before, "old_id"), (after, "new_id")))
    return (old.join(new, "token", "full").join(stored_statistics(spark, store), "token")
               .select("token", "old_id", "new_id", "freq"))


def fit_full_vocabulary(token_lists: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(token, token_id, freq) over every token: 0-based ids by freq desc, then token by code point."""
    counts = (token_lists.select(F.explode(F.col(tokens_col)).alias("token"))
                          .groupBy("token").agg(F.count(F.lit(1)).alias("freq")))
    ranked = global_rank(counts, [F.col("freq").desc(), F.col("token").asc()], "token_id")
    return ranked.select("token", "token_id", F.col("freq").cast("bigint"))


def encode_with_full_vocabulary(df: DataFrame, id_col: str, tokens_col: str, vocab: DataFrame,
                                hot_size: int = 1024) -> DataFrame:
    """(id, ids): each token replaced by its full-vocabulary id, order kept; [] stays [].

    Ids are frequency ranks, so ``token_id < hot_size`` selects the most frequent
    tokens (a bounded broadcast); every remaining token occurs at most
    total/hot_size times, so the shuffle join on the tail is free of hot keys.  Occurrences
    that are already settled go along under ``spread`` values that match nothing, so the
    text is read and tokenized once.
    """
    occ = df.select(F.col(id_col), F.posexplode_outer(F.col(tokens_col)).alias("position", "token"))
    hot = vocab.where(F.col("token_id") < hot_size).select("token", F.col("token_id").alias("_hot_id"))
    tail = vocab.where(F.col("token_id") >= hot_size).select(
        "token", F.lit(0).cast("bigint").alias("spread"), F.col("token_id").alias("_tail_id"))
    settled = F.col("_hot_id").isNotNull() | F.col("token").isNull()
    probed = occ.join(F.broadcast(hot), "token", "left").withColumn(
        "spread", F.when(settled, 1 + F.pmod(F.xxhash64(id_col, "position"), F.lit(1 << 40))).otherwise(0))
    found = probed.join(tail, ["token", "spread"], "left").select(
        id_col, "position", F.coalesce("_hot_id", "_tail_id").alias("token_id"))
    return (found.groupBy(id_col)
                .agg(F.array_sort(F.collect_list(
                    F.when(F.col("position").isNotNull(),
                           F.struct("position", "token_id")))).alias("_pairs"))
                .select(id_col, F.transform("_pairs", lambda p: p["token_id"]).cast("array<int>").alias("ids")))


def make_dictionary_encoder(vocab_broadcast) -> "callable":
    """A pandas UDF mapping cleaned text to the ids of its known words, in order.

    ``vocab_broadcast`` is a broadcast ``dict[str, int]`` of bounded size.  Null or ''
    gives [] (callers decide whether such rows are served).
    """
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lookup = vocab_broadcast.value
        get = lookup.get
        for texts in batches:
            out = []
            for t in texts:
                if t is None or t == "":
                    out.append([])
                    continue
                ids = [get(w) for w in t.split(" ")]
                out.append([i for i in ids if i is not None])
            yield pd.Series(out, dtype=object)
    return encode


def encode_with_dictionary_join(df: DataFrame, id_col: str, cleaned_col: str,
                                vocab: DataFrame, max_broadcast: int = 1_000_000) -> DataFrame:
    """JVM-only encoding through a join and a regroup by row id.

    Equivalent to the dictionary encoder; useful where Python workers are unwanted.  The
    vocabulary is broadcast only when its row count is within ``max_broadcast``;
    otherwise the join shuffles.
    """
    occ = df.select(F.col(id_col), F.posexplode_outer(words(F.col(cleaned_col))).alias("position", "token"))
    lookup = vocab.select("token", "token_id")
    if lookup.count() <= max_broadcast:
        lookup = F.broadcast(lookup)
    hits = occ.join(lookup, "token", "left")
    return (hits.groupBy(id_col)
                .agg(F.array_sort(F.collect_list(F.when(F.col("token_id").isNotNull(),
                                                        F.struct("position", "token_id")))).alias("_p"))
                .select(id_col, F.transform("_p", lambda p: p["token_id"]).cast("array<int>").alias("ids")))


def dictionary_encoder(spark, vocab: DataFrame, max_size: int = 1_000_000):
    """Broadcast a bounded vocabulary table and return its encoder UDF."""
    n = vocab.count()
    if n > max_size:
        raise ValueError(f"vocabulary of {n} tokens is too large to broadcast; "
                         "use encode_with_dictionary_join")
    ship_package(spark)
    mapping = {r["token"]: int(r["token_id"]) for r in vocab.select("token", "token_id").collect()}
    return make_dictionary_encoder(spark.sparkContext.broadcast(mapping))
