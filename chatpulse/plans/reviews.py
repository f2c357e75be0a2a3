"""Jobs over labelled reviews and posts: cleaning, labels, splits, vocabularies, features.

Every job takes ``(spark, folder)`` where ``folder`` holds the landed tables, and
returns a DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL
over views named after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.labels import binary_label, signed_review_label, signed_tweet_label
from chatpulse.functions.sequences import pad_fixed, pad_to_word_count
from chatpulse.functions.text import (ENGLISH_STOP_WORDS, NOT_LETTER_OR_SPACE, SPACE_RUN,
                                      TAG_PATTERN, TOKEN_SEPARATORS, clean_text, tokenize,
                                      word_count)
from chatpulse.operators.splits import split_three_way, split_train_validation
from chatpulse.operators.vocabulary import (dictionary_encoder, encode_with_full_vocabulary,
                                            fit_capped_vocabulary, fit_full_vocabulary)
from chatpulse.session import checkpoint_root
from chatpulse.sources.tables import read_table

VOCABULARY_CAP = 5000
TRAINING_LENGTH = 250
EXPERIMENT_LENGTH = 40
EXPERIMENT_ROWS = 10_000


def _sql_clean(x: str) -> str:
    return (f"trim(regexp_replace(regexp_replace(regexp_replace(lower({x}), '{TAG_PATTERN}', '', 'g'), "
            f"'{NOT_LETTER_OR_SPACE}', '', 'g'), '{SPACE_RUN}', ' ', 'g'), ' ')")


def _sql_tokens(x: str) -> str:
    stop = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    # full Unicode lower-casing turns dotted capital I into i + combining dot above
    lowered = f"lower(replace(coalesce({x}, ''), chr(304), 'i' || chr(775)))"
    return (f"list_filter(regexp_split_to_array({lowered}, '{TOKEN_SEPARATORS}'), "
            f"lambda t: t <> '' AND NOT list_contains([{stop}], t))")


def _sql_bucket(seed: int, id_col: str) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({id_col} AS VARCHAR)), 1, 8))::UBIGINT % 10000 AS INTEGER)"


# --------------------------------------------------------------------------- cleaning

def cleaned_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, cleaned): lower-cased, tags deleted, ASCII letters and spaces kept."""
    return read_table(spark, folder, "reviews").select("review_id", clean_text(F.col("text")).alias("cleaned"))


CLEANED_REVIEWS_SQL = f"SELECT review_id, {_sql_clean('text')} AS cleaned FROM reviews"


def review_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, n_words) of the cleaned text; empty or null gives 0."""
    return read_table(spark, folder, "reviews").select(
        "review_id", word_count(clean_text(F.col("text"))).alias("n_words"))


REVIEW_WORD_COUNTS_SQL = f"""
SELECT review_id, CAST(CASE WHEN c IS NULL OR c = '' THEN 0 ELSE len(string_split(c, ' ')) END AS INTEGER) AS n_words
FROM (SELECT review_id, {_sql_clean('text')} AS c FROM reviews)
"""


def cleaned_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per cleaned-length bucket and how many lose words at the training length."""
    counts = review_word_counts(spark, folder)
    n = F.col("n_words")
    bucket = (F.when(n == 0, "0").when(n <= 40, "1-40").when(n <= 100, "41-100")
              .when(n <= 250, "101-250").when(n <= 1000, "251-1000").otherwise(">1000"))
    agg = counts.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.when(n > TRAINING_LENGTH, 1).otherwise(0)).cast("bigint").alias("truncated"))
    spark_buckets = spark.createDataFrame([(b,) for b in ("0", "1-40", "41-100", "101-250", "251-1000", ">1000")],
                                          "bucket string")
    return (spark_buckets.join(F.broadcast(agg), "bucket", "left")
            .select("bucket", F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
                    F.coalesce("truncated", F.lit(0)).cast("bigint").alias("truncated")))


CLEANED_LENGTH_PROFILE_SQL = f"""
WITH c AS (SELECT {_sql_clean('text')} AS c FROM reviews),
n AS (SELECT CASE WHEN c IS NULL OR c = '' THEN 0 ELSE len(string_split(c, ' ')) END AS n FROM c),
b AS (SELECT CASE WHEN n = 0 THEN '0' WHEN n <= 40 THEN '1-40' WHEN n <= 100 THEN '41-100'
                  WHEN n <= 250 THEN '101-250' WHEN n <= 1000 THEN '251-1000' ELSE '>1000' END AS bucket, n FROM n),
names AS (SELECT unnest(['0', '1-40', '41-100', '101-250', '251-1000', '>1000']) AS bucket)
SELECT names.bucket, CAST(count(b.n) AS BIGINT) AS n_reviews,
       CAST(coalesce(sum(CASE WHEN b.n > 250 THEN 1 ELSE 0 END), 0) AS BIGINT) AS truncated
FROM names LEFT JOIN b ON names.bucket = b.bucket GROUP BY names.bucket
"""

# --------------------------------------------------------------------------- labels


def binary_review_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, y): 1 for exactly 'fresh', else 0."""
    return read_table(spark, folder, "reviews").select("review_id", binary_label("label").alias("y"))


BINARY_REVIEW_LABELS_SQL = "SELECT review_id, CAST(CASE WHEN label = 'fresh' THEN 1 ELSE 0 END AS INTEGER) AS y FROM reviews"


def signed_review_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, label_signed): '1' for 'fresh', '-1' for 'rotten', others unchanged."""
    return read_table(spark, folder, "reviews").select(
        "review_id", signed_review_label("label").alias("label_signed"))


SIGNED_REVIEW_LABELS_SQL = """SELECT review_id, CASE WHEN label = 'fresh' THEN '1' WHEN label = 'rotten' THEN '-1'
ELSE label END AS label_signed FROM reviews"""


def signed_tweet_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(tweet_id, text, label_signed): 4 becomes 1, 0 becomes -1, others unchanged."""
    return read_table(spark, folder, "tweets").select(
        "tweet_id", "text", signed_tweet_label("label").alias("label_signed"))


SIGNED_TWEET_LABELS_SQL = """SELECT tweet_id, text, CAST(CASE WHEN label = 4 THEN 1 WHEN label = 0 THEN -1
ELSE label END AS INTEGER) AS label_signed FROM tweets"""

# --------------------------------------------------------------------------- splits


def review_train_validation_split(spark: SparkSession, folder: str, seed: int = 42,
                                  share: float = 0.2) -> DataFrame:
    """(review_id, bucket, split) with exactly ceil(share * n) validation rows."""
    reviews = read_table(spark, folder, "reviews").select("review_id")
    return split_train_validation(reviews, "review_id", seed, share).select("review_id", "bucket", "split")


REVIEW_TRAIN_VALIDATION_SPLIT_SQL = f"""
WITH b AS (SELECT review_id, {_sql_bucket(42, 'review_id')} AS bucket FROM reviews),
r AS (SELECT *, row_number() OVER (ORDER BY bucket, review_id) AS rn, count(*) OVER () AS n FROM b)
SELECT review_id, bucket, CASE WHEN rn <= n - ceil(0.2 * n) THEN 'train' ELSE 'validation' END AS split FROM r
"""


def review_three_way_split(spark: SparkSession, folder: str, seed: int = 1234) -> DataFrame:
    """(review_id, bucket, split): train below bucket 7,000, validation below 8,000, else test."""
    reviews = read_table(spark, folder, "reviews").select("review_id")
    return split_three_way(reviews, "review_id", seed).select("review_id", "bucket", "split")


REVIEW_THREE_WAY_SPLIT_SQL = f"""
WITH b AS (SELECT review_id, {_sql_bucket(1234, 'review_id')} AS bucket FROM reviews)
SELECT review_id, bucket, CASE WHEN bucket < 7000 THEN 'train' WHEN bucket < 8000 THEN 'validation'
ELSE 'test' END AS split FROM b
"""


def first_reviews(spark: SparkSession, folder: str, n: int = EXPERIMENT_ROWS) -> DataFrame:
    """The n reviews with the smallest review_id (a bounded top-n, repeatable)."""
    return read_table(spark, folder, "reviews").orderBy("review_id").limit(n)


FIRST_REVIEWS_SQL = "SELECT review_id, label, text FROM reviews ORDER BY review_id LIMIT 10000"


def review_label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per (split, raw label, binary label)."""
    reviews = read_table(spark, folder, "reviews").select("review_id", "label")
    split = split_train_validation(reviews, "review_id", 42, 0.2)
    return (split.groupBy("split", F.col("label").alias("raw"), binary_label("label").alias("y"))
                 .agg(F.count(F.lit(1)).alias("n")))


REVIEW_LABEL_BALANCE_SQL = f"""
WITH s AS ({REVIEW_TRAIN_VALIDATION_SPLIT_SQL})
SELECT split, label AS raw, CAST(CASE WHEN label = 'fresh' THEN 1 ELSE 0 END AS INTEGER) AS y, count(*) AS n
FROM s JOIN reviews USING (review_id) GROUP BY ALL
"""

# --------------------------------------------------------------------------- capped vocabulary


def review_vocabulary(spark: SparkSession, folder: str, cap: int = VOCABULARY_CAP) -> DataFrame:
    """(token, token_id, freq): cleaned words by frequency, ties by first appearance, ids 1..cap-1."""
    reviews = read_table(spark, folder, "reviews").select("review_id", clean_text(F.col("text")).alias("cleaned"))
    return fit_capped_vocabulary(reviews, "review_id", "cleaned", cap)


REVIEW_VOCABULARY_SQL = f"""
WITH c AS (SELECT review_id, {_sql_clean('text')} AS c FROM reviews),
w AS (SELECT review_id, unnest(generate_series(1, len(string_split(c, ' ')))) AS pos, string_split(c, ' ') AS ws
      FROM c WHERE c IS NOT NULL AND c <> ''),
o AS (SELECT review_id, pos, ws[pos] AS token FROM w),
s AS (SELECT token, review_id, pos, count(*) OVER (PARTITION BY token) AS freq,
             row_number() OVER (PARTITION BY token ORDER BY review_id, pos) AS rn FROM o)
SELECT token, CAST(row_number() OVER (ORDER BY freq DESC, review_id, pos) AS INTEGER) AS token_id,
       CAST(freq AS BIGINT) AS freq
FROM s WHERE rn = 1 QUALIFY token_id <= 4999
"""


def _bundle_encoder(spark: SparkSession, folder: str):
    vocab = read_table(spark, folder, "model_vocab")
    return dictionary_encoder(spark, vocab, max_size=read_table(spark, folder, "model_tensors")
                              .where(F.col("tensor") == "embedding").count())


def encoded_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, ids): bundle-vocabulary ids of the cleaned words, unknown words dropped."""
    encode = _bundle_encoder(spark, folder)
    reviews = read_table(spark, folder, "reviews")
    return reviews.select("review_id", encode(clean_text(F.col("text"))).alias("ids"))


ENCODED_REVIEWS_SQL = f"""
WITH c AS (SELECT review_id, {_sql_clean('text')} AS c FROM reviews),
w AS (SELECT review_id, unnest(generate_series(1, len(string_split(c, ' ')))) AS pos, string_split(c, ' ') AS ws
      FROM c WHERE c IS NOT NULL AND c <> ''),
o AS (SELECT review_id, pos, token_id FROM w JOIN model_vocab v ON v.token = ws[pos])
SELECT c.review_id, coalesce((SELECT list(token_id ORDER BY pos) FROM o WHERE o.review_id = c.review_id), [])::INTEGER[] AS ids
FROM c
"""


def padded_review_sequences(spark: SparkSession, folder: str, n: int = TRAINING_LENGTH) -> DataFrame:
    """(review_id, padded): encoded ids left-padded with 0 to n, keeping the last n."""
    return encoded_reviews(spark, folder).select("review_id", pad_fixed(F.col("ids"), n).alias("padded"))


PADDED_REVIEW_SEQUENCES_SQL = f"""
WITH e AS ({ENCODED_REVIEWS_SQL})
SELECT review_id, CASE WHEN len(ids) >= 250 THEN ids[len(ids) - 249:]
       ELSE list_concat(list_transform(range(250 - len(ids)), lambda x: 0), ids) END::INTEGER[] AS padded FROM e
"""


def serving_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, seq): known-word ids right-padded with 0 to the cleaned word count; null when empty."""
    encode = _bundle_encoder(spark, folder)
    reviews = read_table(spark, folder, "reviews").select("review_id", clean_text(F.col("text")).alias("c"))
    ids = encode(F.col("c"))
    return reviews.select("review_id", F.when(F.col("c").isNotNull() & (F.col("c") != ""),
                                              pad_to_word_count(ids, word_count(F.col("c")))).alias("seq"))


SERVING_SEQUENCES_SQL = f"""
WITH e AS ({ENCODED_REVIEWS_SQL}), c AS (SELECT review_id, {_sql_clean('text')} AS c FROM reviews)
SELECT review_id, CASE WHEN c IS NULL OR c = '' THEN NULL ELSE
  list_concat(ids, list_transform(range(len(string_split(c, ' ')) - len(ids)), lambda x: 0)) END::INTEGER[] AS seq
FROM e JOIN c USING (review_id)
"""

# --------------------------------------------------------------------------- experimental tokens


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, tokens): raw text lower-cased, split on ASCII whitespace, stop words removed."""
    return read_table(spark, folder, "reviews").select("review_id", tokenize(F.col("text")).alias("tokens"))


REVIEW_TOKENS_SQL = f"SELECT review_id, {_sql_tokens('text')} AS tokens FROM reviews"


def review_token_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, position, token): one row per experimental token."""
    return review_tokens(spark, folder).select(
        "review_id", F.posexplode("tokens").alias("position", "token"))


REVIEW_TOKEN_OCCURRENCES_SQL = f"""
WITH t AS ({REVIEW_TOKENS_SQL})
SELECT review_id, CAST(unnest(generate_series(0, len(tokens) - 1)) AS INTEGER) AS position,
       unnest(tokens) AS token FROM t WHERE len(tokens) > 0
"""


def full_review_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """(token, token_id, freq): every experimental token, 0-based by freq desc then token."""
    return fit_full_vocabulary(review_tokens(spark, folder), "tokens")


FULL_REVIEW_VOCABULARY_SQL = f"""
WITH t AS ({REVIEW_TOKENS_SQL}), o AS (SELECT unnest(tokens) AS token FROM t),
f AS (SELECT token, count(*) AS freq FROM o GROUP BY token)
SELECT token, CAST(row_number() OVER (ORDER BY freq DESC, token) - 1 AS INTEGER) AS token_id,
       CAST(freq AS BIGINT) AS freq FROM f
"""


def distinct_review_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(token, token_id): the distinct pairs of the indexed token occurrences, which are
    the rows of the full vocabulary."""
    return full_review_vocabulary(spark, folder).select("token", "token_id")


DISTINCT_REVIEW_TOKEN_IDS_SQL = f"SELECT token, token_id FROM ({FULL_REVIEW_VOCABULARY_SQL})"


def encoded_review_tokens_full(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, ids): experimental tokens replaced by full-vocabulary ids."""
    tokens = review_tokens(spark, folder)
    return encode_with_full_vocabulary(tokens, "review_id", "tokens", full_review_vocabulary(spark, folder))


ENCODED_REVIEW_TOKENS_FULL_SQL = f"""
WITH t AS ({REVIEW_TOKENS_SQL}), v AS ({FULL_REVIEW_VOCABULARY_SQL}),
o AS (SELECT review_id, unnest(generate_series(1, len(tokens))) AS pos, tokens FROM t WHERE len(tokens) > 0),
j AS (SELECT o.review_id, pos, v.token_id FROM o JOIN v ON v.token = o.tokens[pos]),
g AS (SELECT review_id, list(token_id ORDER BY pos) AS ids FROM j GROUP BY review_id)
SELECT t.review_id, coalesce(g.ids, [])::INTEGER[] AS ids FROM t LEFT JOIN g ON t.review_id = g.review_id
"""


def tokenful_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """(tweet_id, label, tokens) of posts whose token list is not empty; repeats kept."""
    tweets = read_table(spark, folder, "tweets")
    return (tweets.select("tweet_id", "label", tokenize(F.col("text")).alias("tokens"))
                  .where(F.get(F.col("tokens"), 0).isNotNull()))


TOKENFUL_TWEETS_SQL = f"""
SELECT tweet_id, label, tokens FROM (SELECT tweet_id, label, {_sql_tokens('text')} AS tokens FROM tweets)
WHERE len(tokens) > 0
"""


def experiment_features(spark: SparkSession, folder: str, n: int = EXPERIMENT_ROWS,
                        length: int = EXPERIMENT_LENGTH, seed: int = 1234) -> DataFrame:
    """Feature table of the experiment: first n reviews, signed labels, tokens, full-vocabulary
    ids fitted on those rows, ids left-padded to ``length``, and a 70/10/20 split."""
    # the first n rows are a bounded top-n; materialise them once, since the vocabulary
    # fit, the encoding and the final join each read them
    base = (first_reviews(spark, folder, n)
            .select("review_id", signed_review_label("label").alias("label"), tokenize(F.col("text")).alias("tokens"))
            .where(F.size("tokens") > 0))
    checkpoint_root(spark)
    base = base.checkpoint(eager=True)
    vocab = fit_full_vocabulary(base, "tokens")
    ids = encode_with_full_vocabulary(base, "review_id", "tokens", vocab)
    feats = base.join(ids, "review_id").withColumn("padded", pad_fixed(F.col("ids"), length))
    return split_three_way(feats, "review_id", seed).select("review_id", "label", "tokens", "ids", "padded", "split")


EXPERIMENT_FEATURES_SQL = f"""
WITH base AS (SELECT review_id, CASE WHEN label = 'fresh' THEN '1' WHEN label = 'rotten' THEN '-1' ELSE label END AS label,
                     {_sql_tokens('text')} AS tokens
              FROM (SELECT * FROM reviews ORDER BY review_id LIMIT 10000)),
kept AS (SELECT * FROM base WHERE len(tokens) > 0),
f AS (SELECT token, count(*) AS freq FROM (SELECT unnest(tokens) AS token FROM kept) GROUP BY token),
v AS (SELECT token, row_number() OVER (ORDER BY freq DESC, token) - 1 AS token_id FROM f),
o AS (SELECT review_id, unnest(generate_series(1, len(tokens))) AS pos, tokens FROM kept),
j AS (SELECT o.review_id, list(v.token_id ORDER BY pos) AS ids FROM o JOIN v ON v.token = o.tokens[pos] GROUP BY o.review_id),
e AS (SELECT kept.review_id, label, tokens, j.ids FROM kept JOIN j ON kept.review_id = j.review_id)
SELECT review_id, label, tokens, ids::INTEGER[] AS ids,
       (CASE WHEN len(ids) >= 40 THEN ids[len(ids) - 39:] ELSE list_concat(list_transform(range(40 - len(ids)), lambda x: 0), ids) END)::INTEGER[] AS padded,
       CASE WHEN {_sql_bucket(1234, 'review_id')} < 7000 THEN 'train' WHEN {_sql_bucket(1234, 'review_id')} < 8000 THEN 'validation' ELSE 'test' END AS split
FROM e
"""


def conflicting_review_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of reviews whose cleaned texts are identical but whose raw labels disagree,
    to clean the training corpus.

    One row per such cleaned text (empty texts excluded): n_reviews, the sorted distinct
    labels (null shown as missing), and the smallest review_id as an example.  Counting
    and label sets aggregate partially per partition, so a text shared by very many
    reviews never gathers its rows in one task; the label set is bounded by the few
    distinct label values.
    """
    reviews = read_table(spark, folder, "reviews").select(
        "review_id", "label", clean_text(F.col("text")).alias("cleaned"))
    groups = (reviews.where(F.col("cleaned") != "")
                     .groupBy("cleaned")
                     .agg(F.count(F.lit(1)).alias("n_reviews"),
                          F.array_sort(F.collect_set(F.coalesce(F.col("label"), F.lit("<null>")))).alias("labels"),
                          F.min("review_id").alias("example_review_id")))
    return groups.where(F.size("labels") > 1)


CONFLICTING_REVIEW_LABELS_SQL = f"""
WITH c AS (SELECT review_id, coalesce(label, '<null>') AS label, {_sql_clean('text')} AS cleaned FROM reviews)
SELECT cleaned, count(*) AS n_reviews, list_sort(list_distinct(list(label))) AS labels, min(review_id) AS example_review_id
FROM c WHERE cleaned <> '' GROUP BY cleaned HAVING count(DISTINCT label) > 1
"""
