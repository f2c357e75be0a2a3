import pytest

from chatpulse.plans import reviews as R
from oracle import assert_same
from landed_tables import data_dir

CASES = [
    (R.cleaned_reviews, R.CLEANED_REVIEWS_SQL),
    (R.review_word_counts, R.REVIEW_WORD_COUNTS_SQL),
    (R.cleaned_length_profile, R.CLEANED_LENGTH_PROFILE_SQL),
    (R.binary_review_labels, R.BINARY_REVIEW_LABELS_SQL),
    (R.signed_review_labels, R.SIGNED_REVIEW_LABELS_SQL),
    (R.signed_tweet_labels, R.SIGNED_TWEET_LABELS_SQL),
    (R.review_train_validation_split, R.REVIEW_TRAIN_VALIDATION_SPLIT_SQL),
    (R.review_three_way_split, R.REVIEW_THREE_WAY_SPLIT_SQL),
    (R.first_reviews, R.FIRST_REVIEWS_SQL),
    (R.review_label_balance, R.REVIEW_LABEL_BALANCE_SQL),
    (R.review_vocabulary, R.REVIEW_VOCABULARY_SQL),
    (R.encoded_reviews, R.ENCODED_REVIEWS_SQL),
    (R.padded_review_sequences, R.PADDED_REVIEW_SEQUENCES_SQL),
    (R.serving_sequences, R.SERVING_SEQUENCES_SQL),
    (R.review_tokens, R.REVIEW_TOKENS_SQL),
    (R.review_token_occurrences, R.REVIEW_TOKEN_OCCURRENCES_SQL),
    (R.full_review_vocabulary, R.FULL_REVIEW_VOCABULARY_SQL),
    (R.distinct_review_token_ids, R.DISTINCT_REVIEW_TOKEN_IDS_SQL),
    (R.encoded_review_tokens_full, R.ENCODED_REVIEW_TOKENS_FULL_SQL),
    (R.tokenful_tweets, R.TOKENFUL_TWEETS_SQL),
    (R.experiment_features, R.EXPERIMENT_FEATURES_SQL),
    (R.conflicting_review_labels, R.CONFLICTING_REVIEW_LABELS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def test_dictionary_join_equals_dictionary_encoder(spark):
    from pyspark.sql import functions as F
    from chatpulse.functions.text import clean_text
    from chatpulse.operators.vocabulary import encode_with_dictionary_join
    folder = data_dir("odd")
    reviews = spark.read.parquet(f"{folder}/reviews.parquet").select("review_id", clean_text(F.col("text")).alias("c"))
    vocab = spark.read.parquet(f"{folder}/model_vocab.parquet")
    joined = {r.review_id: r.ids for r in encode_with_dictionary_join(reviews, "review_id", "c", vocab).collect()}
    encoded = {r.review_id: r.ids for r in R.encoded_reviews(spark, folder).collect()}
    assert joined == encoded


def test_global_rank_with_many_partitions_and_ties(spark):
    import random
    from pyspark.sql import functions as F
    from chatpulse.operators.ranking import global_rank
    rng = random.Random(11)
    rows = [(f"t{i:05d}", rng.choice([1, 1, 1, 2, 3, 50])) for i in range(3000)]
    df = spark.createDataFrame(rows, "token string, freq long").repartition(13)
    got = {r.token: r.rank for r in global_rank(df, [F.col("freq").desc(), F.col("token")], "rank",
                                                 num_partitions=17).collect()}
    want = {t: i for i, (t, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want
