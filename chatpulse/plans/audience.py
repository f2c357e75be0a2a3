"""How viewers feel, over comments and chat together: by searched topic, by place, by
word and by author.  Messages are labelled with the next model release (``retrained_tensors``).

A message is scored once.  Where one video counts many times, because many topics found it or many
places lie near it, its sums are added up instead of its messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.functions.text import words
from chatpulse.functions.timefmt import parse_utc
from chatpulse.operators import search as S
from chatpulse.operators.chat import distinct_messages
from chatpulse.operators.nearby import sums_within
from chatpulse.operators.scoring import Scorer
from chatpulse.plans.comments import video_comments
from chatpulse.plans.model import landed_bundle
from chatpulse.plans.search import RADIUS_KM, current_catalogue
from chatpulse.session import checkpoint_root
from chatpulse.sources.tables import read_table

RELEASE = "retrained_tensors"
SUMS = ["n_messages", "n_scored", "total_score", "n_negative"]


def video_sums(spark: SparkSession, folder: str, videos: DataFrame) -> DataFrame:
    """Sums over the comments and distinct chat messages of each of ``videos`` that has any."""
    chat = read_table(spark, folder, "chat_records").join(videos, "video_id", "left_semi")
    messages = (distinct_messages(chat).select("video_id", F.col("message").alias("text"))
                .unionByName(video_comments(spark, folder).select("video_id", "text").join(videos, "video_id", "left_semi")))
    scored = Scorer(spark, landed_bundle(spark, folder, RELEASE)).score_texts(messages, "text")
    return scored.groupBy("video_id").agg(
        F.count("*").alias("n_messages"), F.count("score").alias("n_scored"), F.sum("score").alias("total_score"),
        F.count_if(F.col("sentiment") == "Negative").alias("n_negative"))


def mood_columns() -> list[F.Column]:
    """Aggregates over videos that may lack sums: messages, scored ones, mean score, negative share."""
    total = {name: F.coalesce(F.sum(name), F.lit(0)) for name in SUMS}
    scored = F.nullif(total["n_scored"], F.lit(0))
    return [total["n_messages"].alias("n_messages"), total["n_scored"].alias("n_scored"),
            (total["total_score"] / scored).alias("mean_score"), (total["n_negative"] / scored).alias("negative_share")]


def searched_topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """(topic, n_videos, n_messages, n_scored, mean_score, negative_share): for every keyword people
    searched, how viewers of the videos found feel."""
    pages, topic = read_table(spark, folder, "search_pages"), S.normalize_query(F.col("query")).alias("topic")
    found = (S.route_hits(pages).where("kind = 'video' and id is not null")
             .select(topic, F.col("id").alias("video_id")).distinct())
    checkpoint_root(spark)
    found = found.checkpoint(eager=True)
    sums = video_sums(spark, folder, found.select("video_id").distinct())
    return (pages.select(topic).distinct().join(found.join(sums, "video_id", "left"), "topic", "left")
            .groupBy("topic").agg(F.count("video_id").alias("n_videos"), *mood_columns()))


def local_viewer_mood(spark: SparkSession, folder: str, radius_km: float = RADIUS_KM) -> DataFrame:
    """(video_id, latitude, longitude, n_videos, n_messages, n_scored, mean_score, negative_share): for every
    place a video was filmed at, how viewers of all videos filmed within ``radius_km`` feel."""
    places = current_catalogue(spark, folder).where(
        "latitude between -90 and 90 and longitude between -180 and 180").select("video_id", "latitude", "longitude")
    checkpoint_root(spark)
    places = places.checkpoint(eager=True)
    spots = (places.join(video_sums(spark, folder, places), "video_id", "left").groupBy("latitude", "longitude")
             .agg(F.count("*").alias("n_videos"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in SUMS]))
    nearby = sums_within(spots, radius_km, ["n_videos", *SUMS])
    scored = F.nullif("n_scored", F.lit(0))
    return places.join(nearby, ["latitude", "longitude"]).select(
        "video_id", "latitude", "longitude", "n_videos", "n_messages", "n_scored",
        (F.col("total_score") / scored).alias("mean_score"), (F.col("n_negative") / scored).alias("negative_share"))


def negative_driver_words(spark: SparkSession, folder: str, k: int = 10, least: int = 3) -> DataFrame:
    """(video_id, rank, word, n_negative, n_messages, score): the k words that set each video's negative
    messages apart from all its messages, of those that ``least`` negative messages hold.

    With f and b a word's share of the negative and of all messages, its score is (f - b) * f / b.
    """
    scorer = Scorer(spark, landed_bundle(spark, folder, RELEASE))
    scored = scorer.score_texts(distinct_messages(read_table(spark, folder, "chat_records")), "message").where("score is not null")
    # the empty word stands for the message itself, so one pass counts words and messages
    held = scored.select("video_id", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), words("cleaned")))).alias("word"),
                         (F.col("sentiment") == "Negative").alias("negative"))
    checkpoint_root(spark)
    counts = held.groupBy("video_id", "word").agg(F.count("*").alias("n_messages"), F.count_if("negative").alias("n_negative")) \
                 .where((F.col("word") == "") | (F.col("n_negative") >= least)).checkpoint(eager=True)
    totals = counts.where("word = ''").select("video_id", F.col("n_messages").alias("all"), F.col("n_negative").alias("bad"))
    share, usual = F.col("n_negative") / F.col("bad"), F.col("n_messages") / F.col("all")
    contrast = (counts.where("word <> ''").join(totals, "video_id").where(share > usual)
                .withColumn("score", F.round((share - usual) * share / usual, 6)))
    best = F.row_number().over(Window.partitionBy("video_id").orderBy(F.desc("score"), "word"))
    return contrast.withColumn("rank", best).where(F.col("rank") <= k).select(
        "video_id", F.col("rank").cast("int"), "word", "n_negative", "n_messages", "score")


def negative_first_messages(spark: SparkSession, folder: str) -> DataFrame:
    """(video_id, author, first_seen, message_id, message, score, n_messages): authors whose first message in a
    video is negative, and how many they wrote there in all.  Only first messages are scored."""
    chat = distinct_messages(read_table(spark, folder, "chat_records")).select(
        "video_id", F.col("author.name").alias("author"), parse_utc("datetime").alias("ts"), "id", "message")
    first = (chat.where("ts is not null and author is not null").groupBy("video_id", "author")
             .agg(F.min(F.struct("ts", "id", "message")).alias("first"), F.count("*").alias("n_messages"))
             .select("video_id", "author", F.col("first.ts").alias("first_seen"), F.col("first.id").alias("message_id"),
                     F.col("first.message").alias("message"), "n_messages"))
    scored = Scorer(spark, landed_bundle(spark, folder, RELEASE)).score_texts(first, "message")
    return scored.where("sentiment = 'Negative'").select(
        "video_id", "author", "first_seen", "message_id", "message", "score", "n_messages")
