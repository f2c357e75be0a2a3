"""Following many live chats until they end.

A chat service is asked about one chat at a time.  It answers with the next messages after a
position, the position then reached and whether the chat is still alive.  A round asks about
all open chats, spread over the executors, and its answers are kept as one batch with both
messages and positions.  It may take many answers from a chat, so that a long one doesn't need
as many rounds as it has answers.  So a round is there as a whole or is asked again, and whoever starts
again goes on from the stored positions.  Chats that have ended are not asked any more.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators.ranking import rank_within
from chatpulse.sources.batches import append_once, partition_values
from chatpulse.sources.topics import TopicStore
from chatpulse.streaming.chat import publish_chat
from chatpulse.streaming.runner import read_batches

MESSAGES = ("array<struct<id: string, datetime: string, author: struct<name: string, channel_id: string>, "
            "message: string, received_at: timestamp>>")
#: Answers of a round, numbered from 1 for each chat; 0 stands for where the chat was before.
ANSWERS = f"video_id string, answer int, position string, alive boolean, messages {MESSAGES}"

#: From (video_id, position) of open chats, the position null at first, to rows of ``ANSWERS``.
Ask = Callable[[DataFrame], DataFrame]


def ask_each(fetch: Callable[[str, str | None], dict], most: int = 1) -> Ask:
    """Asks through a client's ``fetch(video_id, position)``, which runs on the executors and
    returns a dict with ``position``, ``alive`` and ``messages`` (ready for JSON).  A chat that
    has more to tell is asked again at once, up to ``most`` times a round."""

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for video, position in zip(batch.video_id, batch.position, strict=True):
                position = None if pd.isna(position) else position
                for answer in range(1, most + 1):
                    found = fetch(video, position)
                    position = found["position"]
                    yield pd.DataFrame({"video_id": [video], "answer": [answer], "position": [position],
                                        "alive": [found["alive"]], "messages": [json.dumps(found["messages"])]})
                    if not (found["alive"] and found["messages"]):
                        break

    def ask(chats: DataFrame) -> DataFrame:
        return (chats.select("video_id", "position")
                .mapInPandas(answers, "video_id string, answer int, position string, alive boolean, messages string")
                .withColumn("messages", F.from_json("messages", MESSAGES)))

    return ask


def collect_answers(spark: SparkSession, videos: DataFrame, ask: Ask, path: str, rounds: int | None = None) -> int:
    """Asks about the chats of ``videos``, and those still open in ``path``, until all have
    ended or for ``rounds`` rounds.  Returns how many rounds it took.

    A chat that gets no answer stays open at its position."""
    done, names = 0, partition_values(spark, path, "batch")
    chats = videos.select("video_id", F.lit(None).cast("string").alias("position")).dropna(subset=["video_id"]).distinct()
    if names:
        chats = chats.join(spark.read.schema(ANSWERS).parquet(path).select("video_id"), "video_id", "left_anti")
        chats = chats.unionByName(_still_open(spark, path, names[-1]))
    number = int(names[-1]) + 1 if names else 0
    while (rounds is None or done < rounds) and not chats.isEmpty():
        before = chats.select("video_id", F.lit(0).alias("answer"), "position", F.lit(True).alias("alive"),
                              F.lit(None).cast(MESSAGES).alias("messages"))
        name = f"{number + done:012d}"
        append_once(before.unionByName(ask(chats)), path, name)
        chats, done = _still_open(spark, path, name), done + 1
    return done


def _still_open(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Chats to ask after the round ``name``, which asked about every chat open then."""
    last = F.max_by(F.struct("position", "alive"), F.coalesce("answer", F.lit(0))).alias("last")
    return (spark.read.schema(ANSWERS).parquet(f"{path}/batch={name}").groupBy("video_id").agg(last)
            .where("last.alive").select("video_id", "last.position"))


def follow_chats(spark: SparkSession, videos: DataFrame, ask: Ask, path: str, store: TopicStore, topic: str,
                 rounds: int | None = None) -> DataFrame:
    """Collects answers (see ``collect_answers``), publishes every new message once to ``topic``
    and returns all messages published so far.

    ``path`` keeps answers, messages and progress; a later call with it goes on from there,
    wherever this one was stopped."""
    answers = f"{path.rstrip('/')}/answers"
    collect_answers(spark, videos, ask, answers, rounds)
    if not partition_values(spark, answers, "batch"):
        append_once(spark.createDataFrame([], ANSWERS), answers, f"{0:012d}")  # nobody to ask: an empty round
    stream = (spark.readStream.schema(f"{ANSWERS}, batch string").parquet(answers)
              .select("video_id", F.inline("messages")))
    publish_chat(spark, stream, f"{path}/messages", store, topic, f"{path}/checkpoint")
    return read_batches(spark, f"{path}/messages").drop("batch_id")


def in_turn(messages: DataFrame) -> DataFrame:
    """Published messages with their ``turn``, from 1, among those of their video."""
    return (rank_within(messages, "video_id", [F.col("received_at"), F.col("message_id")], "turn")
            .select("message_id", "video_id", "turn", "author", "ts", "text"))
