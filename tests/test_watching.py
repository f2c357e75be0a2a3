"""Live chats followed through a client, with a stop on the way and a fault.  All chat turns here are made up."""

import pytest

from chatpulse.session import scratch_path
from chatpulse.sources.topics import TopicStore, read_topic
from chatpulse.streaming.watching import ask_each, collect_answers, follow_chats, in_turn

# what the service holds for each video: repeated, null and empty messages, and a chat without any
CHATS = {"a": ["hi", "hi", None, "", "bye", "encore"], "b": ["one"], "c": []}


def client(few, fails=()):
    def fetch(video, position):
        if video in fails:
            raise ConnectionError(video)
        at = int(position or 0)
        rows = [{"id": f"{video}{max(i, 1)}", "datetime": "2024-05-01 10:00:00", "author": {"name": video} if i % 2 else None,
                 "message": CHATS[video][i], "received_at": f"2024-05-01T10:00:{max(i, 1):02d}Z"}
                for i in range(at, min(at + few, len(CHATS[video])))]  # the first two are copies
        return {"position": str(at + len(rows)), "alive": at + few < len(CHATS[video]), "messages": rows}
    return fetch


EXPECTED = [("a1", "a", 1, "hi"), ("a3", "a", 2, ""), ("a4", "a", 3, "bye"), ("a5", "a", 4, "encore"), ("b1", "b", 1, "one")]


@pytest.mark.parametrize("few", [1, 4])
def test_stops_neither_lose_nor_repeat_messages(spark, few):
    path = scratch_path(spark, "watching")
    store = TopicStore("parquet", f"{path}/topics")
    videos = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "video_id string")
    follow_chats(spark, videos, ask_each(client(few)), path, store, "in", rounds=1)
    more = spark.createDataFrame([("a",), ("b",)], "video_id string")  # b joins later
    with pytest.raises(Exception, match="ConnectionError"):
        follow_chats(spark, more, ask_each(client(few, fails="b")), path, store, "in")
    found = in_turn(follow_chats(spark, more, ask_each(client(few)), path, store, "in")).collect()
    assert sorted((r.message_id, r.video_id, r.turn, r.text) for r in found) == EXPECTED
    assert sorted(bytes(r.value).decode() for r in read_topic(spark, store, "in").collect()) == sorted(e[3] for e in EXPECTED)
    # all chats have ended, so nobody is asked again
    assert collect_answers(spark, more, ask_each(client(few, fails="abc")), f"{path}/answers") == 0


def test_no_chats(spark):
    path = scratch_path(spark, "watching")
    nobody = spark.createDataFrame([], "video_id string")
    assert follow_chats(spark, nobody, ask_each(client(1)), path, TopicStore("parquet", f"{path}/topics"), "in").isEmpty()


def test_a_round_takes_many_answers_from_a_long_chat(spark):
    path = scratch_path(spark, "watching")
    store = TopicStore("parquet", f"{path}/topics")
    videos = spark.createDataFrame([("a",), ("b",), ("c",)], "video_id string")
    ask = ask_each(client(1), most=4)  # "a" needs six answers
    assert collect_answers(spark, videos, ask, f"{path}/answers", rounds=1) == 1
    assert collect_answers(spark, videos, ask, f"{path}/answers") == 1
    found = in_turn(follow_chats(spark, videos, ask, path, store, "in")).collect()
    assert sorted((r.message_id, r.video_id, r.turn, r.text) for r in found) == EXPECTED
