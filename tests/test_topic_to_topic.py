"""Chat to input topic, scores, result topic and index, as services that keep running."""

from collections import Counter

import brute
import pytest
from landed_tables import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatpulse.operators.scoring import Scorer
from chatpulse.plans import streams
from chatpulse.plans.comments import video_comments
from chatpulse.plans.model import landed_bundle
from chatpulse.sources.tables import read_dataset_stream, read_table, read_table_stream
from chatpulse.sources.topics import TopicStore, as_records, publish, read_topic, read_topic_stream
from chatpulse.streaming import chat, indexing, scoring


@pytest.mark.parametrize("trigger", [None, "1 second"])
def test_chat_flows_through_topics_into_the_index(spark, tmp_path, trigger):
    folder, base = data_dir("sf0.001"), str(tmp_path)
    store, outputs = TopicStore(path=f"{base}/topics"), scoring.ScoringOutputs(f"{base}/scored", TopicStore(path=f"{base}/topics"))
    records = read_table(spark, folder, "chat_records").dropDuplicates(["id"]).where("message is not null").limit(90).cache()
    scorer = Scorer(spark, landed_bundle(spark, folder))
    records.coalesce(1).write.parquet(f"{base}/chat")
    chat.publish_chat(spark, read_dataset_stream(spark, f"{base}/chat", "chat_records", 1), f"{base}/messages", store,
                      "comments-in", f"{base}/c1")
    source = read_topic_stream(spark, store, "comments-in", max_files_per_trigger=1)
    running = scoring.start_scoring(spark, source, scorer, outputs, f"{base}/c2", trigger, keep_running=trigger is not None)
    if trigger:
        running.processAllAvailable()
        assert running.isActive
        publish(as_records(records.limit(5), "comments-in", "message"), store, "comments-in")  # picked up on the way
        running.processAllAvailable()
        running.stop()
    assert len({r.batch_id for r in spark.read.parquet(outputs.scored_path).select("batch_id").collect()}) > 1
    results = read_topic_stream(spark, store, "results", max_files_per_trigger=1)
    indexing.start_indexing(spark, results, f"{base}/index", f"{base}/rejects", f"{base}/c3", echo=False)
    found = indexing.read_index(spark, f"{base}/index").collect()
    sent = [r.message for r in records.collect()] + ([r.message for r in records.limit(5).collect()] if trigger else [])
    assert sorted(r.input_text for r in found) == sorted(sent)
    assert len({r.message_id for r in found}) == len(sent)


def test_labels_are_published_without_scores(spark, tmp_path):
    folder, store = data_dir("sf0.001"), TopicStore(path=f"{tmp_path}/topics")
    scorer = Scorer(spark, landed_bundle(spark, folder, "retrained_tensors"))
    scoring.start_scoring(spark, read_table_stream(spark, folder, "feed_records"), scorer,
                          scoring.ScoringOutputs(None, store), f"{tmp_path}/progress")
    scored = scoring.scored_records(read_table(spark, folder, "feed_records"), scorer)
    published = [bytes(r.value) for r in read_topic(spark, store, "results").collect()]
    assert Counter(published) == Counter(r.value.encode() for r in scored.collect())


def test_records_of_a_folder_topic_have_places_of_their_own(spark, tmp_path):
    store = TopicStore(path=str(tmp_path))
    texts = spark.range(50).select(F.col("id").cast("string").alias("t")).repartition(3)
    for batch in (None, None, "a", "b", "b"):  # the last one is a replay
        publish(as_records(texts, "t", "t"), store, "t", batch)
    found = read_topic(spark, store, "t")
    assert found.count() == found.select("topic", "partition", "offset").distinct().count() == 200


def test_a_replayed_batch_reaches_streams_once(spark, tmp_path):
    store = TopicStore(path=str(tmp_path / "topics"))
    texts = spark.range(7).select(F.col("id").cast("string").alias("t"))
    for _ in range(2):  # published, read, and published again after a failure
        publish(as_records(texts, "t", "t"), store, "t", "stream.0")
        read = read_topic_stream(spark, store, "t").writeStream.format("parquet").option("path", str(tmp_path / "out"))
        read.option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7


def _chat(spark, folder, path, parts, keep=lambda i: True):
    """Chat records as files of their own, latest first."""
    part = F.ntile(parts).over(Window.orderBy("received_at")) - 1
    rows = read_table(spark, folder, "chat_records").withColumn("part", part)
    for i in reversed(range(parts)):
        if keep(i):
            rows.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(path)


def test_late_first_copies_are_kept_in_any_order(spark, tmp_path):
    folder = data_dir("sf0.001")
    _chat(spark, folder, f"{tmp_path}/chat_records.parquet", 4)
    stream = read_table_stream(spark, str(tmp_path), "chat_records", max_files_per_trigger=1)
    found = chat.write_first_copies(stream, f"{tmp_path}/out", f"{tmp_path}/seen", f"{tmp_path}/progress")
    ids = [r.id for r in found.select("id").collect()]
    assert sorted(ids) == sorted(r.id for r in read_table(spark, folder, "chat_records").select("id").distinct().collect())


def test_the_whole_chain_loses_and_doubles_nothing(spark, tmp_path):
    """Stopped behind the input topic, one batch replayed, more chat landed, then resumed."""
    folder, landed, base = data_dir("sf0.001"), f"{tmp_path}/landed", f"{tmp_path}/work"
    for name in ("comment_pages", "model_vocab", "retrained_tensors"):
        table = read_table(spark, folder, name)
        (table.where("crc32(video_id) % 2 = 0") if name == "comment_pages" else table).write.parquet(f"{landed}/{name}.parquet")
    _chat(spark, folder, f"{landed}/chat_records.parquet", 3, lambda i: i != 1)
    first = streams.analysed_live_feeds(spark, landed, base, files_per_batch=2).count()
    last_commit = max((tmp_path / "work/scoring-progress/commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last_commit.unlink()  # as if the stream had died before it could note its last batch
    (last_commit.parent / f".{last_commit.name}.crc").unlink()
    _chat(spark, folder, f"{landed}/chat_records.parquet", 3, lambda i: i == 1)
    read_table(spark, folder, "comment_pages").where("crc32(video_id) % 2 = 1").write.mode("append").parquet(f"{landed}/comment_pages.parquet")
    rows = streams.analysed_live_feeds(spark, landed, base, files_per_batch=3).collect()
    comments = [r.text or "" for r in video_comments(spark, folder).collect()]
    sent = [r.message for r in read_table(spark, folder, "chat_records").dropDuplicates(["id"]).where("message is not null").collect()]
    assert 0 < first < len(rows) == len({r.message_id for r in rows})
    assert Counter(r.input_text for r in rows) == Counter(sent + comments)
    lookup, weights = brute.load_bundle(folder, "retrained_tensors")
    for r in rows[:300]:
        ids = brute.serving_sequence(r.input_text, lookup)
        assert r.sentiment == brute.band(None if ids is None else brute.forward(ids, weights))


def test_relabelling_the_index(spark, tmp_path):
    folder, index = data_dir("sf0.001"), f"{tmp_path}/index"
    indexing.write_index(indexing.documents(read_table(spark, folder, "result_records")), index)
    before = {r.message_id: r for r in indexing.read_index(spark, index).collect()}
    scorer = Scorer(spark, landed_bundle(spark, folder, "retrained_tensors"))
    changes = {r.message_id: r for r in indexing.relabel_index(spark, index, scorer).collect()}
    lookup, weights = brute.load_bundle(folder, "retrained_tensors")
    assert changes.keys() == before.keys() and any(r.changed for r in changes.values())
    for key, r in changes.items():
        ids = brute.serving_sequence(r.input_text, lookup)
        score = None if ids is None else brute.forward(ids, weights)
        assert r.score == (None if score is None else pytest.approx(score, abs=1e-9)) and r.sentiment == brute.band(score)
        assert (r.day, r.input_text, r.old_sentiment) == (before[key].day, before[key].input_text, before[key].sentiment)
        assert r.changed == (r.sentiment != r.old_sentiment)
    assert not any(r.changed for r in indexing.relabel_index(spark, index, scorer).collect())
    # merged documents and those of a stream join the full version, and the next one takes them in
    one = indexing.read_index(spark, index).limit(1).cache()
    indexing.upsert_documents(spark, index, one.withColumn("sentiment", F.lit("merged")))
    indexing.write_index(one.withColumn("message_id", F.lit("new")), index, "stream.0")
    for read in (indexing.read_index, indexing.compact_index, indexing.read_index):
        after = {r.message_id: r for r in read(spark, index).collect()}
        assert after.keys() == before.keys() | {"new"} and after[one.first().message_id].sentiment == "merged"
    assert "Join" not in indexing.read_index(spark, index)._jdf.queryExecution().toString()
