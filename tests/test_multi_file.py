"""Jobs over tables that are folders of part files, merges that keep what they don't
touch, and counts that a future-dated message must not disturb."""

import datetime as dt

import pytest
from landed_tables import data_dir
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chatpulse.operators.search import upsert_catalogue
from chatpulse.plans import streams
from chatpulse.sources.tables import read_table, read_table_stream
from chatpulse.streaming import indexing
from chatpulse.streaming.chat import windowed_counts


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    """The same tables as folders of three files each."""
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ("chat_records", "feed_records", "result_records", "model_vocab", "model_tensors"):
        read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    streams.quarantined_records, streams.input_topic_texts, streams.streamed_chat_messages,
    streams.deduplicated_chat_stream, streams.index_result_stream, streams.video_minute_counts])
def test_streams_read_folders_of_files(spark, split_tables, job):
    one, many = job(spark, data_dir("sf0.001")), job(spark, split_tables)
    assert one.count() > 0
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_merging_into_a_streamed_index_keeps_all_other_documents(spark, tmp_path):
    index = str(tmp_path / "index")
    source = read_table_stream(spark, data_dir("sf0.001"), "result_records")
    indexing.start_indexing(spark, source, index, str(tmp_path / "rejects"), str(tmp_path / "progress"), echo=False)
    before = indexing.read_index(spark, index)
    ids = {r.message_id for r in before.collect()}
    changed = before.orderBy("message_id").limit(1).withColumn("sentiment", F.lit("changed")).cache()
    for _ in range(2):
        after = indexing.upsert_documents(spark, index, changed)
    rows = after.collect()
    assert {r.message_id for r in rows} == ids and len(rows) == len(ids)
    assert [r.message_id for r in rows if r.sentiment == "changed"] == [changed.first().message_id]
    rejected = spark.read.parquet(str(tmp_path / "rejects"))
    assert rejected.join(before, F.concat_ws(":", "topic", "partition", "offset") == before.message_id).isEmpty()


def test_a_catalogue_that_cannot_be_read_is_not_overwritten(spark, tmp_path):
    path = str(tmp_path / "catalogue")
    spark.range(3).write.parquet(path)  # another table lies there
    fetch = spark.sql("select 'v' video_id, timestamp'2026-03-02' fetched_at, 't' title, 'd' description, "
                      "1d latitude, 2d longitude")
    with pytest.raises(AnalysisException):
        upsert_catalogue(spark, path, fetch)
    assert spark.read.parquet(path).count() == 3


class _Unscored:
    """Stands in for the scorer: every message is neutral."""

    def score_texts(self, df, text_col, keep):
        return df.select(*keep).withColumn("sentiment", F.lit("Neutral"))
