import json
import os
import tempfile

from chatpulse.sources.landed import fetch_comment_pages, read_chat_json, read_comment_pages_json


def _write_lines(lines):
    folder = tempfile.mkdtemp(prefix="landed-test-")
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_chat_json_with_malformed_line(spark):
    # made-up chat records for the test; the third line is deliberately broken JSON
    lines = [json.dumps({"id": "m1", "video_id": "v1", "datetime": "2026-03-04 12:22:18",
                         "author": {"name": "ann"}, "message": "good film", "received_at": "2026-03-04T12:22:19Z"}),
             json.dumps({"id": "m2", "video_id": "v1", "datetime": None, "author": None,
                         "message": None, "received_at": "2026-03-04T12:22:20Z"}),
             '{"id": "m3", "video_id": ']
    good, bad = read_chat_json(spark, _write_lines(lines))
    assert sorted(r.id for r in good.collect()) == ["m1", "m2"]
    rejects = bad.collect()
    assert len(rejects) == 1 and rejects[0].reason == "malformed_json" and rejects[0].raw.startswith('{"id": "m3"')


def test_comment_pages_json(spark):
    # a made-up three-page chain: the middle page has no items, the last has no next token
    pages = [{"page_id": 1, "video_id": "v", "page_token": None, "next_page_token": "a",
              "fetched_at": "2026-03-04T00:00:00Z",
              "items": [{"id": "c1", "snippet": {"videoId": "v", "totalReplyCount": 0,
                                                 "topLevelComment": {"snippet": {"textDisplay": "hi"}}}}]},
             {"page_id": 2, "video_id": "v", "page_token": "a", "next_page_token": "b",
              "fetched_at": "2026-03-04T00:00:01Z", "items": []},
             {"page_id": 3, "video_id": "v", "page_token": "b", "next_page_token": None,
              "fetched_at": "2026-03-04T00:00:02Z",
              "items": [{"id": "c2", "snippet": {"videoId": "v", "totalReplyCount": 0,
                                                 "topLevelComment": {"snippet": {"textDisplay": "yo"}}}}]}]
    good, bad = read_comment_pages_json(spark, _write_lines([json.dumps(p) for p in pages]))
    from chatpulse.operators.comments import order_chains
    steps = {r.page_id: r.step for r in order_chains(good).collect()}
    assert steps == {1: 0, 2: 1, 3: 2} and bad.count() == 0


def test_fetch_follows_tokens(spark):
    # made-up service responses keyed by (video, token)
    responses = {("v1", None): {"items": [{"id": "a"}], "nextPageToken": "t1"},
                 ("v1", "t1"): {"items": [], "nextPageToken": "t2"},
                 ("v1", "t2"): {"items": [{"id": "b"}]},
                 ("v2", None): {"items": [{"id": "c"}]}}

    def fetch(video_id, token):
        return responses[(video_id, token)]

    ids = spark.createDataFrame([("v1",), ("v2",), ("v1",)], "video_id string")
    rows = fetch_comment_pages(ids, fetch).collect()
    got = sorted((r.video_id, r.page_index, r.page_token, r.next_page_token, [i.id for i in r["items"]]) for r in rows)
    assert got == [("v1", 0, None, "t1", ["a"]), ("v1", 1, "t1", "t2", []), ("v1", 2, "t2", None, ["b"]),
                   ("v2", 0, None, None, ["c"])]


def test_chat_json_stream_keeps_malformed_lines_aside(spark):
    from chatpulse.session import scratch_path
    from chatpulse.sources.landed import read_chat_json_stream
    from chatpulse.streaming.runner import drain_to_files
    # made-up chat lines; the second one is deliberately cut short
    folder = _write_lines([json.dumps({"id": "a", "video_id": "v", "message": "hi", "received_at": "2026-03-04T00:00:00Z"}),
                           '{"id": "b", "video_id": '])
    base = scratch_path(spark, "chat-json-stream")
    rows = drain_to_files(read_chat_json_stream(spark, folder), f"{base}/t", f"{base}/c").collect()
    good = [r for r in rows if r["_corrupt_record"] is None]
    bad = [r for r in rows if r["_corrupt_record"] is not None]
    assert [r.id for r in good] == ["a"] and len(bad) == 1
