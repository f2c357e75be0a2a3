"""Reports over comments and chat against row-by-row versions, and training on real rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import brute
import pytest
from landed_tables import data_dir

from chatpulse.functions.text import clean_text
from chatpulse.operators.nearby import sums_within
from chatpulse.operators.scoring import Scorer
from chatpulse.operators.vocabulary import fit_capped_vocabulary, stored_vocabulary, take_texts, vocabulary_changes
from chatpulse.plans import audience
from chatpulse.plans.comments import video_comments
from chatpulse.sources.tables import read_table

FOLDER = data_dir("sf0.001")


@pytest.fixture(scope="module")
def label():
    lookup, weights = brute.load_bundle(FOLDER, "retrained_tensors")

    def of(text):
        ids = brute.serving_sequence(text, lookup)
        score = None if ids is None else brute.forward(ids, weights)
        return score, brute.band(score)

    return of


@pytest.fixture(scope="module")
def chat(spark, label):
    rows = {r.id: r for r in read_table(spark, FOLDER, "chat_records").collect()}
    return [(r, *label(r.message)) for r in rows.values()]


def test_searched_topics(spark, chat, label):
    messages = defaultdict(list)
    for r, *labelled in chat:
        messages[r.video_id].append(labelled)
    for r in video_comments(spark, FOLDER).collect():
        messages[r.video_id].append(label(r.text))
    videos = defaultdict(set)
    for page in read_table(spark, FOLDER, "search_pages").collect():
        topic = " ".join(w for w in page.query.strip(" ").split(" ") if w).lower()
        videos[topic] |= {i.id.videoId for i in page["items"] or [] if i.id.kind == "youtube#video"} - {None}
    found = {r.topic: r for r in audience.searched_topic_sentiment(spark, FOLDER).collect()}
    assert found.keys() == videos.keys() and any(r.n_scored for r in found.values())
    for topic, own in videos.items():
        all_of = [m for v in own for m in messages[v]]
        scores, r = [s for s, _ in all_of if s is not None], found[topic]
        assert (r.n_videos, r.n_messages, r.n_scored) == (len(own), len(all_of), len(scores))
        assert r.mean_score == (pytest.approx(sum(scores) / len(scores)) if scores else None)
        assert r.negative_share == (pytest.approx(sum(b == "Negative" for _, b in all_of) / len(scores)) if scores else None)


def test_words_of_negative_messages(spark, chat):
    counts, totals = defaultdict(Counter), defaultdict(Counter)
    for r, score, band in chat:
        if score is not None:
            for word in {"", *brute.clean(r.message).split()}:
                counts[r.video_id, word].update(["all", band])
            totals[r.video_id].update(["all", band])
    ranked = defaultdict(list)
    for (video, word), n in counts.items():
        share, usual = n["Negative"] / max(totals[video]["Negative"], 1), n["all"] / totals[video]["all"]
        if word and n["Negative"] >= 2 and share > usual:
            ranked[video].append((-round((share - usual) * share / usual, 6), word, n["Negative"], n["all"]))
    expected = {(v, i): row for v, rows in ranked.items() for i, row in enumerate(sorted(rows)[:5], 1)}
    found = audience.negative_driver_words(spark, FOLDER, k=5, least=2).collect()
    assert {(r.video_id, r["rank"]): (-r.score, r.word, r.n_negative, r.n_messages) for r in found} == expected and expected


def test_first_messages(spark, chat):
    own = defaultdict(list)
    for r, score, band in chat:
        try:
            ts = dt.datetime.fromisoformat(r.datetime)
        except (TypeError, ValueError):
            continue
        if r.author and r.author.name is not None:
            own[r.video_id, r.author.name].append((ts.replace(tzinfo=ts.tzinfo or dt.timezone.utc), r.id, score, band))
    expected = {}
    for key, rows in own.items():
        _, i, score, band = min(rows)
        if band == "Negative":
            expected[key] = (i, pytest.approx(score), len(rows))
    found = audience.negative_first_messages(spark, FOLDER).collect()
    assert {(r.video_id, r.author): (r.message_id, r.score, r.n_messages) for r in found} == expected and expected


@pytest.mark.parametrize("radius", [100.0, 3000.0, 30_000.0])
def test_sums_within_a_radius(spark, radius):
    """Crowded places, and made-up ones at the poles, on the date line and on each other's edge."""
    chance = random.Random(1)
    spots = [(20 + chance.gauss(0, 1), 79 + chance.gauss(0, 1)) for _ in range(250)]
    spots += [(90.0, 0.0), (89.5, 10.0), (89.6, -170.0), (-90.0, 5.0), (0.0, 180.0), (0.1, -179.9), (0.0, -180.0), (0.0, 0.0), (-0.5, 0.0)]
    rows = [(lat, lon, 1, i * 0.5) for i, (lat, lon) in enumerate(spots)]

    def apart(a, b):
        (p1, l1), (p2, l2) = (map(math.radians, x[:2]) for x in (a, b))
        h = math.sin((p1 - p2) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l1 - l2) / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(min(h, 1)))

    found = sums_within(spark.createDataFrame(rows, "latitude double, longitude double, n int, total double"), radius, ["n", "total"])
    found = {(r.latitude, r.longitude): (r.n, r.total) for r in found.collect()}
    assert len(found) == len(rows)
    for a in rows:
        near = [b for b in rows if apart(a, b) <= radius]
        assert found[a[:2]] == (len(near), pytest.approx(sum(b[3] for b in near)))


def test_places_are_not_copied_for_empty_cubes(spark, monkeypatch):
    rows = [(10.0 * i, 20.0 * i, 1) for i in range(5)]   # made-up places, far from each other
    spots = spark.createDataFrame(rows, "latitude double, longitude double, n int")
    sizes, join = [], type(spots).join
    monkeypatch.setattr(type(spots), "join", lambda left, *given: sizes.append(left.count()) or join(left, *given))
    assert sorted(map(tuple, sums_within(spots, 100.0, ["n"]).collect())) == rows
    assert max(sizes) == len(rows)


def test_mood_around_places(spark):
    mood = audience.local_viewer_mood(spark, FOLDER, radius_km=30_000).collect()
    alone = audience.local_viewer_mood(spark, FOLDER, radius_km=1e-9).collect()
    assert len(mood) == len(alone) and {r.n_videos for r in mood} == {len(mood)}
    assert {r.n_messages for r in mood} == {sum({(r.latitude, r.longitude): r.n_messages for r in alone}.values())}


def test_vocabulary_from_stored_counts(spark, tmp_path):
    reviews = read_table(spark, data_dir("sf0.01"), "reviews").select("review_id", clean_text("text").alias("cleaned"))
    whole = {r.token: (r.token_id, r.freq) for r in fit_capped_vocabulary(reviews, "review_id", "cleaned", 300).collect()}
    for order in ([0, 1, 2], [2, 2, 0, 1]):  # in any order, and one batch twice
        store = f"{tmp_path}/{len(order)}"
        for part in order:
            last = take_texts(reviews.where(f"review_id % 3 = {part}"), "review_id", "cleaned", store, f"part-{part}", 300)
        assert {r.token: (r.token_id, r.freq) for r in last.collect()} == whole
    changes = {r.token: r for r in vocabulary_changes(spark, store, "part-2", "part-1").collect()}
    first = {r.token: r.token_id for r in stored_vocabulary(spark, store, "part-2").collect()}
    assert changes.keys() == first.keys() | whole.keys() and len(changes) > 300
    assert all((r.old_id, r.new_id) == (first.get(t), whole.get(t, (None,))[0]) for t, r in changes.items())
    assert all(r.freq == whole[t][1] for t, r in changes.items() if t in whole) and all(r.freq for r in changes.values())
