import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import brute
from chatpulse.operators import network, scoring
from chatpulse.operators.bundle import WORD_COUNT_PADDING, left_padding
from chatpulse.operators.network import network_from_tensors, predict, predict_joined
from chatpulse.operators.scoring import Scorer, _serving_ids
from chatpulse.plans import model as M
from landed_tables import data_dir


def test_batched_forward_equals_row_by_row():
    lookup, w = brute.load_bundle(data_dir("sf0.001"))
    net = network_from_tensors(w)
    rng = np.random.default_rng(7)
    seqs = [list(rng.integers(0, 5000, size=n)) for n in [0, 1, 3, 3, 17, 40, 2, 250]]
    got = predict(net, seqs, max_cells=64, max_rows=3)
    want = [brute.forward(s, w) for s in seqs]
    assert np.allclose(got, want, atol=1e-12)
    # an empty sequence scores the output bias through the sigmoid
    assert abs(got[0] - 1 / (1 + np.exp(-w["dense_bias"][0, 0]))) < 1e-12


def test_leading_padding_runs_once(monkeypatch):
    _, w = brute.load_bundle(data_dir("sf0.001"))
    taken, step = [], network._Runner.step
    monkeypatch.setattr(network._Runner, "step", lambda run, ids: taken.append(len(ids)) or step(run, ids))
    seqs = [[0] * (40 - n) + list(range(1, n + 1)) for n in (0, 1, 2, 5)] * 3
    assert np.allclose(predict(network_from_tensors(w), seqs), [brute.forward(s, w) for s in seqs], atol=1e-12)
    assert sum(taken) == 40 + 3 * (1 + 2 + 5)


def test_common_first_ids_run_once(monkeypatch):
    _, w = brute.load_bundle(data_dir("sf0.001"))
    taken, step = [], network._Runner.step
    monkeypatch.setattr(network._Runner, "step", lambda run, ids: taken.append(len(ids)) or step(run, ids))
    seqs = [[first, *range(1, n)] for first in (7, 9) for n in (1, 2, 3, 6)] + [[], [0, 0], [0, 5]]
    for dtype, off in ((np.float64, 1e-12), (np.float32, 1e-6)):
        taken.clear()
        assert np.allclose(predict(network_from_tensors(w, dtype), seqs, max_rows=4), [brute.forward(s, w) for s in seqs], atol=off)
        # both first ids, what follows them, two zeros, and the id behind one zero
        assert sum(taken) == 2 + 2 * (1 + 2 + 5) + 2 + 1


def test_texts_are_encoded_side_by_side():
    texts = pa.array(["good bad good", "unheard", "bad unheard good bad"])   # made-up comments
    given = texts, pa.array(["good", "bad"]), np.array([7, 9], np.int32)
    ids, sizes = _serving_ids(*given, WORD_COUNT_PADDING)
    assert ids.tolist() == [7, 9, 7, 0, 9, 7, 9, 0] and sizes.tolist() == [3, 1, 4]
    ids, sizes = _serving_ids(*given, left_padding(2))
    assert ids.tolist() == [9, 7, 0, 0, 7, 9] and sizes.tolist() == [2, 2, 2]


def test_texts_of_several_batches_are_scored_in_order(spark):
    # made-up comments, some of them empty or missing
    texts = ["good", None, "bad film", "", "a very good film", "bad", None, "good good"]
    scorer = M.Scorer(spark, M.landed_bundle(spark, data_dir("sf0.001")))

    def scores():
        rows = scorer.score_texts(spark.createDataFrame(list(enumerate(texts)), "n int, text string").coalesce(1), "text").collect()
        return {r.n: r.score for r in rows}

    together, setting = scores(), "spark.sql.execution.arrow.maxRecordsPerBatch"
    given = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        assert scores() == together
    finally:
        spark.conf.set(setting, given)
    assert [n for n, score in sorted(together.items()) if score is None] == [1, 3, 6]


def test_scored_reviews_match_row_by_row(spark):
    folder = data_dir("odd")
    lookup, w = brute.load_bundle(folder)
    reviews = pq.read_table(f"{folder}/reviews.parquet").to_pydict()
    want = {}
    for rid, text in zip(reviews["review_id"], reviews["text"]):
        seq = brute.serving_sequence(text, lookup)
        p = None if seq is None else brute.forward(seq, w)
        want[rid] = (p, brute.band(p))
    got = {r.review_id: (r.score, r.sentiment) for r in M.scored_reviews(spark, folder).collect()}
    assert got.keys() == want.keys()
    for rid, (p, label) in want.items():
        gp, gl = got[rid]
        if p is None:
            assert gp is None and gl == "NA"
        else:
            assert abs(gp - p) < 1e-9
            if min(abs(p - 0.4), abs(p - 0.7)) > 1e-6:
                assert gl == label


def test_validation_metrics_shape(spark):
    row = M.bundle_validation_metrics(spark, data_dir("sf0.01")).collect()
    assert len(row) == 1
    assert row[0].n == 176
    assert 0 <= row[0].accuracy <= 1 and row[0].loss > 0


def test_bundle_round_trip(spark):
    folder = data_dir("sf0.001")
    table = {(r["tensor"], r["row"]): r["values"] for r in pq.read_table(f"{folder}/model_tensors.parquet").to_pylist()}
    got = {(r.tensor, r.row): r["values"] for r in M.saved_bundle_tensors(spark, folder).collect()}
    assert got.keys() == table.keys()
    for k, v in table.items():
        assert np.array_equal(np.array(got[k], dtype=np.float32), np.array(v, dtype=np.float32))
    vocab = M.loaded_bundle_vocabulary(spark, folder).collect()
    assert len(vocab) == 4999
    assert {(r.padding, r.low, r.high, r.n_tensors) for r in vocab} == {("word-count", 0.4, 0.7, 9)}


def test_labels_near_a_threshold_come_from_exact_scores(monkeypatch):
    _, w = brute.load_bundle(data_dir("sf0.001"))
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 30, size=200)
    ids = rng.integers(0, 5000, size=sizes.sum())
    net, rough = network_from_tensors(w), network_from_tensors(w, np.float32)
    exact = predict_joined(net, ids, sizes)
    off = predict_joined(rough, ids, sizes) - exact
    assert 0 < np.abs(off).max() < 1e-6
    # thresholds that single precision puts on the wrong side of a score
    thresholds = tuple(exact[i] + off[i] / 2 for i in np.argsort(-np.abs(off))[:2])
    runs = []
    monkeypatch.setattr(scoring, "predict_joined", lambda n, i, s: runs.append((n, len(s))) or predict_joined(n, i, s))
    found = scoring.predict_sides(rough, net, ids, sizes, thresholds)
    for threshold in thresholds:
        assert ((found < threshold) == (exact < threshold)).all()
    assert runs[0] == (rough, 200) and runs[1][0] is net and 2 <= runs[1][1] < 200


def test_labels_equal_those_of_scores(spark):
    folder = data_dir("sf0.01")
    scorer = Scorer(spark, M.landed_bundle(spark, folder, "retrained_tensors"))
    texts = spark.read.parquet(f"{folder}/chat_records.parquet").select("id", "message")
    scored = scorer.score_texts(texts, "message").drop("score")
    labelled = scorer.label_texts(texts, "message")
    assert labelled.columns == scored.columns and labelled.select("sentiment").distinct().count() == 4
    assert labelled.exceptAll(scored).isEmpty() and scored.exceptAll(labelled).isEmpty()
