import numpy as np
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from chatpulse.operators.bundle import ModelBundle, tensors_table
from chatpulse.operators.scoring import Scorer, external_model_udf
from chatpulse.plans import model as M
from chatpulse.plans import reviews as R
from chatpulse.session import scratch_path
from landed_tables import data_dir
from oracle import duck


def test_full_vocabulary_equals_string_indexer(spark):
    folder = data_dir("sf0.01")
    occ = R.review_token_occurrences(spark, folder)
    indexer = StringIndexer(inputCol="token", outputCol="idx", stringOrderType="frequencyDesc").fit(occ)
    want = {t: i for i, t in enumerate(indexer.labels)}
    got = {r.token: r.token_id for r in R.full_review_vocabulary(spark, folder).collect()}
    assert got == want


def test_scores_equal_after_save_and_load(spark):
    folder = data_dir("sf0.001")
    landed = M.landed_bundle(spark, folder)
    path = scratch_path(spark, "bundle-test")
    landed.save(path)
    reloaded = ModelBundle.load(spark, path)
    texts = spark.read.parquet(f"{folder}/reviews.parquet").select("review_id", "text")
    a = {r.review_id: r.score for r in Scorer(spark, landed).score_texts(texts, "text").collect()}
    b = {r.review_id: r.score for r in Scorer(spark, reloaded).score_texts(texts, "text").collect()}
    assert a == b


def test_tiny_network_matches_recursive_sql(spark):
    # a made-up one-unit simple recurrent network over a four-word vocabulary
    weights = {"embedding": np.array([[0.3], [-1.2], [0.8], [2.0]], dtype=np.float32),
               "rnn_kernel": np.array([[1.5]], dtype=np.float32),
               "rnn_recurrent": np.array([[0.7]], dtype=np.float32),
               "rnn_bias": np.array([[-0.1]], dtype=np.float32),
               "dense_kernel": np.array([[2.5]], dtype=np.float32),
               "dense_bias": np.array([[0.2]], dtype=np.float32)}
    vocab = spark.createDataFrame([("good", 1, 5), ("bad", 2, 4), ("film", 3, 3)],
                                  "token string, token_id int, freq bigint")
    bundle = ModelBundle(tensors_table(spark, weights).drop("n_values"), vocab)
    # made-up texts: known, unknown and empty after cleaning
    texts = ["good film", "bad bad film", "good odd film words", "film", "!!!", "bad good"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: r.score for r in Scorer(spark, bundle).score_texts(df, "text").collect()}
    con = duck(data_dir("sf0.001"))
    con.execute("CREATE TABLE w AS SELECT * FROM (VALUES (0, 0.3), (1, -1.2), (2, 0.8), (3, 2.0)) t(id, e)")
    seqs = {0: [1, 3], 1: [2, 2, 3], 2: [1, 3, 0, 0], 3: [3], 5: [2, 1]}
    for row_id, seq in seqs.items():
        values = ", ".join(f"({i + 1}, {v})" for i, v in enumerate(seq))
        sql = f"""
        WITH RECURSIVE s(pos, id) AS (VALUES {values}),
        h(pos, v) AS (SELECT 0, 0.0::DOUBLE
                      UNION ALL
                      SELECT h.pos + 1, tanh(CAST(w.e AS REAL)::DOUBLE * CAST(1.5 AS REAL)::DOUBLE
                                             + h.v * CAST(0.7 AS REAL)::DOUBLE + CAST(-0.1 AS REAL)::DOUBLE)
                      FROM h JOIN s ON s.pos = h.pos + 1 JOIN w ON w.id = s.id)
        SELECT 1 / (1 + exp(-(v * CAST(2.5 AS REAL)::DOUBLE + CAST(0.2 AS REAL)::DOUBLE))) FROM h
        ORDER BY pos DESC LIMIT 1"""
        want = con.execute(sql).fetchall()[0][0]
        assert abs(got[row_id] - want) < 1e-12, (row_id, got[row_id], want)
    assert got[4] is None


def test_external_model_udf(spark):
    def make_predict():
        def predict(ids):
            return (ids.astype(np.float64).mean(axis=1) / 10.0).clip(0, 1)
        return predict
    df = spark.createDataFrame([([1, 2, 3],), ([0, 0, 9],)], "x array<int>")
    udf = external_model_udf(make_predict, length=3, batch_size=2)
    got = sorted(r.p for r in df.select(udf(F.col("x").cast("array<float>")).alias("p")).collect())
    assert np.allclose(got, [0.2, 0.3])
