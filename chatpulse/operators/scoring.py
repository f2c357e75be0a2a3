"""Scoring text with a bundle: clean, encode, pad, run the network, bucket.

The whole path is map-only.  Cleaning, word counts, padding and the sentiment bands
are native expressions; the dictionary lookup and the network run in Arrow-batched
pandas UDFs over broadcast weights, where each batch is regrouped by sequence length
so the recurrent steps are dense matrix products.  Nothing is shuffled, so the same
transform serves batch tables and streams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.functions.labels import bucket_sentiment
from chatpulse.functions.sequences import pad_fixed, pad_to_word_count
from chatpulse.functions.text import clean_text, word_count
from chatpulse.operators.bundle import WORD_COUNT_PADDING, ModelBundle
from chatpulse.operators.network import Network, network_from_tensors, predict, predict_joined
from chatpulse.operators.vocabulary import make_dictionary_encoder
from chatpulse.session import ship_package

_CACHED: list = [None, {}]


def _network_for(weights_broadcast, dtype=np.float64):
    """The network of a broadcast, built once per worker process, broadcast value and precision."""
    value = weights_broadcast.value
    if _CACHED[0] is not value:
        _CACHED[0], _CACHED[1] = value, {}
    if dtype not in _CACHED[1]:
        _CACHED[1][dtype] = network_from_tensors(value, dtype)
    return _CACHED[1][dtype]


def make_score_udf(weights_broadcast):
    """pandas UDF: id sequence -> probability; null sequences give null."""
    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net = _network_for(weights_broadcast)
        for seqs in batches:
            present = seqs.notna().to_numpy()
            out = np.full(len(seqs), np.nan)
            if present.any():
                out[present] = predict(net, list(seqs[present]))
            yield pd.Series(np.where(present, out, None), dtype=object).astype("float64")
    return score


def _serving_ids(texts: pa.Array, tokens: pa.Array, numbers: np.ndarray, padding: str) -> tuple[np.ndarray, np.ndarray]:
    """Network inputs of cleaned texts, one after another, and the length of each."""
    split = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(split).to_numpy().astype(np.int64)
    found = pc.index_in(split.flatten(), value_set=tokens)
    known = found.is_valid().to_numpy(zero_copy_only=False)
    ids, owner = numbers[found.drop_null().to_numpy()], np.repeat(np.arange(len(sizes)), sizes)[known]
    counts = np.bincount(owner, minlength=len(sizes))
    place = np.arange(len(ids)) - (np.cumsum(counts) - counts)[owner]
    if padding != WORD_COUNT_PADDING:  # zeros come first, and the last ids stay
        sizes = np.full(len(sizes), int(padding.split("-")[1]))
        place += (sizes - counts)[owner]
        ids, owner, place = (x[place >= 0] for x in (ids, owner, place))
    joined = np.zeros(sizes.sum(), numbers.dtype)
    joined[(np.cumsum(sizes) - sizes)[owner] + place] = ids
    return joined, sizes


#: Characters of text that are scored together.  A long text takes as many steps as it has words,
#: and steps cost next to nothing more when other long texts take them too.
TOGETHER = 1 << 23


def _together(batches: Iterator[pd.Series]) -> Iterator[list[pa.Array]]:
    """Texts of many batches, kept as Arrow arrays: as strings of Python they take several times the memory."""
    held, size = [], 0
    for texts in batches:
        held.append(pa.array(texts, pa.string(), from_pandas=True))
        size += held[-1].nbytes
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


#: Scores in single precision take half the time and were off by less than 1e-6, over texts of up to
#: 12,520 words.  Closer to a threshold than this, they don't settle a label.
DOUBTFUL = 1e-3


def predict_sides(rough: Network, net: Network, ids: np.ndarray, sizes: np.ndarray, thresholds: tuple[float, ...]) -> np.ndarray:
    """Probabilities that lie on the right side of each threshold, but may be a little off elsewhere.
    ``rough`` is ``net`` in single precision."""
    out = predict_joined(rough, ids, sizes)
    doubtful = ~(np.abs(out[:, None] - np.array(thresholds)) > DOUBTFUL).all(axis=1)
    if doubtful.any():
        out[doubtful] = predict_joined(net, ids[np.repeat(doubtful, sizes)], sizes[doubtful])
    return out


def make_text_score_udf(weights_broadcast, vocab_broadcast, padding: str, thresholds: tuple[float, ...] | None = None):
    """pandas UDF: cleaned text -> probability in one pass (encode, pad, run the network);
    null or '' gives null.  With ``thresholds``, only its side of each of them is exact."""
    @F.pandas_udf(T.DoubleType())
    def score_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net, lookup = _network_for(weights_broadcast), vocab_broadcast.value
        tokens, numbers = pa.array(list(lookup), pa.string()), np.fromiter(lookup.values(), np.int32, len(lookup))
        for held in _together(batches):
            # identical texts (frequent in chat) run through the network once
            coded = pa.concat_arrays(held).dictionary_encode()
            out = np.full(len(coded.dictionary) + 1, np.nan)  # the last one stands for null
            present = np.flatnonzero(pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False))
            if len(present):
                inputs = _serving_ids(coded.dictionary.take(pa.array(present)), tokens, numbers, padding)
                out[present] = (predict_joined(net, *inputs) if thresholds is None else
                                predict_sides(_network_for(weights_broadcast, np.float32), net, *inputs, thresholds))
            out = out[coded.indices.fill_null(len(out) - 1).to_numpy()]
            for part in np.split(out, np.cumsum([len(t) for t in held])[:-1]):
                yield pd.Series(part)
    return score_text


#: Session setting: partitions to deal rows into before batch scoring, for inputs of few
#: splits.  Unset, nothing is shuffled.
SPREAD_SETTING = "chatpulse.scoring.partitions"


class Scorer:
    """Broadcasts one bundle's weights and vocabulary and builds scoring columns."""

    def __init__(self, spark: SparkSession, bundle: ModelBundle, spread_to: int | None = None):
        ship_package(spark)
        self.spread_to = spread_to or int(spark.conf.get(SPREAD_SETTING, "0"))
        self.bundle = bundle
        weights = bundle.weight_arrays()
        self.embedding_rows = int(weights["embedding"].shape[0])
        sc = spark.sparkContext
        self.weights = sc.broadcast(weights)
        self.vocab = sc.broadcast(bundle.vocabulary_dict(self.embedding_rows))
        self.encode = make_dictionary_encoder(self.vocab)
        self.score = make_score_udf(self.weights)
        self.score_text = make_text_score_udf(self.weights, self.vocab, bundle.padding)
        self.rough_score_text = make_text_score_udf(self.weights, self.vocab, bundle.padding, (bundle.low, bundle.high))

    def sequence(self, cleaned: Column, padding: str | None = None) -> Column:
        """The network input for cleaned text; null when nothing survived cleaning."""
        padding = padding or self.bundle.padding
        ids = self.encode(cleaned)
        if padding == WORD_COUNT_PADDING:
            seq = pad_to_word_count(ids, word_count(cleaned))
        else:
            seq = pad_fixed(ids, int(padding.split("-")[1]))
        return F.when(cleaned.isNotNull() & (cleaned != ""), seq)

    def score_texts(self, df: DataFrame, text_col: str, keep: list[str] | None = None) -> DataFrame:
        """Add ``cleaned``, ``score`` and ``sentiment`` for a text column.

        Text that cleans to nothing (or null) gets a null score and the label NA.  Rows are
        scored in the partitions they come in, unless batch scoring is told to spread them.
        """
        return self._with_sentiment(df, text_col, keep, self.score_text)

    def label_texts(self, df: DataFrame, text_col: str, keep: list[str] | None = None) -> DataFrame:
        """Add ``cleaned`` and ``sentiment`` as ``score_texts`` does, in about half the time, without scores."""
        return self._with_sentiment(df, text_col, keep, self.rough_score_text).drop("score")

    def _with_sentiment(self, df: DataFrame, text_col: str, keep: list[str] | None, score_text) -> DataFrame:
        cols = keep if keep is not None else df.columns
        staged = df.select(*cols, *([] if text_col in cols else [text_col]))
        if self.spread_to and not staged.isStreaming:
            staged = staged.repartition(self.spread_to)
        staged = staged.withColumn("cleaned", clean_text(F.col(text_col)))
        staged = staged.withColumn("score", score_text(F.col("cleaned")))
        return staged.withColumn("sentiment", bucket_sentiment(F.col("score"), self.bundle.low, self.bundle.high))


def external_model_udf(make_predict_fn, length: int, batch_size: int = 256):
    """Score id sequences with a caller's own model through Spark ML's ``predict_batch_udf``.

    ``make_predict_fn()`` runs once per Python worker and returns ``predict(ids)`` mapping
    a (rows, steps) int array to one probability per row (for example an ONNX session);
    sequences must have ``length`` ids, as fixed-length padding gives.
    """
    from pyspark.ml.functions import predict_batch_udf
    return predict_batch_udf(make_predict_fn, return_type=T.DoubleType(), batch_size=batch_size,
                             input_tensor_shapes=[[length]])
