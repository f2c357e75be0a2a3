"""Straightforward single-row versions of cleaning, encoding and the forward pass."""

import math

import numpy as np
import pyarrow.parquet as pq


def clean(text):
    """Reads the text once: tags that close on their own line are skipped, letters are
    gathered into words, white space ends a word and everything else is passed over."""
    if text is None:
        return None
    text, words, i = text.lower(), [""], 0
    while i < len(text):
        close = text.find(">", i) if text[i] == "<" else -1
        if close > 0 and "\n" not in text[i:close]:
            i = close
        elif text[i].isspace():
            words.append("")
        elif "a" <= text[i] <= "z":
            words[-1] += text[i]
        i += 1
    return " ".join(filter(None, words))


def load_bundle(folder, weights="model_tensors"):
    vocab = pq.read_table(f"{folder}/model_vocab.parquet").to_pydict()
    lookup = dict(zip(vocab["token"], vocab["token_id"]))
    t = pq.read_table(f"{folder}/{weights}.parquet").to_pydict()
    mats = {}
    for name, row, values in zip(t["tensor"], t["row"], t["values"]):
        mats.setdefault(name, {})[row] = values
    w = {k: np.array([v[i] for i in sorted(v)], dtype=np.float64) for k, v in mats.items()}
    return lookup, w


def serving_sequence(text, lookup):
    c = clean(text)
    if not c:
        return None
    words = c.split(" ")
    ids = [lookup[x] for x in words if x in lookup]
    return ids + [0] * (len(words) - len(ids))


def sig(x):
    return 1.0 / (1.0 + np.exp(-x))


def forward(seq, w):
    h1 = np.zeros(32)
    h2 = np.zeros(100)
    c2 = np.zeros(100)
    for i in seq:
        x = w["embedding"][i]
        h1 = np.tanh(x @ w["rnn_kernel"] + h1 @ w["rnn_recurrent"] + w["rnn_bias"][0])
        z = h1 @ w["lstm_kernel"] + h2 @ w["lstm_recurrent"] + w["lstm_bias"][0]
        ig, fg, g, og = sig(z[:100]), sig(z[100:200]), np.tanh(z[200:300]), sig(z[300:])
        c2 = fg * c2 + ig * g
        h2 = og * np.tanh(c2)
    return float(sig(h2 @ w["dense_kernel"][:, 0] + w["dense_bias"][0, 0]))


def band(p):
    if p is None or math.isnan(p):
        return "NA"
    if p < 0.4:
        return "Negative"
    if p <= 0.7:
        return "Neutral"
    return "Positive"
