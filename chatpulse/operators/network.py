"""Recurrent sentiment networks as NumPy arrays: layout, forward pass and helpers.

A network is an embedding, a stack of recurrent layers and one sigmoid unit:

* simple recurrent layer: ``h_t = tanh(x_t K + h_{t-1} R + b)``;
* LSTM layer: ``z = x_t K + h_{t-1} R + b`` split into gate blocks in the order input,
  forget, cell, output; ``c_t = f c_{t-1} + i g``, ``h_t = o tanh(c_t)`` with sigmoid
  gates and a tanh cell candidate;
* every layer but the last passes its whole sequence on; the last passes its final
  state to ``p = sigmoid(h K_d + b_d)``.

States start at zero.  Id 0 is an ordinary input row of the embedding (there is no
mask), and each row runs over its own length only, so a score never depends on which
other rows share its batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Layer:
    kind: str            # "rnn" or "lstm"
    kernel: np.ndarray   # (inputs, units) or (inputs, 4 * units)
    recurrent: np.ndarray
    bias: np.ndarray

    @property
    def units(self) -> int:
        return self.recurrent.shape[0]


@dataclass
class Network:
    embedding: np.ndarray
    layers: list[Layer]
    dense_kernel: np.ndarray
    dense_bias: np.ndarray
    _first_input: np.ndarray | None = field(default=None, repr=False)

    def first_layer_input(self) -> np.ndarray:
        """Embedding rows already multiplied into the first layer (one lookup per step)."""
        if self._first_input is None:
            first = self.layers[0]
            self._first_input = self.embedding @ first.kernel + first.bias
        return self._first_input


# Tensor names of each architecture, in the layout of a weights table (tensor, row, values).
MAIN_TENSORS = ("embedding", "rnn_kernel", "rnn_recurrent", "rnn_bias", "lstm_kernel",
                "lstm_recurrent", "lstm_bias", "dense_kernel", "dense_bias")
SIMPLE_TENSORS = ("embedding", "rnn_kernel", "rnn_recurrent", "rnn_bias", "dense_kernel", "dense_bias")
STACKED_TENSORS = ("embedding", "rnn1_kernel", "rnn1_recurrent", "rnn1_bias", "rnn2_kernel",
                   "rnn2_recurrent", "rnn2_bias", "dense_kernel", "dense_bias")


def network_from_tensors(t: dict[str, np.ndarray], dtype=np.float64) -> Network:
    """Build a network from named 2-D tensors (main, simple or stacked layout)."""
    a = {k: np.asarray(v, dtype=dtype) for k, v in t.items()}
    layers: list[Layer] = []
    if "lstm_kernel" in a:
        layers.append(Layer("rnn", a["rnn_kernel"], a["rnn_recurrent"], a["rnn_bias"].reshape(-1)))
        layers.append(Layer("lstm", a["lstm_kernel"], a["lstm_recurrent"], a["lstm_bias"].reshape(-1)))
    elif "rnn1_kernel" in a:
        layers.append(Layer("rnn", a["rnn1_kernel"], a["rnn1_recurrent"], a["rnn1_bias"].reshape(-1)))
        layers.append(Layer("rnn", a["rnn2_kernel"], a["rnn2_recurrent"], a["rnn2_bias"].reshape(-1)))
    else:
        layers.append(Layer("rnn", a["rnn_kernel"], a["rnn_recurrent"], a["rnn_bias"].reshape(-1)))
    return Network(a["embedding"], layers, a["dense_kernel"].reshape(-1, 1), a["dense_bias"].reshape(-1))


def sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-x))


class _Runner:
    """Runs sequences side by side, one in each column, so that every gate is one block of memory.

    ``values`` holds the outputs of all layers, with a row of ones after each but the last: what a layer
    takes in (the output below, 1 for the bias, its own output before) lies together and needs one
    matrix product.  An LSTM's sigmoid gates come first (input, forget, output).  Kernels are scaled for
    the exponential: sigmoid(x) = 1 / (1 + exp(-x)) and tanh(x) = 2 / (1 + exp(-2x)) - 1."""

    def __init__(self, net: Network):
        self.layers, begin, below, self.dtype = [], 0, 0, net.embedding.dtype
        for layer in net.layers:
            u = layer.units
            columns, scale = np.arange(u), np.full(u, -2, self.dtype)
            if layer.kind == "lstm":
                columns, scale = np.r_[:2 * u, 3 * u:4 * u, 2 * u:3 * u], np.repeat(np.array([-1, -2], self.dtype), [3 * u, u])
            if below:
                kernels = np.concatenate([layer.kernel, layer.bias[None], layer.recurrent])
                takes, begin = begin, begin + below + 1
            else:  # the first layer's input is looked up, kernel and bias included
                kernels, takes = layer.recurrent, 0
                self.first_input = np.ascontiguousarray(net.first_layer_input()[:, columns] * scale)
            self.layers.append((layer.kind, np.ascontiguousarray((kernels[:, columns] * scale).T), takes, begin, begin + u))
            below = u
        self.ones = [begin - 1 for _, _, _, begin, _ in self.layers[1:]]
        self.size = self.layers[-1][-1]
        self.begin(1)

    def begin(self, rows: int, states: tuple[np.ndarray, np.ndarray] | None = None) -> None:
        """Takes up ``rows`` sequences, from the given values and cells or from zero."""
        if states is None:
            self.values, self.cells = np.zeros((2, self.size, rows), self.dtype)
            self.values[self.ones] = 1
        else:
            self.values, self.cells = states
        self.final = np.empty((self.layers[-1][-1] - self.layers[-1][-2], rows), self.dtype)
        self.sums = [np.empty((len(kernels), rows), self.dtype) for _, kernels, *_ in self.layers]

    def outputs(self) -> np.ndarray:
        """The last layer's output at the end of each sequence."""
        self._keep(0)
        return self.final

    def _keep(self, rows: int) -> None:
        self.final[:, rows:self.values.shape[1]] = self.values[self.layers[-1][-2]:, rows:]

    def step(self, ids: np.ndarray) -> None:
        """Feeds one id to each of the first ``len(ids)`` sequences; the others have ended."""
        n = len(ids)
        if n < self.values.shape[1]:
            self._keep(n)
            self.values, self.cells = self.values[:, :n].copy(), self.cells[:, :n].copy()
            self.sums = [np.empty((len(z), n), self.dtype) for z in self.sums]
        for number, ((kind, kernels, takes, begin, end), z) in enumerate(zip(self.layers, self.sums)):
            np.matmul(kernels, self.values[takes:end], out=z)
            if not number:
                z += self.first_input[ids].T
            if kind == "lstm":
                _lstm_step(z, self.values[begin:end], self.cells[begin:end])
            else:
                _tanh_of_scaled(z, self.values[begin:end])


def _tanh_of_scaled(z: np.ndarray, out: np.ndarray) -> None:
    """tanh(x), given ``z`` = -2x.  NumPy's own tanh takes more than twice as long in double precision."""
    if out.dtype == np.float32:
        np.tanh(np.multiply(z, -0.5, out=out), out=out)
        return
    with np.errstate(over="ignore"):
        np.exp(z, out=out)
    out += 1.0
    np.divide(2.0, out, out=out)
    out -= 1.0


def _lstm_step(z: np.ndarray, h: np.ndarray, c: np.ndarray) -> None:
    """Moves the states ``h`` and ``c`` on by the scaled sums ``z``, which are used up."""
    u = len(c)
    gates, g = z[:3 * u], z[3 * u:]
    with np.errstate(over="ignore"):
        np.exp(gates, out=gates)
    gates += 1.0
    np.reciprocal(gates, out=gates)
    _tanh_of_scaled(g, g)
    g *= gates[:u]
    c *= gates[u:2 * u]
    c += g
    np.multiply(c, -2.0, out=h)
    _tanh_of_scaled(h, h)
    h *= gates[2 * u:]


def _states_after_padding(net: Network, counts: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """States after each of so many zeros: sequences that begin with padding share them."""
    run, found, wanted = _Runner(net), {}, set(counts.tolist())
    for done in range(max(wanted, default=0) + 1):
        if done:
            run.step(np.zeros(1, np.int64))
        if done in wanted:
            found[done] = run.values[:, 0].copy(), run.cells[:, 0].copy()
    return found


def _states_after_first(net: Network, ids: np.ndarray, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Values and cells, in columns, after each of ``ids`` as the first of a sequence."""
    run, found = _Runner(net), []
    for i in range(0, len(ids), max_rows):
        part = ids[i:i + max_rows]
        run.begin(len(part))
        run.step(part)
        found.append((run.values, run.cells))
    return tuple(np.concatenate(parts, axis=1) for parts in zip(*found, strict=True))


# Matrix kernels may differ in the last bit for different batch shapes; rounding the
# probability keeps a sequence's score independent of the rows that share its batch.
SCORE_DECIMALS = 12


def predict(net: Network, sequences: list, max_cells: int = 1 << 18, max_rows: int = 256) -> np.ndarray:
    """Probability per sequence (rounded to SCORE_DECIMALS); None counts as empty."""
    seqs = [np.asarray(s, dtype=np.int64) if s is not None else np.zeros(0, np.int64) for s in sequences]
    sizes = np.fromiter(map(len, seqs), np.int64, len(seqs))
    return predict_joined(net, np.concatenate([np.zeros(0, np.int64), *seqs]), sizes, max_cells, max_rows)


def predict_joined(net: Network, ids: np.ndarray, sizes: np.ndarray, max_cells: int = 1 << 18,
                   max_rows: int = 256) -> np.ndarray:
    """Like ``predict``, for sequences of these ``sizes`` that lie one after another in ``ids``.
    Rows are grouped by length so that batches stay dense and small enough for a core's cache."""
    ends = np.cumsum(sizes)
    # the first id that is not padding, or the end of the sequence
    words = np.append(np.flatnonzero(ids), len(ids))
    starts = np.minimum(words[np.searchsorted(words, ends - sizes)], ends)
    lengths, padding = ends - starts, starts - (ends - sizes)
    begun = _states_after_padding(net, padding)
    order = np.argsort(-lengths, kind="stable")
    # many sequences begin with the same few ids, whose first step is worked out once
    plain = (padding == 0) & (lengths > 0)
    openings, opening = np.unique(ids[starts[plain]], return_inverse=True)
    shared = len(openings) * 2 < len(opening)
    if shared:
        after_first, opening_of = _states_after_first(net, openings, max_rows), np.zeros(len(sizes), np.int64)
        opening_of[plain] = opening
    run = _Runner(net)
    out = np.empty(len(sizes), dtype=np.float64)
    i = 0
    while i < len(order):
        longest = max(int(lengths[order[i]]), 1)
        idx = order[i:i + max(1, min(max_rows, max_cells // longest))]
        lens, first = lengths[idx], starts[idx]
        done = 0
        if padding[idx].any():
            run.begin(len(idx), tuple(np.stack(parts, axis=1) for parts in zip(*[begun[k] for k in padding[idx].tolist()], strict=True)))
        elif shared and lens[-1]:
            run.begin(len(idx), tuple(np.take(states, opening_of[idx], axis=1) for states in after_first))
            done = 1
        else:
            run.begin(len(idx))
        # rows still running at step t form a prefix, since lengths are sorted descending
        for t, n in enumerate(np.searchsorted(-lens, -np.arange(done, lens[0]), side="left").tolist(), done):
            run.step(ids[first[:n] + t])
        out[idx] = np.round(sigmoid(run.outputs().T @ net.dense_kernel + net.dense_bias).reshape(-1), SCORE_DECIMALS)
        i += len(idx)
    return out


def parameter_count(tensors: dict[str, np.ndarray]) -> int:
    return int(sum(np.asarray(v).size for v in tensors.values()))
