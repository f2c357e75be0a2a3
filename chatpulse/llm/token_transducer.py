"""Token counts from a finite-state transducer compiled out of a merge vocabulary.

A byte-pair vocabulary splits a text in exactly one way, and that split can be followed
from left to right: the last token of every prefix is the one vocabulary piece ending
there that may follow the split before it.  What the next characters need to know is
bounded by the longest piece, so it fits a finite state.  Each transition carries the
change in the number of tokens; the sum over a text is its token count.

Texts are laid end to end and cut into chunks that all run at once, one character per
step, first from the start state.  What a chunk does from other states is a map from entry
to end state.  Only states that the chunk before can end in are entered, and such a run
stops where it meets the first one, mostly within a word.  A parallel prefix scan composes
the maps pairwise and so finds the state in which each chunk is really entered.

States and transitions are built when a text first needs them and kept by the worker,
up to ``STATE_LIMIT``; beyond it the worker starts a fresh table.

Defined cases: null and empty texts have no tokens; strings of special tokens inside a
text are ordinary text; nothing is cut off, whatever the length.  Repeated rows are counted
alike, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.session import ship_package

MARK = "▁"          # stands for a space
CHUNK = 512              # characters that a chunk holds
GROUP = 4_000_000        # characters that run together
STATE_LIMIT = 600_000
NEVER = 1 << 40          # rank of what is not in the vocabulary
NORMAL, USER_DEFINED = 1, 4
NOTHING = 32             # the entry of a state that nothing precedes


def merge_ranks(model: bytes) -> dict[str, int]:
    """Pieces of a SentencePiece merge model with their ranks, the first merge lowest."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    proto = pb.ModelProto()
    proto.ParseFromString(model)
    spec = proto.normalizer_spec
    if (proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or spec.precompiled_charsmap
            or spec.remove_extra_whitespaces or not spec.add_dummy_prefix):
        raise ValueError("only merge models with byte fallback and an identity normaliser are supported")
    kinds = {p.type for p in proto.pieces}
    if USER_DEFINED in kinds:
        raise ValueError("user-defined pieces are not supported")
    order = sorted((p for p in proto.pieces if p.type == NORMAL), key=lambda p: -p.score)
    ranks = {p.piece: i for i, p in enumerate(order)}
    if any(MARK in p.lstrip(MARK) for p in ranks):
        raise ValueError("pieces must not reach over a word start")
    if lacking := {c for p in ranks for c in p} - ranks.keys():
        raise ValueError(f"characters without a piece of their own: {sorted(lacking)[:5]}")
    return ranks


def split_by_merging(text: str, ranks: dict[str, int]) -> tuple[list[str], int]:
    """``text`` split by repeated merges, and the length of the last merge's left part."""
    parts, left = list(text), 0
    while len(parts) > 1:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
        if rank == NEVER:
            break
        left = len(parts[i])
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts, left


class TokenTransducer:
    """Counts the tokens of texts; builds its states as they come up."""

    def __init__(self, ranks: dict[str, int]) -> None:
        self.ranks = ranks
        self.pieces = list(ranks)
        self.left_of: dict[str, int] = {}
        for p in self.pieces:  # pieces that merging never yields are left out
            parts, left = split_by_merging(p, ranks)
            if len(parts) == 1:
                self.left_of[p] = left
        self.number = {p: i + 1 for i, p in enumerate(self.pieces)}  # 0: nothing before
        chars = sorted({c for p in ranks for c in p})
        # symbols: 0 ends a text, 1 to 4 are unknown characters by their bytes, then the known ones
        self.symbol_of = np.full(0x110000, 4, np.int32)
        self.symbol_of[:0x10000], self.symbol_of[:0x800], self.symbol_of[:0x80] = 3, 2, 1
        self.symbol_of[[ord(c) for c in chars]] = np.arange(5, 5 + len(chars))
        self.chars = ["", "", "", "", "", *chars]
        self.mark = int(self.symbol_of[ord(MARK)])
        self.nodes = [""]
        self.node_of = {"": 0}
        for p in self.pieces:
            for n in range(1, len(p)):
                if p[:n] not in self.node_of:
                    self.node_of[p[:n]] = len(self.nodes)
                    self.nodes.append(p[:n])
        self.edges: dict[str, tuple[list[str], list[str]]] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states and transitions."""
        self.fits: dict[int, bool] = {}
        self.states: dict[tuple[int, ...], int] = {}
        self.entries: list[tuple[int, ...]] = []
        self.width = len(self.chars)
        self.used = 0
        self._room(20)
        self.start = self._state((NOTHING,))

    def _room(self, bits: int) -> None:
        self.shift = np.uint64(64 - bits)
        self.keys = np.full(1 << bits, -1, np.int64)
        self.next = np.zeros(1 << bits, np.int32)
        self.change = np.zeros(1 << bits, np.int8)

    def _state(self, entries: tuple[int, ...]) -> int:
        if (s := self.states.get(entries)) is None:
            s = self.states[entries] = len(self.entries)
            self.entries.append(entries)
        return s

    def _chains(self, piece: str) -> tuple[list[str], list[str]]:
        """Parts at the left and at the right edge of ``piece`` while it is merged, in order."""
        if piece not in self.edges:
            left, right = [piece], [piece]
            while len(left[0]) > 1:
                left.insert(0, left[0][:self.left_of[left[0]]])
            while len(right[0]) > 1:
                right.insert(0, right[0][self.left_of[right[0]]:])
            self.edges[piece] = left, right
        return self.edges[piece]

    def _follows(self, before: int, piece: str) -> bool:
        """Whether merging leaves ``piece`` and the piece numbered ``before`` apart."""
        if piece not in self.left_of:
            return False
        if not before:
            return True
        key = before * len(self.number) + self.number[piece]
        if (known := self.fits.get(key)) is None:
            known = self.fits[key] = self._apart(self._chains(self.pieces[before - 1])[1], self._chains(piece)[0])
        return known

    def _apart(self, left: list[str], right: list[str]) -> bool:
        rank, i, j = self.ranks.get, 0, 0
        while True:
            across = rank(left[i] + right[j], NEVER)
            grow_left = rank(left[i + 1]) if i + 1 < len(left) else NEVER
            grow_right = rank(right[j + 1]) if j + 1 < len(right) else NEVER
            if across < grow_left and across <= grow_right and across < NEVER:
                return False
            if grow_left == grow_right == NEVER:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def _build(self, state: int, symbol: int) -> tuple[int, int]:
        """The transition of ``state`` on ``symbol``: next state and change in tokens.

        An entry packs a begun piece (node), the piece before it and the tokens since (plus 32)."""
        if symbol < 5:
            return self.start, symbol
        c, longer, change = self.chars[symbol], [], None
        open_entries = self.entries[state]
        before = (open_entries[-1] >> 6) & 0x3FFFF
        if symbol == self.mark and before and not self.pieces[before - 1].endswith(MARK):
            open_entries = (NOTHING,)  # a word starts: nothing before it matters
        for e in open_entries:
            node, before, since = e >> 24, (e >> 6) & 0x3FFFF, (e & 0x3F) - 32
            text = self.nodes[node] + c
            if change is None and text in self.ranks and self._follows(before, text):
                change, last = 1 - since, self.number[text]
            if (n := self.node_of.get(text)) is not None:
                longer.append((n, before, since))
        if change is None:
            raise AssertionError(f"no piece fits {c!r}")
        entries = tuple(n << 24 | before << 6 | since + change + 32 for n, before, since in longer)
        return self._state((*entries, last << 6 | 32)), change

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Slots of ``keys``; what is missing gets built."""
        at = ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)
        wrong = np.flatnonzero(self.keys[at] != keys)
        while len(wrong):
            found = self.keys[at[wrong]]
            if (found < 0).any():
                for key in np.unique(keys[wrong[found < 0]]).tolist():
                    self._insert(key, *self._build(*divmod(key, self.width)))
                return self._find(keys)
            at[wrong] = (at[wrong] + 1) & (len(self.keys) - 1)
            wrong = wrong[self.keys[at[wrong]] != keys[wrong]]
        return at

    def _insert(self, key: int, state: int, change: int) -> None:
        if 2 * self.used > len(self.keys):
            old = self.keys, self.next, self.change
            self._room(len(self.keys).bit_length())
            self.used = 0
            held = old[0] >= 0
            for k, s, d in zip(*(x[held].tolist() for x in old), strict=True):
                self._insert(k, s, d)
        at = (key * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF) >> int(self.shift)
        while self.keys[at] >= 0 and self.keys[at] != key:
            at = (at + 1) & (len(self.keys) - 1)
        self.used += self.keys[at] < 0
        self.keys[at], self.next[at], self.change[at] = key, state, change

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        out, group, size = [], [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP:
                out += self._count(group)
                group, size = [], 0
        return out + (self._count(group) if group else [])

    def _count(self, texts: list[str]) -> list[int]:
        if len(self.entries) > STATE_LIMIT:
            self.reset()
        joined = "".join(f"{MARK}{t}\0" if t else "\0" for t in texts).replace(" ", MARK)
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        symbols = self.symbol_of[codes]
        ends = np.cumsum([len(t) + 2 if t else 1 for t in texts])
        symbols[ends - 1] = 0
        n = -(-len(symbols) // CHUNK)
        symbols = np.concatenate([symbols, np.zeros(n * CHUNK - len(symbols), np.int32)])
        changes = self._run_chunks(np.ascontiguousarray(symbols.reshape(n, CHUNK).T), n).T.reshape(-1)
        return np.add.reduceat(changes, np.r_[0, ends[:-1]], dtype=np.int64).tolist()

    def _run_chunks(self, symbols: np.ndarray, n: int) -> np.ndarray:
        """Changes in tokens at each step (row) of each chunk (column)."""
        changes, states = np.empty((CHUNK, n), np.int8), np.empty((CHUNK, n), np.int32)
        now = np.full(n, self.start, np.int64)
        for i in range(CHUNK):
            at = self._find(now * self.width + symbols[i])
            now, changes[i] = self.next[at].astype(np.int64), self.change[at]
            states[i] = now
        entered = self._entry_states(symbols, states)
        moved = np.flatnonzero(entered != self.start)
        self._run_again(symbols, states, moved, entered[moved], changes)
        return changes

    def _run_again(self, symbols: np.ndarray, states: np.ndarray, chunks: np.ndarray, entries: np.ndarray,
                   changes: np.ndarray | None = None) -> np.ndarray:
        """End states of ``chunks`` entered in ``entries``; puts what differs into ``changes``."""
        ends, live, now = states[-1, chunks].astype(np.int64), np.arange(len(chunks)), entries
        for i in range(CHUNK):
            if not len(live):
                break
            at = self._find(now * self.width + symbols[i, chunks[live]])
            now = self.next[at].astype(np.int64)
            if changes is not None:
                changes[i, chunks[live]] = self.change[at]
            apart = now != states[i, chunks[live]]
            live, now = live[apart], now[apart]
        ends[live] = now
        return ends

    def _entry_states(self, symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
        """The state in which each chunk is entered when all follow one another."""
        n = states.shape[1]
        entries = new = np.arange(n) << 32 | self.start  # all maps in one table: chunk and entry state
        ends = new_ends = states[-1].astype(np.int64)
        while True:
            new = np.setdiff1d((new >> 32) + 1 << 32 | new_ends, entries)
            new = new[new >> 32 < n]
            if not len(new):
                break
            new_ends = self._run_again(symbols, states, new >> 32, new & 0xFFFFFFFF)
            entries, ends = np.append(entries, new), np.append(ends, new_ends)
        order = np.argsort(entries)
        entries, ends = entries[order], ends[order]
        # where each entry leads, at first one chunk on, then two, four and so forth
        leads = np.minimum(np.searchsorted(entries, (entries >> 32) + 1 << 32 | ends), len(entries) - 1)
        path = np.searchsorted(entries, [self.start])
        while len(path) < n:
            path, leads = np.append(path, leads[path]), leads[leads]
        return entries[path[:n]] & 0xFFFFFFFF


_READY: dict[int, TokenTransducer] = {}


def token_counts(spark: SparkSession, docs: DataFrame, model: bytes, text: str = "text",
                 key: str = "doc_id", limit: int = 4096) -> DataFrame:
    """For each row of ``docs`` its key, ``n_bytes`` (UTF-8), ``n_tokens`` as the merge
    model in ``model`` (a SentencePiece file's bytes) splits the whole text, and
    ``over_limit``: more than ``limit`` tokens."""
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(merge_ranks(model))
    stamp = hash(model)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if stamp not in _READY:
            _READY[stamp] = TokenTransducer(ranks.value)
        for texts in batches:
            yield pd.Series(_READY[stamp].counts(texts.tolist()), dtype="int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    return (docs.select(F.col(key), F.octet_length(whole).cast("long").alias("n_bytes"), count(whole).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
