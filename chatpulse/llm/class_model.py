"""Class-based n-gram scores for texts (Brown and others, "Class-based n-gram models of
natural language", 1992).

Words fall into a few classes.  A text's probability is the product, over its words, of
the chance that this class follows the class before and the chance of the word within its
class.  An exchange algorithm finds the classes: it moves words to the class that makes the
training texts most likely.  The driver runs it to its end for the most frequent words and for
all others grouped by their last letters.  Then every further word that occurs ``LEAST_COUNT``
times or more moves from its group to the class that suits the words beside it best, all at
once, in ``ROUNDS`` rounds that each know the classes found before (Uszkoreit and Brants,
"Distributed word clustering for large scale class-based language modeling in machine
translation", 2008).  Rarer words stay with their last letters, so every word has a class.

Counts cover every word and word pair of every training text and stay in tables.  A task adds up
what stands beside each word before anything is shuffled.  The driver sees pairs of the first
items and of classes, whose numbers are fixed, and the most frequent words.  Counts and classes
of all other words reach the texts by a join.

Defined cases: null and empty texts consist of the end token alone.  Repeated rows count
and are scored each for itself.  Without training texts all counts are zero.  An empty table
gives no rows.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.shared import ASCII_LOWER, hashed_remainder, written
from chatpulse.session import ship_package

SINGLE_WORDS, ENDINGS, CLASSES = 600, 127, 40
ITEMS = SINGLE_WORDS + ENDINGS + 1
END = ITEMS - 1                # the token behind every text, and before its first word
LEAST_COUNT, ROUNDS = 5, 2     # rarer words are not moved
FREQUENT_WORDS = 300_000       # words whose counts and classes every task knows when scoring
KNOWN_CLASSES = 2_000_000      # words whose classes every task knows when clustering
HELD_WORDS = 2_500_000         # words that a task gathers before it adds them up
OTHER_CODES = 400_000          # further words whose codes a task keeps
SLICE = 500                    # texts handled at once


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(ASCII_LOWER).split()


def ending(word: str) -> int:
    """Group of ``word`` by its last three letters."""
    return zlib.crc32(word[-3:].encode()) % ENDINGS


class _Codes(dict):
    """Codes of known words; other words are coded by their endings from ``base`` on."""

    def __init__(self, known: dict[bytes, int], base: int) -> None:
        super().__init__(known)
        self.known, self.base = known, base

    def __missing__(self, word: bytes) -> int:
        if len(self) > len(self.known) + OTHER_CODES:
            self.clear()
            self.update(self.known)
        self[word] = code = self.base + ending(word.decode())
        return code


def runs_of_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The texts of many rows in a row, as numbers of their words, with 0 before and behind each
    text; and the distinct words, in the order of their numbers from 1."""
    held, runs = 0, []

    def numbered() -> tuple[pa.Array, np.ndarray]:
        words = pa.chunked_array([w for w, _ in runs], pa.string()).combine_chunks().dictionary_encode()
        sizes = np.concatenate([n for _, n in runs])
        run = np.zeros(len(words) + len(sizes) + 1, np.int64)
        run[np.arange(len(words)) + np.repeat(np.arange(len(sizes)) + 1, sizes)] = words.indices.to_numpy() + 1
        return words.dictionary, run

    for whole in batches:
        for first in range(0, whole.num_rows, SLICE):
            split = pc.ascii_split_whitespace(pc.ascii_lower(whole.column(0).slice(first, SLICE).fill_null("")))
            words, sizes = split.flatten(), pc.list_value_length(split).to_numpy()
            real = pc.not_equal(words, "")   # white space around a text gives empty words
            runs.append((words.filter(real), np.bincount(np.repeat(np.arange(len(sizes)), sizes)[real.to_numpy(zero_copy_only=False)],
                                                         minlength=len(sizes))))
            held += len(words)
            if held > HELD_WORDS:
                yield numbered()
                held, runs = 0, []
    if runs:
        yield numbered()


def word_counts(training: DataFrame, text: str) -> DataFrame:
    """``word``, ``n`` over all texts, merged within each task before the shuffle."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, run in runs_of_words(batches):
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(run, minlength=len(words) + 1)[1:])], ["word", "n"])

    return (training.select(text).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Class of each item, and class pairs.  The last item, the end of a text, keeps a class of
    its own.  Items move one at a time until a sweep moves next to none."""
    items, free = len(pairs), classes - 1
    seen = pairs.sum(axis=0)
    of = np.empty(items, np.int64)
    of[np.argsort(-seen, kind="stable")] = np.arange(items) % free
    of[-1] = free
    one = np.eye(classes)[of]
    table = one.T @ pairs @ one
    for _ in range(sweeps):
        moved = 0
        for item in np.argsort(-seen[:-1], kind="stable"):
            if not seen[item]:
                break
            own, old = pairs[item, item], of[item]
            after = np.bincount(of, pairs[item], classes)
            before = np.bincount(of, pairs[:, item], classes)
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            now = _f(table)
            rows, columns = _f(table + after) - now, _f(table + before[:, None]) - now
            itself = np.diagonal(table)
            gain = (rows.sum(axis=1) - np.diagonal(rows) + columns.sum(axis=0) - np.diagonal(columns)
                    + _f(itself + after + before + own) - _f(itself))
            for sums, part in ((table.sum(axis=1), after), (table.sum(axis=0), before)):
                gain -= _f(sums + part.sum() + own) - _f(sums)
            gain[free] = -np.inf
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            of[item] = new
            moved += new != old
        if moved < items / 200:
            break
    return of, table


def hashes(words: pa.Array) -> np.ndarray:
    """What Spark's ``xxhash64`` gives for each word."""
    return np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words.to_pylist()), np.uint64, len(words)).view(np.int64)


@dataclass
class Groups:
    """Words in numbered groups, as every task knows them: many words by sorted hash, all others by
    their endings.  The end of a text is the last group."""

    words: np.ndarray
    numbers: np.ndarray
    endings: np.ndarray
    size: int

    @classmethod
    def of_words(cls, hashed: np.ndarray, numbers: np.ndarray, endings: np.ndarray, size: int) -> Groups:
        order = np.argsort(hashed)
        return cls(hashed[order], numbers[order], endings, size)

    def find(self, words: pa.Array) -> np.ndarray:
        return self.find_hashed(words, hashes(words))

    def find_hashed(self, words: pa.Array, hashed: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.words, hashed)
        at[at == len(self.words)] = 0
        known = self.words[at] == hashed if len(self.words) else np.zeros(len(hashed), bool)
        found = np.zeros(len(hashed), np.int64)
        found[known] = self.numbers[at[known]]
        last = pc.utf8_slice_codeunits(words.filter(pa.array(~known)), -3).dictionary_encode()
        groups = np.fromiter(map(ending, last.dictionary.to_pylist()), np.int64, len(last.dictionary))
        found[~known] = self.endings[groups[last.indices.to_numpy()]]
        return found


def group_pairs(training: DataFrame, text: str, groups: Groups) -> np.ndarray:
    """How often each group follows each other one in the training texts."""
    shared, size = training.sparkSession.sparkContext.broadcast(groups), groups.size

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for words, run in runs_of_words(batches):
            near = np.append(size - 1, shared.value.find(words))[run]
            pairs += np.bincount(near[:-1] * size + near[1:], minlength=size * size)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])

    pairs = np.zeros(size * size)
    counted = training.select(text).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n"))
    found = counted.toArrow()  # at most one row for each pair
    pairs[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return pairs.reshape(size, size)


def neighbours(training: DataFrame, text: str, groups: Groups) -> DataFrame:
    """``word`` and ``beside``: how often each class stands behind it, and before it (numbered from
    ``CLASSES`` on), as 32-bit numbers with the class in the upper 8 bits.  A row for each word in
    each task, or more for long tasks."""
    shared = training.sparkSession.sparkContext.broadcast(groups)

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, ids in runs_of_words(batches):
            near = np.append(CLASSES - 1, shared.value.find(words))[ids]
            keys = np.concatenate([ids[:-1] * 2 * CLASSES + near[1:], ids[1:] * 2 * CLASSES + CLASSES + near[:-1]])
            keys, times = np.unique(keys[keys >= 2 * CLASSES], return_counts=True)  # number 0 is the end
            owner = keys // (2 * CLASSES)
            starts = np.flatnonzero(np.diff(owner, prepend=0))
            packed = (keys % (2 * CLASSES) << 24 | times).astype("<u4")
            offsets = np.append(starts, len(keys)).astype(np.int32) * 4
            beside = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
            yield pa.RecordBatch.from_arrays([words, beside], ["word", "beside"])

    return training.select(text).mapInArrow(gather, "word string, beside binary")


def best_classes(table: np.ndarray, old: np.ndarray, owner: np.ndarray, beside: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The class in which each word makes the texts most likely, if it alone moves from ``old``
    and few of the words beside it are of the same class.
    Entry i says that word ``owner[i]`` stands ``times[i]`` times beside class ``beside[i]``."""
    # one row for each side and class beside a word, one column for each class it may join
    pairs = np.concatenate([table.T, table])
    gain = np.zeros((len(old), len(table)))
    for first in range(0, len(owner), 1 << 16):
        at, n = owner[first:first + (1 << 16)], times[first:first + (1 << 16), None].astype(float)
        now = pairs[beside[first:first + (1 << 16)]]
        home = old[at, None] == np.arange(len(table))   # these pairs include the word already
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        gain[at[starts]] += np.add.reduceat(_f(now + np.where(home, 0, n)) - _f(now - np.where(home, n, 0)), starts)
    n = np.bincount(owner, times * (beside < len(table)), len(old))[:, None]
    home = old[:, None] == np.arange(len(table))
    for sums in (table.sum(axis=0), table.sum(axis=1)):
        gain -= _f(sums + np.where(home, 0, n)) - _f(np.maximum(sums - np.where(home, n, 0), 0))
    gain[:, table.sum(axis=0) == 0] = -np.inf  # else all words would move to the same empty class at once
    gain[:, -1] = -np.inf
    best, rows = gain.argmax(axis=1), np.arange(len(old))
    return np.where(gain[rows, best] > gain[rows, old] + 1e-6, best, old)


def moved_words(training: DataFrame, text: str, groups: Groups, table: np.ndarray, settled: np.ndarray) -> DataFrame:
    """``word``, ``n`` and its new ``class``, given the classes so far and their pairs.  Words whose hashes
    are ``settled`` stay."""
    shared = training.sparkSession.sparkContext.broadcast(groups)

    def move(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("word", pa.string()), ("beside", pa.binary())]))
        if not len(rows):
            return
        coded = rows.column(0).combine_chunks().dictionary_encode()
        words, sides = coded.dictionary, rows.column(1).combine_chunks()
        owners = np.repeat(coded.indices.to_numpy(), pc.binary_length(sides).to_numpy() // 4)
        entries = np.frombuffer(b"".join(sides.to_pylist()), "<u4")
        side, times = entries >> 24, (entries & 0xFFFFFF).astype(np.int64)
        n = np.bincount(owners, times * (side < CLASSES), len(words)).astype(np.int64)
        hashed = hashes(words)
        of, free = shared.value.find_hashed(words, hashed), (n >= LEAST_COUNT) & ~np.isin(hashed, settled)
        chosen, place = free[owners], np.cumsum(free) - 1
        keys, at = np.unique(place[owners[chosen]] * 2 * CLASSES + side[chosen], return_inverse=True)
        owner, beside = np.divmod(keys, 2 * CLASSES)
        of[free] = best_classes(table, of[free], owner, beside, np.bincount(at, times[chosen], len(keys)))
        yield pa.RecordBatch.from_arrays([words, pa.array(n), pa.array(of, pa.int32())], ["word", "n", "class"])

    return neighbours(training, text, groups).repartition("word").mapInArrow(move, "word string, n long, class int")


def most_common(words: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of ``words``, those that occur most often, by steps of a fifth in number."""
    level = F.floor(F.log2("n") * 4)
    sizes, least = words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect(), None  # 252 rows at most
    for row in sizes:
        most -= row["count"]
        if most < 0:
            break
        least = row.level
    return words.where(F.lit(False) if least is None else level >= least)


def word_classes(spark: SparkSession, counts: DataFrame, training: DataFrame, text: str
                 ) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """``word``, ``n``, ``class`` of all training words, the classes of endings, and class pairs."""
    singles = hashes(pa.array([r.word for r in counts.orderBy(F.desc("n"), "word").limit(SINGLE_WORDS).collect()], pa.string()))
    items = Groups.of_words(singles, np.arange(len(singles)), SINGLE_WORDS + np.arange(ENDINGS), ITEMS)
    of, table = exchange_classes(group_pairs(training, text, items))
    endings = of[SINGLE_WORDS:END]
    groups = Groups.of_words(singles, of[:len(singles)], endings, CLASSES)
    for _ in range(ROUNDS):
        words = written(spark, moved_words(training, text, groups, table, singles), "word-classes")
        known = (most_common(words.where(F.col("n") >= LEAST_COUNT), KNOWN_CLASSES)
                 .select(F.xxhash64("word").alias("hash"), F.col("class").cast("byte")).toArrow())
        groups = Groups.of_words(known.column(0).to_numpy(), known.column(1).to_numpy(), endings, CLASSES)
        table = group_pairs(training, text, groups)
    return words, endings, table


@dataclass
class ClassModel:
    """Everything a task needs to score texts, but for the counts and classes of rare words."""

    codes: dict[bytes, int]      # frequent words
    log_counts: np.ndarray       # by code: log10(count + 1), 0 for the endings behind the words
    class_of: np.ndarray         # by code
    follows: np.ndarray          # log10 chance of a class after a class
    within: np.ndarray           # log10 of what a word's count + 1 is divided by in its class
    end_log: float


def fit_class_model(words: DataFrame, endings: np.ndarray, table: np.ndarray, ends: int) -> ClassModel:
    """From the results of ``word_classes``; ``ends``: number of training texts."""
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    distinct = np.zeros(CLASSES)
    for number, n in words.groupBy("class").agg(F.count("*")).collect():
        distinct[number] = n
    distinct[-1] = ends > 0
    totals = table.sum(axis=0)
    share = (totals + 1) / (totals.sum() + CLASSES)
    weight = 5.0  # of the class's overall share, in observations
    return ClassModel(
        {w: i for i, w in enumerate(frequent.column("word").cast(pa.binary()).to_pylist())},
        np.concatenate([np.log10(frequent.column("n").to_numpy() + 1), np.zeros(ENDINGS)]),
        np.concatenate([frequent.column("class").to_numpy(), endings]),
        np.log10((table + weight * share) / (table.sum(axis=1, keepdims=True) + weight)),
        np.log10(totals + distinct + 1), math.log10(ends + 1))


def _scored(docs: DataFrame, model: ClassModel, text: str, key: str) -> DataFrame:
    """Sums over each text, without what depends on its ``rare`` words: their counts and
    classes, and the ``open`` steps from or to them.  In a step, the rare word at place i of
    the list stands as -1 - i, and a class as itself."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, number = shared.value, TaskContext.get().partitionId() << 33
        base = len(m.codes)
        codes = _Codes(m.codes, base)
        for whole in batches:
            for first in range(0, whole.num_rows, SLICE):
                batch, out = whole.slice(first, SLICE), []
                for doc, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    words = words_of(t)
                    at = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
                    path = np.concatenate([[CLASSES - 1], m.class_of[at], [CLASSES - 1]])
                    unsure = np.flatnonzero(at >= base).tolist()
                    rare = Counter([words[i] for i in unsure])
                    places = {w: i for i, w in enumerate(rare)}
                    fallback = {words[i]: int(path[i + 1]) for i in unsure}
                    for i in unsure:
                        path[i + 1] = -1 - places[words[i]]
                    sure = (path[:-1] >= 0) & (path[1:] >= 0)
                    out.append((number, doc, len(words) + 1, len(words) - len(unsure) + (m.end_log > 0),
                                float(m.log_counts[at].sum()) + m.end_log,
                                float(m.follows[path[:-1][sure], path[1:][sure]].sum() - m.within[path[1:][path[1:] >= 0]].sum()),
                                [{"word": w.decode(), "times": n, "place": places[w], "fallback": fallback[w]} for w, n in rare.items()],
                                np.stack([path[:-1][~sure], path[1:][~sure]], axis=1).ravel()))
                    number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)], names)

    rare_words = pa.list_(pa.struct([("word", pa.string()), ("times", pa.int64()), ("place", pa.int32()), ("fallback", pa.int32())]))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), rare_words, pa.list_(pa.int32())]
    names = ["row_id", "key", "n_tokens", "sure", "log_counts", "log_rest", "rare", "open"]
    return docs.select(key, text).mapInArrow(
        score, "row_id long, key long, n_tokens long, sure long, log_counts double, log_rest double, "
               "rare array<struct<word: string, times: long, place: int, fallback: int>>, open array<int>")


def _open_steps(model: ClassModel, steps: Column, found: Column) -> Column:
    """What ``open`` steps and the rare words behind them add, given each one's place, class and times."""
    follows, within = model.follows, model.within

    @F.pandas_udf("double")
    def add(steps: pd.Series, found: pd.Series) -> pd.Series:
        out = np.zeros(len(steps))
        for i, (path, rare) in enumerate(zip(steps, found, strict=True)):
            if rare is not None and len(rare):
                class_of = np.empty(len(rare), np.int64)
                places, classes, times = np.array([[r["place"], r["class"], r["times"]] for r in rare], np.int64).T
                class_of[places] = classes
                path = np.asarray(path, np.int64)
                path = np.where(path < 0, class_of[np.maximum(-1 - path, 0)], path).reshape(-1, 2)
                out[i] = follows[path[:, 0], path[:, 1]].sum() - (within[classes] * times).sum()
        return pd.Series(out)

    return add(steps, found)


def scored_texts(spark: SparkSession, docs: DataFrame, text: str = "text", key: str = "doc_id",
                 held_out: Column | None = None) -> DataFrame:
    """For each row of ``docs`` its key, ``held_out``, ``n_tokens``, ``n_known``, the number
    of ``train_tokens``, ``base_score`` (the log10 probability by word counts alone) and
    ``score`` (the class model's).  The model learns from rows where ``held_out``, a
    condition on the key, is false; by default one row in seven is held out."""
    ship_package(spark)
    held_out = hashed_remainder(key, 7) == 2 if held_out is None else held_out
    training = docs.filter(~held_out)
    counts = written(spark, word_counts(training, text), "word-counts")
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    words, endings, table = word_classes(spark, counts, training, text)
    model = fit_class_model(words, endings, table, ends)
    scored = written(spark, _scored(docs, model, text, key), "class-scores")
    rare = (scored.select("row_id", F.inline("rare")).join(words, "word", "left").groupBy("row_id")
            .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("found"),
                 F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"),
                 F.collect_list(F.struct("place", F.coalesce("class", "fallback").alias("class"), "times")).alias("rare_classes")))
    logs = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    return (scored.drop("rare").join(rare, "row_id", "left").withColumnRenamed("key", key).select(
        key, held_out.alias("held_out"), "n_tokens", (F.col("sure") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (logs + F.col("log_rest") + _open_steps(model, F.col("open"), F.col("rare_classes"))).alias("score")))
