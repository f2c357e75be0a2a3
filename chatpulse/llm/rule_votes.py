"""Quality filtering by weak supervision: rules vote or abstain, and the votes are
weighed by how reliable each rule turns out to be.

Each rule looks at one trait of a text and votes good, bad or not at all.  Nobody labels
the texts: expectation-maximisation over the counts of vote patterns estimates the share
of good texts and, for each rule, how often it is right about good and about bad ones.
A text's posterior probability of being good then replaces the demand that it pass every
rule.  Everything that touches rows is a Spark SQL expression; the patterns, at most
three to the power of the number of rules, are all that reaches the driver.

Defined cases: null and empty texts have no words and fail the base rules.  Repeated rows
are judged alike.  An empty table gives an empty result.  Other columns pass untouched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.shared import BREAKS, WORD, written

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

Votes = tuple[int, ...]


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def measured(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``row`` (all columns of ``docs``, or those in ``carry``) and the measures that the rules judge."""
    whole = F.coalesce("whole", F.lit(""))
    base = (docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("row"),
                        F.col(text).alias("whole"))
            .withColumn("words", F.array_remove(F.split(whole, BREAKS), ""))
            .withColumn("lines", F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD.pattern))))
    # Windows of five words as (hash, position), sorted so that equal ones are neighbours.
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    base = base.withColumn("windows", F.sort_array(F.transform(starts, lambda i: F.struct(
        F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]).alias("hash"), i.alias("at")))))
    same = lambda x, i: F.coalesce(F.get("windows", i)["hash"] == x["hash"], F.lit(False))
    base = base.withColumn("repeats", F.sort_array(F.transform(
        F.filter("windows", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])))
    # A repeated window adds the words that the one before it does not cover.
    covered = F.transform("repeats", lambda p, i: F.coalesce(
        F.least(p - F.get("repeats", i - 1), F.lit(WINDOW)), F.lit(WINDOW)))
    return base.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(whole, SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), _count(whole, "[A-Z]").alias("n_upper"), _count(whole, "!").alias("n_shouts"),
        _count(whole, "[.,;:?]").alias("n_stops"),
        _count(whole, "[!-@\\[-`{-~]").alias("n_marks"),
        F.regexp_count(whole, F.lit(r"([!-/:-@\[-`{-~])\1\1")).alias("n_runs"))


def vote_columns() -> dict[str, Column]:
    """The rules: 1 for good, -1 for bad, 0 to abstain.

    Most defects show in two or three traits.  That overlap is what tells a reliable rule
    from one that is at odds with the rest.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))

    def vote(share: Column, good_below: float, bad_above: float) -> Column:
        return F.when(share <= good_below, 1).when(share > bad_above, -1).otherwise(0)

    length = F.col("word_chars") / words
    return {
        "few_symbols": vote(F.col("n_symbols") / words, 0.03, 0.1),
        "mostly_letters": vote(F.col("n_marks") / chars, 0.08, 0.12),
        "no_mark_runs": vote(F.col("n_runs") / words, 0.01, 0.04),
        "few_capitals": vote(F.col("n_upper") / chars, 0.1, 0.25),
        "few_shouts": vote(F.col("n_shouts") / words, 0.03, 0.1),
        "own_lines": F.when(F.col("n_lines") < 3, 0).otherwise(vote(F.col("n_dup_lines") / F.col("n_lines"), 0.1, 0.5)),
        "fresh_wording": vote(F.col("n_repeat_words") / words, 0.05, 0.15),
        "word_length": F.when(length.between(3, 10), 1).when((length < 2.5) | (length > 14), -1).otherwise(0),
        "punctuation": F.when(F.col("n_words") < 40, 0).when(F.col("n_stops") / words < 0.01, -1).when(
            F.col("n_stops") / words <= 0.5, 1).otherwise(0),
    }


class VoteModel:
    """Share of good texts and each rule's hit rates, from counts of vote patterns."""

    def __init__(self, patterns: Iterable[tuple[Votes, int]], rounds: int = 50) -> None:
        counts = [(votes, float(n)) for votes, n in patterns]
        total = sum(n for _, n in counts)
        rules = range(len(counts[0][0]) if counts else 0)
        # A first guess: one bad vote makes a text bad.  Pseudo-counts keep rates off 0 and 1.
        chance, extra = [0.05 if -1 in votes else 0.95 for votes, _ in counts], 0.001 * total + 1e-9
        self.good, self.right_on_good, self.right_on_bad = 0.5, [0.5 for _ in rules], [0.5 for _ in rules]
        for _ in range(rounds if counts else 0):
            self.good = (sum(p * n for p, (_, n) in zip(chance, counts, strict=True)) + extra) / (total + 2 * extra)
            for j in rules:
                votes = [(v[j], p * n, (1 - p) * n) for p, (v, n) in zip(chance, counts, strict=True) if v[j]]
                on_good, on_bad = sum(g for _, g, _ in votes), sum(b for _, _, b in votes)
                self.right_on_good[j] = (sum(g for v, g, _ in votes if v > 0) + extra) / (on_good + 1.1 * extra)
                self.right_on_bad[j] = (sum(b for v, _, b in votes if v < 0) + 0.3 * extra) / (on_bad + extra)
            chance = [self.posterior(votes) for votes, _ in counts]

    def posterior(self, votes: Votes) -> float:
        good, bad = self.good, 1 - self.good
        for v, g, b in zip(votes, self.right_on_good, self.right_on_bad, strict=True):
            good *= 1 if not v else g if v > 0 else 1 - g
            bad *= 1 if not v else b if v < 0 else 1 - b
        return good / (good + bad)

    def column(self, votes: list[Column]) -> Column:
        """``posterior`` as a Spark expression."""
        good, bad = F.lit(self.good), F.lit(1 - self.good)
        for v, g, b in zip(votes, self.right_on_good, self.right_on_bad, strict=True):
            good = good * F.when(v > 0, g).when(v < 0, 1 - g).otherwise(1.0)
            bad = bad * F.when(v < 0, b).when(v > 0, 1 - b).otherwise(1.0)
        return good / (good + bad)


def fit_vote_model(measures: DataFrame) -> VoteModel:
    """Fits the model on the vote patterns of all rows that pass the base rules."""
    votes = vote_columns()
    patterns = measures.filter(~base_failed()).groupBy(*[v.alias(n) for n, v in votes.items()]).count().collect()
    return VoteModel([(tuple(r[:-1]), r[-1]) for r in sorted(patterns)])


def base_failed() -> Column:
    """Under ten words, or over a fifth of the words in repeated windows of five."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judged(spark: SparkSession, docs: DataFrame, text: str = "text", carry: list[str] | None = None,
           threshold: float = 0.5) -> DataFrame:
    """``row``, the measures, ``base_failed``, ``good_chance`` and ``kept`` for each row.

    The measures are written once: the model is fitted on them, then applied to them."""
    measures = written(spark, measured(docs, text, carry), "measures")
    model = fit_vote_model(measures)
    return measures.select(
        "row", *MEASURES, base_failed().alias("base_failed"),
        (model.column(list(vote_columns().values())) if model.right_on_good else F.lit(0.5)).alias("good_chance"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("good_chance") >= threshold))


def good_documents(spark: SparkSession, docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are judged good, as they were."""
    return judged(spark, docs, text, threshold=threshold).filter("kept").select("row.*")
