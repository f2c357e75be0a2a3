"""URL filtering by host and path rules, with a learned verdict where no rule speaks.

The learned part is a logistic regression on hashed character n-grams of host and path,
fitted on a small table of labelled URLs.  Fitting and scoring run in Spark's own
functions and machine-learning stages; no Python runs on the rows.

Defined cases: a null URL, or one without ``://``, has an empty host and path, fits no
rule and is allowed.  Repeated rows are judged alike.  Other columns are left alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.shared import LOWER, UPPER

#: Invented examples of addresses to block and to allow, a start for a team's own table.
BLOCKED_HOSTS = [
    "cheap-pills.test", "buy-pills-online.test", "discount-meds.test", "best-viagra-deals.test",
    "free-bets.test", "online-casino-bonus.test", "win-big-slots.test", "poker-jackpot.test",
    "sports-betting-tips.test", "hot-singles.test", "adult-cams.test", "free-porn-videos.test",
    "xxx-movies.test", "replica-watches.test", "fake-handbags-outlet.test", "payday-loans-fast.test",
    "quick-cash-loan.test", "crypto-doubler.test", "get-rich-quick.test", "miracle-diet-pills.test",
    "free-followers.test", "click-here-prize.test", "you-won-gift-card.test", "download-cracked-games.test",
    "warez-torrents.test", "free-money.test", "cheap-tickets-deals.test", "essay-writing-cheap.test",
]
ALLOWED_HOSTS = [
    "daily-news.test", "cityherald.test", "university.test", "physics-department.test",
    "public-library.test", "museum.test", "garden-notes.test", "recipes.test", "weather.test",
    "open-source-docs.test", "python-tutorials.test", "history-journal.test", "localcouncil.test",
    "railway-timetable.test", "health-service.test", "therapist-directory.test", "school.test",
    "mountain-hiking.test", "book-reviews.test", "music-archive.test", "chess-club.test",
    "astronomy.test", "language-learning.test", "parliament.test", "film-festival.test",
    "anthropology.test", "theatre.test", "translation-forum.test",
]
SUBDOMAINS, PATHS = ["www.", "", "blog.", "m."], ["/en/{}", "/de/{}.html", "/fr/{}/", "/es/{}", "/", ""]


def example_urls(spark: SparkSession) -> DataFrame:
    """The examples as rows ``url``, ``blocked``; both kinds have the same paths."""
    rows = [(f"https://{SUBDOMAINS[i % 4]}{host}{PATHS[i % 6].format(17 * i + 1)}", float(blocked))
            for hosts, blocked in ((BLOCKED_HOSTS, True), (ALLOWED_HOSTS, False)) for i, host in enumerate(hosts)]
    return spark.createDataFrame(rows, "url string, blocked double")


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits; null if none does."""
    fit = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(slash + rest))
        fit = F.when(fits, F.lit(rule)).otherwise(fit)
    return fit


def _ngrams(text: Column, mark: str, sizes: tuple[int, ...]) -> Column:
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    grams = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(framed) - (n - 1), F.lit(1))),
                         lambda i, n=n: F.concat(F.lit(mark), F.substring(framed, i, F.lit(n)))) for n in sizes]
    return F.concat(*grams)


def with_ngrams(urls: DataFrame, host: Column, path: Column) -> DataFrame:
    """Adds ``ngrams``: 3 to 5 characters of the host, 2 and 3 of the path."""
    return urls.withColumn("ngrams", F.concat(_ngrams(host, "h", (3, 4, 5)), _ngrams(path, "p", (2, 3))))


def fit_url_model(labelled: DataFrame, buckets: int = 1 << 16) -> PipelineModel:
    """Logistic regression on the n-grams of ``labelled`` (``url``, ``blocked`` 0 or 1)."""
    grams = with_ngrams(labelled.dropna(), url_host(F.col("url")), url_path(F.col("url")))
    return Pipeline(stages=[
        HashingTF(inputCol="ngrams", outputCol="buckets", numFeatures=buckets, binary=True),
        LogisticRegression(featuresCol="buckets", labelCol="blocked", probabilityCol="chance", predictionCol="guess",
                           rawPredictionCol="margin", regParam=0.002, maxIter=50, standardization=False),
    ]).fit(grams)


def judged_urls(spark: SparkSession, pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None,
                url: str = "url", key: str = "page_id", threshold: float = 0.5) -> DataFrame:
    """For each row of ``pages`` its key, ``host``, ``path``, the ``rule`` that decides
    (else null), the ``verdict`` ``allow`` or ``block`` and ``block_chance``.

    Without a rule, an address is blocked when the model gives that a chance of
    ``threshold`` or more.
    """
    model = fit_url_model(example_urls(spark) if labelled is None else labelled)
    parts = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    scored = (model.transform(with_ngrams(parts, F.col("host"), F.col("path")))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("block_chance", F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("chance")[1])))
    ruling = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruling = F.when(F.col("rule") == rule, verdict).otherwise(ruling)
    learned = F.when(F.col("block_chance") >= threshold, "block").otherwise("allow")
    return scored.select(key, "host", "path", "rule", F.coalesce(ruling, learned).alias("verdict"), "block_chance")
