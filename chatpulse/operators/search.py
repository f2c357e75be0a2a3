"""Video search over landed search responses and a catalogue of video details.

Search responses: items in rank order, each tagged with a kind; only the id field of
its kind is set.  The catalogue keeps each video's latest detail fetch; keyword
relevance is the number of distinct query words found among the cleaned title and
description words, and distance is the haversine distance on a 6,371.0088 km sphere.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.text import clean_text, words
from chatpulse.session import checkpoint_root

KINDS = {"youtube#video": "video", "youtube#playlist": "playlist", "youtube#channel": "channel"}
EARTH_RADIUS_KM = 6371.0088


def route_hits(pages: DataFrame) -> DataFrame:
    """(request_id, query, fetched_at, rank, kind, id, title, description, thumbnail) for
    every item of a known kind; rank is the 1-based position among all items."""
    items = pages.select("request_id", "query", "fetched_at", F.posexplode("items").alias("pos", "item"))
    k = F.col("item.id.kind")
    kind = F.when(k == "youtube#video", "video").when(k == "youtube#playlist", "playlist") \
            .when(k == "youtube#channel", "channel")
    ident = (F.when(k == "youtube#video", F.col("item.id.videoId"))
             .when(k == "youtube#playlist", F.col("item.id.playlistId"))
             .when(k == "youtube#channel", F.col("item.id.channelId")))
    return (items.where(k.isin(list(KINDS)))
                 .select("request_id", "query", "fetched_at", (F.col("pos") + 1).cast("int").alias("rank"),
                         kind.alias("kind"), ident.alias("id"),
                         F.col("item.snippet.title").alias("title"),
                         F.col("item.snippet.description").alias("description"),
                         F.col("item.snippet.thumbnails.default.url").alias("thumbnail")))


def result_line(title: Column, ident: Column, description: Column, thumbnail: Column) -> Column:
    """'title (id) (description) (url)' with null parts printed as ''."""
    def s(c):
        return F.coalesce(c, F.lit(""))
    return F.concat(s(title), F.lit(" ("), s(ident), F.lit(") ("), s(description), F.lit(") ("),
                    s(thumbnail), F.lit(")"))


def top_per_request(hits: DataFrame, k: int) -> DataFrame:
    """The k hits with the smallest rank per request (a per-request top-k)."""
    w = Window.partitionBy("request_id").orderBy("rank")
    return hits.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_n")


def normalize_query(q: Column) -> Column:
    """Trimmed, space runs collapsed, lower-cased."""
    return F.lower(F.regexp_replace(F.trim(q), " +", " "))


def latest_details(details: DataFrame) -> DataFrame:
    """The current record per video: largest fetched_at, ties by larger title, null title last."""
    flat = details.select("video_id", "fetched_at", F.col("snippet.title").alias("title"),
                          F.col("snippet.description").alias("description"),
                          F.col("recordingDetails.location.latitude").alias("latitude"),
                          F.col("recordingDetails.location.longitude").alias("longitude"))
    return merge_latest(flat)


def merge_latest(rows: DataFrame) -> DataFrame:
    """Collapse (video_id, fetched_at, title, description, latitude, longitude) rows to the
    latest per video.  The choice is order-independent, so merging fetches in any batches
    and order gives the same catalogue."""
    best = F.max_by(F.struct("fetched_at", "title", "description", "latitude", "longitude"),
                    F.struct("fetched_at", F.col("title").isNotNull(), "title"))
    return rows.groupBy("video_id").agg(best.alias("d")).select("video_id", "d.*")


CATALOGUE_COLUMNS = ["video_id", "fetched_at", "title", "description", "latitude", "longitude"]


def upsert_catalogue(spark, path: str, fetches: DataFrame, buckets: int = 64) -> DataFrame:
    """Merge new fetches into the catalogue table at ``path`` by video_id and return it.

    The table is partitioned by a hash bucket of video_id; a merge reads and rewrites
    only the buckets the new fetches touch (dynamic partition overwrite), so its cost
    follows the batch, not the catalogue.
    """
    bucket = F.pmod(F.xxhash64("video_id"), F.lit(buckets)).cast("int").alias("bucket")
    incoming = fetches.select(*CATALOGUE_COLUMNS, bucket)
    try:
        current = spark.read.parquet(path).select(*CATALOGUE_COLUMNS, "bucket")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        current = incoming.limit(0)  # the first merge creates the table
    touched = current.join(incoming.select("bucket").distinct(), "bucket", "left_semi")
    merged = merge_latest(touched.drop("bucket").unionByName(incoming.drop("bucket")))
    checkpoint_root(spark)
    merged = merged.select(*CATALOGUE_COLUMNS, bucket).checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("bucket").parquet(path))
    return spark.read.parquet(path).select(*CATALOGUE_COLUMNS)


def query_words(query: str) -> Column:
    """Distinct cleaned words of a query, an array."""
    return F.array_distinct(words(clean_text(F.lit(query))))


def with_relevance(catalogue: DataFrame, wanted: Column) -> DataFrame:
    """Add ``relevance``: distinct query words among cleaned title and description words."""
    text_words = F.array_union(words(F.coalesce(clean_text(F.col("title")), F.lit(""))),
                               words(F.coalesce(clean_text(F.col("description")), F.lit(""))))
    return catalogue.withColumn("relevance", F.size(F.array_intersect(text_words, wanted)).cast("int"))


def haversine_km(lat1: Column, lon1: Column, lat2: float, lon2: float,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    p1, p2 = F.radians(lat1), F.lit(math.radians(lat2))
    dphi = p1 - p2
    dlmb = F.radians(lon1) - F.lit(math.radians(lon2))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def within_radius(catalogue: DataFrame, lat: float, lon: float, radius_km: float) -> DataFrame:
    """Videos with coordinates within ``radius_km`` (boundary included), plus ``distance_km``.

    A latitude band (radius / earth radius, in degrees, with a small margin) is
    tested first; it is cheap and prunes most of the catalogue before the trigonometry.
    """
    band = math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-9
    located = catalogue.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() &
                              (F.abs(F.col("latitude") - F.lit(lat)) <= F.lit(band)))
    return (located.withColumn("distance_km", haversine_km(F.col("latitude"), F.col("longitude"), lat, lon))
                   .where(F.col("distance_km") <= F.lit(radius_km)))
