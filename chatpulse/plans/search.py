"""Search jobs: routing landed search responses, result lines and lists, keyword search
over responses, and keyword / radius search over the video catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.functions.text import clean_text, words
from chatpulse.operators import search as S
from chatpulse.operators.relevance import most_relevant
from chatpulse.session import scratch_path
from chatpulse.sources.tables import read_table
from chatpulse.streaming.indexing import documents

CENTRE = (20.593683, 78.962883)
RADIUS_KM = 100.0


def routed_hits(spark: SparkSession, folder: str) -> DataFrame:
    """(request_id, rank, kind, id, title, description, thumbnail) of known kinds."""
    return S.route_hits(read_table(spark, folder, "search_pages")).select(
        "request_id", "rank", "kind", "id", "title", "description", "thumbnail")


def top_hits(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The first k routed hits per request."""
    return S.top_per_request(routed_hits(spark, folder), k).select("request_id", "rank", "kind", "id", "title")


def result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(request_id, rank, line) with line 'title (id) (description) (url)'."""
    hits = routed_hits(spark, folder)
    return hits.select("request_id", "rank", S.result_line(F.col("title"), F.col("id"), F.col("description"),
                                                           F.col("thumbnail")).alias("line"))


def result_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per (request_id, kind): n hits, ids joined with ', ' and lines joined with newlines, in rank order.

    A request holds a bounded page of hits, so each group is small."""
    hits = routed_hits(spark, folder).withColumn(
        "line", S.result_line(F.col("title"), F.col("id"), F.col("description"), F.col("thumbnail")))
    grouped = hits.groupBy("request_id", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(F.struct("rank", "id", "line"))).alias("h"))
    return grouped.select("request_id", "kind", "n",
                          F.array_join(F.transform("h", lambda x: x["id"]), ", ").alias("ids"),
                          F.array_join(F.transform("h", lambda x: x["line"]), "\n").alias("lines"))


def most_requested_query(pages: DataFrame) -> str:
    """The most frequent normalized query (ties by the smaller text)."""
    row = (pages.groupBy(S.normalize_query(F.col("query")).alias("q")).count()
                .orderBy(F.col("count").desc(), F.col("q")).first())
    return row["q"] if row else ""


def keyword_video_search(spark: SparkSession, folder: str, q: str | None = None, k: int = 10) -> DataFrame:
    """Answer a keyword query from landed responses: hits routed by kind, an id keeps its
    best rank (then earliest fetch), top k per kind by (rank, id), rendered as lines.

    Without ``q`` the most requested query is answered."""
    pages = read_table(spark, folder, "search_pages")
    q = q if q is not None else most_requested_query(pages)
    wanted = S.normalize_query(F.lit(q))
    hits = S.route_hits(pages.where(S.normalize_query(F.col("query")) == wanted))
    best = hits.groupBy("kind", "id").agg(
        F.min_by(F.struct("rank", "title", "description", "thumbnail"),
                 F.struct("rank", "fetched_at")).alias("h"))
    flat = best.select("kind", "id", "h.*")
    w = Window.partitionBy("kind").orderBy("rank", "id")
    top = flat.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k)
    return top.select("kind", "id", "rank", "title",
                      S.result_line(F.col("title"), F.col("id"), F.col("description"), F.col("thumbnail")).alias("line"))


def current_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The latest detail fetch per video."""
    return S.latest_details(read_table(spark, folder, "video_details"))


def merged_catalogue(spark: SparkSession, folder: str, catalogue_path: str | None = None) -> DataFrame:
    """Upsert every landed detail fetch into a catalogue table by video_id and return it."""
    path = catalogue_path or scratch_path(spark, "catalogue")
    details = read_table(spark, folder, "video_details")
    flat = details.select("video_id", "fetched_at", F.col("snippet.title").alias("title"),
                          F.col("snippet.description").alias("description"),
                          F.col("recordingDetails.location.latitude").alias("latitude"),
                          F.col("recordingDetails.location.longitude").alias("longitude"))
    return S.upsert_catalogue(spark, path, flat)


def most_common_title_word(catalogue: DataFrame) -> str:
    row = (catalogue.select(F.explode(words(clean_text(F.col("title")))).alias("w"))
                    .groupBy("w").count().orderBy(F.col("count").desc(), F.col("w")).first())
    return row["w"] if row else ""


def keyword_catalogue_search(spark: SparkSession, folder: str, query: str | None = None) -> DataFrame:
    """(video_id, title, relevance) for catalogue videos matching at least one query word.

    Without ``query`` the catalogue's most common title word is searched."""
    catalogue = current_catalogue(spark, folder)
    query = query if query is not None else most_common_title_word(catalogue)
    scored = S.with_relevance(catalogue, S.query_words(query))
    return scored.where(F.col("relevance") > 0).select("video_id", "title", "relevance")


def radius_catalogue_search(spark: SparkSession, folder: str, lat: float = CENTRE[0], lon: float = CENTRE[1],
                            radius_km: float = RADIUS_KM) -> DataFrame:
    """(video_id, latitude, longitude, distance_km) of catalogue videos within the radius."""
    return S.within_radius(current_catalogue(spark, folder), lat, lon, radius_km).select(
        "video_id", "latitude", "longitude", "distance_km")


def location_video_search(spark: SparkSession, folder: str, query: str | None = None,
                          lat: float = CENTRE[0], lon: float = CENTRE[1],
                          radius_km: float = RADIUS_KM, k: int = 5) -> DataFrame:
    """Best k catalogue videos matching the query within the radius: relevance desc, then
    distance, then video_id; line is 'title, (latitude, longitude)'."""
    catalogue = current_catalogue(spark, folder)
    query = query if query is not None else most_common_title_word(catalogue)
    near = S.within_radius(S.with_relevance(catalogue, S.query_words(query)), lat, lon, radius_km)
    best = near.where(F.col("relevance") > 0).orderBy(
        F.col("relevance").desc(), F.col("distance_km"), F.col("video_id")).limit(k)
    line = F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(", ("), F.col("latitude").cast("string"),
                    F.lit(", "), F.col("longitude").cast("string"), F.lit(")"))
    return best.select("video_id", "title", "latitude", "longitude", "distance_km", "relevance", line.alias("line"))


def enriched_video_hits(spark: SparkSession, folder: str) -> DataFrame:
    """(request_id, rank, video_id, title, latitude, longitude) for video hits with details."""
    hits = routed_hits(spark, folder).where(F.col("kind") == "video").select("request_id", "rank",
                                                                             F.col("id").alias("video_id"))
    details = current_catalogue(spark, folder).select("video_id", "title", "latitude", "longitude")
    return hits.join(details, "video_id").select("request_id", "rank", "video_id", "title", "latitude", "longitude")


def searched_messages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """(query, rank, message_id, input_text, sentiment, score): for everything people searched,
    the k indexed messages that match best."""
    docs = documents(read_table(spark, folder, "result_records")).select("message_id", "input_text", "sentiment")
    return most_relevant(spark, docs, read_table(spark, folder, "search_pages"), k)


_ROUTED = """
SELECT request_id, query, fetched_at, CAST(pos AS INTEGER) AS rank,
  CASE items[pos].id.kind WHEN 'youtube#video' THEN 'video' WHEN 'youtube#playlist' THEN 'playlist' ELSE 'channel' END AS kind,
  CASE items[pos].id.kind WHEN 'youtube#video' THEN items[pos].id.videoId WHEN 'youtube#playlist' THEN items[pos].id.playlistId
       ELSE items[pos].id.channelId END AS id,
  items[pos].snippet.title AS title, items[pos].snippet.description AS description,
  items[pos].snippet.thumbnails."default".url AS thumbnail
FROM (SELECT *, unnest(generate_series(1, len(items))) AS pos FROM search_pages WHERE len(items) > 0)
WHERE items[pos].id.kind IN ('youtube#video', 'youtube#playlist', 'youtube#channel')
"""

_LINE = "coalesce(title, '') || ' (' || coalesce(id, '') || ') (' || coalesce(description, '') || ') (' || coalesce(thumbnail, '') || ')'"

ROUTED_HITS_SQL = f"SELECT request_id, rank, kind, id, title, description, thumbnail FROM ({_ROUTED})"

TOP_HITS_SQL = f"""SELECT request_id, rank, kind, id, title FROM ({_ROUTED})
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rank) <= 10"""

RESULT_LINES_SQL = f"SELECT request_id, rank, {_LINE} AS line FROM ({_ROUTED})"

RESULT_LISTS_SQL = f"""SELECT request_id, kind, count(*) AS n, coalesce(string_agg(id, ', ' ORDER BY rank), '') AS ids,
string_agg({_LINE}, chr(10) ORDER BY rank) AS lines FROM ({_ROUTED}) GROUP BY request_id, kind"""

_LATEST = """(SELECT video_id, fetched_at, snippet.title AS title, snippet.description AS description,
  recordingDetails.location.latitude AS latitude, recordingDetails.location.longitude AS longitude
  FROM video_details QUALIFY row_number() OVER (PARTITION BY video_id
  ORDER BY fetched_at DESC, snippet.title IS NOT NULL DESC, snippet.title DESC) = 1)"""

CATALOGUE_SQL = f"SELECT * FROM {_LATEST}"

RADIUS_SQL = f"""
WITH c AS (SELECT *, 2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians(latitude) - radians(20.593683)) / 2), 2)
  + cos(radians(latitude)) * cos(radians(20.593683)) * pow(sin((radians(longitude) - radians(78.962883)) / 2), 2))))
  AS distance_km FROM {_LATEST} WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT video_id, latitude, longitude, distance_km FROM c WHERE distance_km <= 100.0
"""

ENRICHED_HITS_SQL = f"""SELECT r.request_id, r.rank, r.id AS video_id, c.title, c.latitude, c.longitude
FROM ({_ROUTED}) r JOIN {_LATEST} c ON r.id = c.video_id WHERE r.kind = 'video'"""
