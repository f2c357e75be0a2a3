import pytest

from chatpulse.plans import search as SP
from landed_tables import data_dir
from oracle import assert_same, rows_of_sql

CASES = [
    (SP.routed_hits, SP.ROUTED_HITS_SQL),
    (SP.top_hits, SP.TOP_HITS_SQL),
    (SP.result_lines, SP.RESULT_LINES_SQL),
    (SP.result_lists, SP.RESULT_LISTS_SQL),
    (SP.current_catalogue, SP.CATALOGUE_SQL),
    (SP.merged_catalogue, SP.CATALOGUE_SQL),
    (SP.radius_catalogue_search, SP.RADIUS_SQL),
    (SP.enriched_video_hits, SP.ENRICHED_HITS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_search_jobs_match_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def test_keyword_video_search(spark):
    folder = data_dir("sf0.01")
    got = SP.keyword_video_search(spark, folder, q="  The   THE ", k=3).collect()
    sql = """
    WITH h AS (SELECT * FROM ({r}) WHERE lower(regexp_replace(trim(query), ' +', ' ', 'g')) = 'the the'),
    b AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY rank, fetched_at) = 1)
    SELECT kind, id, rank, title FROM b QUALIFY row_number() OVER (PARTITION BY kind ORDER BY rank, id) <= 3
    """.format(r=SP._ROUTED)
    want = rows_of_sql(folder, sql)
    assert sorted((r.kind, r.id, r.rank, r.title) for r in got) == sorted(want)
    assert all(r.line.startswith((r.title or "") + " (") for r in got)


def test_keyword_and_location_search(spark):
    folder = data_dir("sf0.01")
    hits = {r.video_id: r.relevance for r in SP.keyword_catalogue_search(spark, folder, "Brilliant <b>show</b>").collect()}
    assert hits and all(v in (1, 2) for v in hits.values())
    near = SP.location_video_search(spark, folder, "brilliant show").collect()
    assert len(near) <= 5
    for r in near:
        assert r.distance_km <= 100 and r.relevance >= 1 and r.video_id in hits


def test_catalogue_merge_is_order_independent(spark):
    from pyspark.sql import functions as F
    from chatpulse.operators.search import upsert_catalogue
    from chatpulse.session import scratch_path
    from chatpulse.sources.tables import read_table
    folder = data_dir("odd")
    d = read_table(spark, folder, "video_details")
    flat = d.select("video_id", "fetched_at", F.col("snippet.title").alias("title"),
                    F.col("snippet.description").alias("description"),
                    F.col("recordingDetails.location.latitude").alias("latitude"),
                    F.col("recordingDetails.location.longitude").alias("longitude"))
    path = scratch_path(spark, "catalogue-test")
    newest_first = flat.where(F.col("fetched_at") >= "2026-03-15")
    oldest = flat.where(F.col("fetched_at") < "2026-03-15")
    upsert_catalogue(spark, path, newest_first, buckets=4)
    got = upsert_catalogue(spark, path, oldest, buckets=4)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in SP.current_catalogue(spark, folder).collect())
