"""Web archives by round trip, URL rules against a plain version."""

import base64
import gzip
import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chatpulse.llm import archives, url_filter
from chatpulse.llm.queries import URL_RULES


@pytest.fixture(scope="module")
def pages(spark, texts):
    """Made-up pages: equal payloads, nulls, repeated rows and odd addresses."""
    urls = ["http://A.Example.org/es/1?x#y", "https://example.org/en/12", "http://x.com/de/", "ftp://com/fr/", "no-scheme",
            None, "", "http://www.cheap-pills.test/en/5", "http://notexample.org", "http://e.net/?u=http://b.org/", "://", "http://é.COM/de/é"]
    rows = [(i, urls[i % len(urls)], texts[i % len(texts)], "x") for i in range(60)]
    rows += [(2**53 + 1, "http://b.org", "large ids", "x"), (2**53 + 3, "http://b.org", "large ids", "x"), (2**53 + 5, None, "large ids", "x")]
    rows += [rows[2], (None, None, None, None), (None, "http://a.org/", "only here", None)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, archive string").repartition(4).cache()


def test_archives_read_back(spark, pages, tmp_path):
    rows, groups = pages.collect(), defaultdict(list)
    for r in rows:
        groups[r.html or ""].append(r.page_id)
    found = archives.archived_pages(spark, pages, str(tmp_path)).collect()
    first = {base64.b32encode(hashlib.sha1(t.encode()).digest()).decode(): (len(t.encode()), min(ids, key=lambda i: (i is None, i or 0))) for t, ids in groups.items()}
    assert sorted(str(r.page_id) for r in found) == sorted(str(r.page_id) for r in rows)
    assert all(first[r.payload_digest][0] == r.payload_bytes for r in found)
    assert sum(r.record_type == "response" for r in found) == len(groups)
    assert all(r.refers_to == first[r.payload_digest][1] for r in found if r.record_type == "revisit")
    # each index line finds a record that can be read by itself
    for index in (tmp_path / "records").glob("*.idx"):
        content = index.with_suffix("").read_bytes()
        for line in index.read_text().splitlines():
            start, length = map(int, line.split())
            assert gzip.decompress(content[start:start + length]).startswith(b"WARC/1.1\r\n")


def judge(url):
    if "://" not in (url or ""):
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in URL_RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_urls(spark, pages):
    found = url_filter.judged_urls(spark, pages.withColumn("page_id", F.col("url")), URL_RULES).collect()
    assert len(found) == pages.count()
    assert all((r.host, r.path, r.rule) == judge(r.page_id) for r in found)
    assert all(r.verdict == URL_RULES[r.rule] for r in found if r.rule)
    assert all(r.verdict == ("block" if "pills" in r.host else "allow") for r in found if not r.rule)


def test_empty_tables(spark, pages):
    assert archives.archived_pages(spark, pages.limit(0)).isEmpty()
    assert url_filter.judged_urls(spark, pages.limit(0), URL_RULES).isEmpty()
