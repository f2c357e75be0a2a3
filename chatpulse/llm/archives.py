"""Web archives: write them, give every record its own gzip member, read them back.

Crawlers often leave a WARC file as one gzip stream, which can only be read from its
start.  The normaliser inflates such a stream once, writes each record as a member of its
own and keeps a sidecar index of offsets, so that any record can be read by itself.  On
the way, records whose payload an earlier page already has become revisit records, which
keep their headers and refer to that page.

Archives lie in a shared folder that the tasks reach through ``pyarrow.fs`` (local or
mounted paths, S3, GCS, HDFS).  File names carry an attempt's own mark and later steps only
follow names that a finished task has returned, so a repeated task does no harm.

Defined cases: null pages have an empty payload.  Null ids sort after all others.  Of equal
payloads with the same smallest id one stays a response.  An empty table gives no archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.shared import written
from chatpulse.session import scratch_path, ship_package

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "Archived-Page-Id"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in {**headers, "Content-Length": str(len(block))}.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def response(page_id: int | None, url: str | None, payload: bytes, date: str) -> bytes:
    """A response record with ``payload`` behind HTTP headers."""
    target = (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A")
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
               "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
               "Content-Type": "application/http; msgtype=response"}
    if page_id is not None:
        headers[PAGE] = str(page_id)
    return record(headers, b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
                  % len(payload) + payload)


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    """Headers and block of the next record; None at the end."""
    if not stream.readline():
        return None
    headers = {}
    while (line := stream.readline()) != b"\r\n":
        name, _, value = line.decode().partition(":")
        headers[name] = value.strip()
    block = stream.read(int(headers["Content-Length"]))
    stream.read(4)
    return headers, block


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, html: str = "html", key: str = "page_id",
                   url: str = "url") -> DataFrame:
    """Writes a record for each row of ``pages``, one gzip stream for each partition.
    Returns, for each record, ``archive``, ``number``, ``page_id``, ``bytes`` and ``digest``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, number = f"crawl-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as file, \
                gzip.GzipFile(fileobj=file, mode="wb", compresslevel=4) as out:
            for batch in batches:
                rows = []
                for page_id, target, payload in zip(*batch.columns, strict=True):
                    page_id, payload = page_id.as_py(), payload.as_py() or b""
                    out.write(response(page_id, target.as_py(), payload, date))
                    rows.append((f"{folder}/{name}", number, page_id, len(payload), payload_digest(payload)))
                    number += 1
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                        ["archive", "number", "page_id", "bytes", "digest"])

    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    content = pages.select(F.col(key).cast("long"), F.col(url).cast("string"), F.col(html).cast("binary"))
    return written(spark, content.mapInArrow(write, "archive string, number long, page_id long, bytes long, digest string"),
                   "archive-records")


def revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``records`` with ``revisit``, and ``refers_to``: the smallest page with the same payload."""
    place = F.struct(F.col("page_id").isNull().alias("none"), "page_id", "archive", "number")
    first = (records.filter(F.col("bytes") >= least_bytes).groupBy("digest")
             .agg(F.min(place).alias("first"), F.count("*").alias("copies")).filter("copies > 1"))
    joined = records.join(first, "digest", "left").withColumn(
        "revisit", F.coalesce((F.col("bytes") >= least_bytes) & (place != F.col("first")), F.lit(False)))
    return joined.select("archive", "number", "revisit", F.when(F.col("revisit"), F.col("first.page_id")).alias("refers_to"))


def normalise_archives(spark: SparkSession, decided: DataFrame, folder: str) -> DataFrame:
    """Rewrites each archive named in ``decided`` (result of ``revisits``) with one gzip member
    for each record and an index beside it.  Returns the index: ``archive``, ``start``, ``length``."""

    def normalise(rows: pd.DataFrame) -> pd.DataFrame:
        revisit = {n: r for n, r, is_one in zip(rows.number, rows.refers_to, rows.revisit, strict=True) if is_one}
        source, path = fs.FileSystem.from_uri(rows.archive.iloc[0])
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, starts, lengths, at, number = f"records-{uuid.uuid4().hex}.warc.gz", [], [], 0, 0
        with source.open_input_stream(path, compression=None) as file, gzip.GzipFile(fileobj=file) as stream, \
                store.open_output_stream(f"{root}/{name}", compression=None) as out:
            while (found := read_record(stream)) is not None:
                headers, block = found
                if number in revisit:
                    headers |= {"WARC-Type": "revisit", "WARC-Profile": PROFILE}
                    if revisit[number]:
                        headers["Archived-Refers-To-Page"] = revisit[number]
                    block = block[:block.index(b"\r\n\r\n") + 4]
                member = gzip.compress(record(headers, block), 5, mtime=0)
                out.write(member)
                starts.append(at)
                lengths.append(len(member))
                at += len(member)
                number += 1
        index = pd.DataFrame({"archive": f"{folder}/{name}", "start": starts, "length": lengths})
        with store.open_output_stream(f"{root}/{name}.idx", compression=None) as out:
            out.write(index[["start", "length"]].to_csv(sep=" ", index=False, header=False).encode())
        return index

    # The rows are few and small, but each archive is work for a task of its own.
    archives = max(1, decided.select("archive").distinct().count())
    # Page numbers travel as text, since pandas turns a column of numbers and nulls into floats.
    index = (decided.withColumn("refers_to", F.col("refers_to").cast("string"))
             .repartition(archives, "archive").groupBy("archive")
             .applyInPandas(normalise, "archive string, start long, length long"))
    return written(spark, index, "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """What each indexed record says: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to``.  A response's bytes and digest are taken from its payload."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows = []
            for archive, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive != name:
                    if file:
                        file.close()
                    store, path = fs.FileSystem.from_uri(archive)
                    name, file = archive, store.open_input_file(path)
                file.seek(start)
                with gzip.GzipFile(fileobj=pa.BufferReader(file.read(length))) as member:
                    headers, block = read_record(member)
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit, page, first = headers["WARC-Type"] == "revisit", headers.get(PAGE), headers.get("Archived-Refers-To-Page")
                rows.append((
                    int(page) if page else None, int(http.rpartition(b":")[2]) if revisit else len(payload),
                    headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
                    headers["WARC-Type"], int(first) if first else None))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
        if file:
            file.close()

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    archives = max(1, index.select("archive").distinct().count())
    places = index.select("archive", "start", "length").repartition(archives, "archive").sortWithinPartitions("archive", "start")
    return places.mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, pages: DataFrame, folder: str | None = None, html: str = "html",
                   key: str = "page_id", url: str = "url", least_bytes: int = 0) -> DataFrame:
    """Archives all ``pages`` below ``folder`` (a new one in the checkpoint folder if not
    given), normalises the archives and reads them back; see ``read_archives``."""
    ship_package(spark)
    folder = folder or scratch_path(spark, "archives")
    records = write_archives(spark, pages, f"{folder}/streams", html, key, url)
    index = normalise_archives(spark, revisits(records, least_bytes), f"{folder}/records")
    return read_archives(index).withColumnRenamed("page_id", key)
