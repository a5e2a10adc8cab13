"""Web archives with an index, read back by byte range.

Every task writes its pages to an archive of its own, one compressed WARC 1.1
record after another, and returns an index row for each: where the record starts,
how long it is, its address, and the digest of its payload. A reader picks records
from the index, sorts them by place and fetches neighbours together, so a small
selection costs few, large reads and never a whole archive.

Archives lie in a folder that all executors reach. An attempt that is run again
writes a new file, and the index names only files of attempts that counted.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import new_work_dir

from .tables import read

#: Records closer together than this are fetched by one read of at most ``READ_BYTES``.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23
#: Stretch of an archive whose records one task reads.
STRETCH_BYTES = 1 << 26

INDEX_SCHEMA = ("page_id long, url string, payload_digest string, record_type string, refers_to long, archive string, "
                "offset long, length long")
PAGE_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


def _page_uri(page_id: int | None) -> str:
    return f"<{_PAGE}{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix(f"<{_PAGE}").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record. With an ``original``, the page that has the same payload, it is a
    revisit, which keeps the HTTP head and leaves the payload out."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if original is None else head
    fields = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": _page_uri(page_id), "WARC-Date": date}
    if url is not None:
        # Bytes that would end the line or are not ASCII are written as in any address.
        fields["WARC-Target-URI"] = quote(url, safe="!#$&'()*+,/:;=?@[]~{}|\\^`\"<> ")
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if original is not None:
        fields |= {"WARC-Refers-To": _page_uri(original), "WARC-Profile": _PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def parsed(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's WARC fields, its HTTP fields and its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _payload(html: str) -> Column:
    return F.coalesce(F.col(html), F.lit("")).cast("binary")


def originals(pages: DataFrame, page_id: str, html: str, least_bytes: int) -> DataFrame:
    """``digest, original``: of every payload of at least ``least_bytes`` that several
    pages have, the largest of their ids. Only digests and ids are shuffled."""
    payload = _payload(html)
    return (pages.where(F.octet_length(payload) >= least_bytes).groupBy(F.sha1(payload).alias("digest"))
            .agg(F.max(page_id).alias("original"), F.count("*").alias("n")).where("n > 1 AND original IS NOT NULL").drop("n"))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 1000) -> DataFrame:
    """Write every page to an archive under ``folder`` and return the stored index.

    A page without HTML has an empty payload, one without an address no target field.
    Of pages with equal payloads of at least ``least_bytes``, the one of largest id holds
    it and the others revisit that one; rows that repeat this id and payload all hold it. A
    page without an id never has others refer to it. The folder may be in any store that
    pyarrow opens by its address.
    """
    spark = pages.sparkSession
    # Stored, so that Spark knows its size: few originals are sent to all tasks, and the pages stay where they are.
    originals(pages, page_id, html, least_bytes).write.parquet(f"{folder}/originals")
    known = spark.read.parquet(f"{folder}/originals")
    payload = _payload(html)
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"),
                        F.when(F.octet_length(payload) >= least_bytes, F.sha1(payload)).alias("digest"))
    rows = rows.join(known, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    names = [part.split()[0] for part in INDEX_SCHEMA.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        archive, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                store.create_dir(f"{base}/archives", recursive=True)
                out = store.open_output_stream(f"{base}/archives/{archive}", compression=None)
            index = []
            for own, address, content, original in zip(*(batch.column(i) for i in range(4))):
                own, address, content, original = own.as_py(), address.as_py(), content.as_py(), original.as_py()
                digest = hashlib.sha1(content).hexdigest()
                member = gzip.compress(record(own, address, content, digest, original, date), 6, mtime=0)
                out.write(member)
                index.append((own, address, digest, "response" if original is None else "revisit", original, archive, offset, len(member)))
                offset += len(member)
            kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*index) if index else [[]] * 8, kinds)], names=names)
        if out is not None:
            out.close()

    rows.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _together(places: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Sorted (offset, length) pairs in runs that one read fetches."""
    run: list[tuple[int, int]] = []
    for offset, length in places:
        if run and (offset - sum(run[-1]) > GAP_BYTES or offset + length - run[0][0] > READ_BYTES):
            yield run
            run = []
        run.append((offset, length))
    if run:
        yield run


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that ``index``, or any choice of its rows, points to: ``page_id, url,
    record_type, refers_to, payload_bytes, payload_digest``, and ``payload``, which is null
    for a revisit and where it isn't wanted. Size and digest are those of the full payload
    in all cases. A payload that does not match its digest fails the job."""
    placed = (index.select("archive", "offset", "length", F.floor(F.col("offset") / STRETCH_BYTES).alias("stretch"))
              .repartition("archive", "stretch").sortWithinPartitions("archive", "offset").drop("stretch"))
    names = [part.split()[0] for part in PAGE_SCHEMA.split(", ")] + ["payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def page(raw: bytes) -> tuple:
        fields, http, payload = parsed(raw)
        digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
        if not revisit and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
        return (_page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To")),
                int(http["Content-Length"]), digest, payload if with_payload and not revisit else None)

    def rows(pages: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pages), kinds)], names=names)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            wanted: dict[str, list[tuple[int, int]]] = {}
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                wanted.setdefault(archive, []).append((offset, length))
            for archive, places in wanted.items():
                with store.open_input_file(f"{base}/archives/{archive}") as source:
                    for run in _together(places):
                        start = run[0][0]
                        data = source.read_at(sum(run[-1]) - start, start)
                        pages, size = [], 0
                        for offset, length in run:
                            pages.append(page(gzip.decompress(data[offset - start:offset - start + length])))
                            size += len(pages[-1][-1] or b"")
                            if size >= READ_BYTES:
                                yield rows(pages)
                                pages, size = [], 0
                        if pages:
                            yield rows(pages)

    return placed.mapInArrow(fetch, f"{PAGE_SCHEMA}, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the archives back: one row per page with its payload's
    size and SHA-1, and whether its record holds the payload or refers to another page's."""
    folder = new_work_dir(spark, "web-archive")
    index = write_archives(read(spark, tables_dir, "pages"), folder)
    return read_records(index, folder, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
