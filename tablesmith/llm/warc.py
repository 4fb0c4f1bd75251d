"""WARC archives: write pages, make each record its own gzip member, and read records back by offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.staging import staged
from tablesmith.session import new_work_dir, read_table

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "2024-01-01T00:00:00Z"
_PAGE = re.compile(r"<urn:page:(\d+|-\d+|none)#")
_RECORDS_SCHEMA = "file string, ordinal long, page_id long, record_id string, payload_digest string"
_PAYLOADS_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def arrow_uri(path: str) -> str:
    """A path as Spark names it, with the scheme under which Arrow knows the same store."""
    return re.sub(r"\As3[an]:", "s3:", path)


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(path))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in {**headers, "Content-Length": str(len(block))}.items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _http_headers(n_bytes: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()


def response_record(record_id: str, url: str | None, payload: bytes, digest: str) -> bytes:
    """A response record with its payload behind minimal HTTP headers."""
    return _record({
        "WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Date": _DATE,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%"), "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }, _http_headers(len(payload)) + payload)


def revisit_record(headers: dict[str, str], block: bytes, refers_to: str) -> bytes:
    """The record that replaces a response whose payload another record already holds."""
    kept = {name: headers[name] for name in headers if name != "Content-Length"}
    kept |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": refers_to}
    return _record(kept, block[: block.index(b"\r\n\r\n") + 4])


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        yield headers, block


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives, one whole-file gzip stream per partition.

    Returns one row per record: ``file``, ``ordinal`` (place in the file),
    ``page_id``, ``record_id`` and ``payload_digest``.  A task that runs again
    writes a new file; only files that the result names count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(folder)
        filesystem.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        ordinal = 0
        with filesystem.open_output_stream(f"{root}/{name}", compression=None) as raw, \
                gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6) as archive:
            for batch in batches:
                rows = []
                for page_id, url, html in zip(*(batch[c] for c in ("page_id", "url", "html")), strict=True):
                    page, payload = page_id.as_py(), html.as_py()
                    record_id = f"<urn:page:{'none' if page is None else page}#{name[:32]}-{ordinal}>"
                    digest = payload_digest(payload)
                    archive.write(response_record(record_id, url.as_py(), payload, digest))
                    rows.append((name, ordinal, page, record_id, digest))
                    ordinal += 1
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(
                        columns, (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)],
                    names=["file", "ordinal", "page_id", "record_id", "payload_digest"],
                )

    html = F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("html")
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html).mapInArrow(write, _RECORDS_SCHEMA)


def normalise_archives(files: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite whole-file gzip archives so that every record is a gzip member of its own.

    ``files`` has ``file`` and ``revisits``, a map from the ordinals of records with
    a payload known from elsewhere to the id of the record that holds it.  Each
    file is inflated once, as a stream.  Next to each archive goes an index,
    one line per record: offset, length and record id.  Returns ``archive``,
    ``offset`` and ``length`` per record.
    """
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, source_root = _filesystem(source)
        target_root = _filesystem(target)[1]
        filesystem.create_dir(target_root, recursive=True)
        for batch in batches:
            for file, revisits in zip(batch["file"], batch["revisits"], strict=True):
                revisits = dict(revisits or {})
                archive, offset, index = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with filesystem.open_input_stream(f"{source_root}/{file}", compression=None) as raw, \
                        gzip.GzipFile(fileobj=raw) as stream, \
                        filesystem.open_output_stream(f"{target_root}/{archive}", compression=None) as out:
                    for ordinal, (headers, block) in enumerate(read_records(stream)):
                        record = revisit_record(headers, block, revisits[ordinal]) if ordinal in revisits else _record(
                            {name: headers[name] for name in headers if name != "Content-Length"}, block)
                        member = gzip.compress(record, compresslevel=6, mtime=0)
                        out.write(member)
                        index.append((archive, offset, len(member), headers["WARC-Record-ID"]))
                        offset += len(member)
                with filesystem.open_output_stream(f"{target_root}/{archive}.idx", compression=None) as out:
                    out.write("".join(f"{at} {length} {record_id}\n" for _, at, length, record_id in index).encode())
                yield pd.DataFrame(index, columns=["archive", "offset", "length", "id"]).drop(columns="id")

    return files.mapInPandas(rewrite, "archive string, offset long, length long")


def read_payloads(index: DataFrame, folder: str) -> DataFrame:
    """Read records by ``archive``, ``offset`` and ``length``, and check their payloads against their digests.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` (the page whose record holds a revisit's payload).
    """
    def page(record_id: str) -> int | None:
        found = _PAGE.match(record_id)[1]
        return None if found == "none" else int(found)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = _filesystem(folder)
        for batch in batches:
            rows = []
            for archive, places in batch.groupby("archive", sort=False):
                with filesystem.open_input_file(f"{root}/{archive}") as file:
                    for offset, length in zip(places["offset"], places["length"], strict=True):
                        file.seek(offset)
                        record = zlib.decompress(file.read(length), wbits=31)
                        headers, block = next(read_records(io.BytesIO(record)))
                        http, payload = bytes(block).split(b"\r\n\r\n", 1)
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        kind = headers["WARC-Type"]
                        if kind == "response" and payload_digest(payload) != digest:
                            raise ValueError(f"{archive} at {offset}: the payload does not match its digest")
                        n_bytes = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        refers_to = page(headers["WARC-Refers-To"]) if kind == "revisit" else None
                        rows.append((page(headers["WARC-Record-ID"]), n_bytes, digest, kind, refers_to))
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.mapInPandas(read, _PAYLOADS_SCHEMA)


def archived(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) and read every record back.

    Of pages with equal payloads, the one with the smallest id is stored and the
    others refer to it.  A null text is an empty payload; a null id comes last;
    of rows that repeat an id and a payload, one is stored; no rows give no rows.
    """
    spark = pages.sparkSession
    streams, archives = new_work_dir(spark, "warc-streams"), new_work_dir(spark, "warc-archives")
    records = staged(write_archives(pages, streams), "warc-records")
    first = records.groupBy("payload_digest").agg(
        F.min(F.struct(F.isnull("page_id").alias("last"), "page_id", "file", "ordinal", "record_id")).alias("first"))
    holder = F.when(F.col("record_id") != F.col("first.record_id"), F.struct("ordinal", "first.record_id"))
    files = staged(records.join(first, "payload_digest").groupBy("file").agg(
        F.map_from_entries(F.collect_list(holder)).alias("revisits")), "warc-files")
    n_files = max(1, files.count())
    index = staged(normalise_archives(files.repartition(n_files, "file"), streams, archives), "warc-index")
    return read_payloads(index.repartition(n_files, "archive"), archives)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages after a round trip through WARC archives."""
    return archived(read_table(spark, data_dir, "pages"))
