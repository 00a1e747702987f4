"""Web pages as WARC archives: writing, and reading record by record."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.session import materialize, new_run_folder

BYTES_AT_ONCE = 1 << 16
#: A writing task starts another archive when one has grown to about this size.
ARCHIVE_BYTES = 1 << 30
RECORDS_AT_ONCE = 256
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
                 "payload_digest string, payload binary")


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers spell it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": "sha1:" + digest(payload),
        "WARC-Block-Digest": "sha1:" + digest(block),
        "Content-Length": str(len(block)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record, one gzip member at a time.

    Holds one record in memory. Raises ValueError if an archive ends inside a
    record, if a block is not as long as its header says, or if its digest differs.
    """
    pending = stream.read(BYTES_AT_ONCE)
    while pending:
        member, record = zlib.decompressobj(wbits=31), bytearray()
        while not member.eof:
            if not pending and not (pending := stream.read(BYTES_AT_ONCE)):
                raise ValueError("the archive ends inside a record")
            record += member.decompress(pending)
            pending = member.unused_data
        yield parse_record(bytes(record))
        pending = pending or stream.read(BYTES_AT_ONCE)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    length = int(headers["Content-Length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {headers['WARC-Record-ID']} is not {length} bytes long")
    if headers["WARC-Block-Digest"] != "sha1:" + digest(rest[:length]):
        raise ValueError(f"record {headers['WARC-Record-ID']} doesn't match its digest")
    return headers, rest[:length]


def _page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def page_row(headers: dict[str, str], block: bytes) -> tuple:
    """A row of ``RECORD_SCHEMA``; a response's payload is held against its digest too."""
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.decode().rpartition("Content-Length: ")[2])
    name, is_response = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "response"
    if is_response and (len(payload), digest(payload)) != (length, name):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
    return (_page_of(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
            _page_of(headers.get("WARC-Refers-To")), length, name, payload if is_response else None)


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: the greatest page_id with the same payload, null for that page itself.

    Only payloads of at least ``least_bytes`` bytes refer to others. Rows that
    repeat the greatest page_id are responses as well; a null page_id refers to
    any known one. Null html is an empty payload.
    """
    keyed = pages.withColumn("_payload", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    repeated = (keyed.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes).groupBy("_payload")
                .agg(F.max("page_id").alias("_last"), F.count(F.lit(1)).alias("_pages")).where("_pages > 1").drop("_pages"))
    other = ~F.col("page_id").eqNullSafe(F.col("_last"))
    return keyed.join(repeated, "_payload", "left").withColumn("refers_to", F.when(other, F.col("_last")))


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)`` below ``folder``; returns the archives' paths.

    ``folder`` is a path or address that every executor can write. A repeated
    task writes archives of new names, and only those of the attempt that
    counted are returned. An empty table gives no archive.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        archive, paths, written = None, [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if archive is None or written >= ARCHIVE_BYTES:
                    if archive:
                        archive.close()
                    paths.append(f"{root}/{uuid.uuid4().hex}.warc.gz")
                    archive, written = store.open_output_stream(paths[-1], compression=None), 0
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                page_id = None if pd.isna(row.page_id) else int(row.page_id)
                record = build_record(page_id, row.url, (row.html or "").encode(), refers_to, date)
                written += archive.write(record) or len(record)
        if archive:
            archive.close()
        yield pd.DataFrame({"path": paths}, dtype=object)
    fs_, root_ = fs.FileSystem.from_uri(folder)
    fs_.create_dir(root_)
    marked = mark_revisits(pages.select(F.col("page_id").cast("bigint"), "url", "html"), least_bytes)
    columns = marked.select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    return materialize(columns.mapInPandas(write, "path string"))


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """A row of ``RECORD_SCHEMA`` for each record of the archives named in ``path``, one archive to a task."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for path in (p for batch in batches for p in batch["path"]):
            rows = []
            with store.open_input_stream(path, compression=None) as stream:
                for headers, block in read_records(stream):
                    row = page_row(headers, block)
                    rows.append(row if payloads else (*row[:-1], None))
                    if len(rows) == RECORDS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows = []
            yield pd.DataFrame(rows, columns=columns, dtype=object)
    return archives.repartition(max(1, archives.count())).mapInPandas(read, RECORD_SCHEMA)


def round_trip(pages: DataFrame, payloads: bool = True) -> DataFrame:
    """Archive the pages in a fresh folder of the shared root and read them back."""
    folder = new_run_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder, payloads)
