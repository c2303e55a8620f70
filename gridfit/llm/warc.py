"""WARC archives of web pages, with an index that later reads go by.

Each task writes one ``.warc.gz`` file, a gzip member per record, and returns an index row for
every record: file, offset, length, URL and payload digest. Readers choose records from the
index alone; the chosen byte ranges are sorted by place and neighbours are fetched in one
read. Payloads that occur more than once are stored once: the other pages get ``revisit``
records that refer to it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfit.llm.staging import staged
from gridfit.session import work_dir
from gridfit.tables import read_table

#: Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 1000
#: Ranges closer than this are fetched together, up to ``READ_BYTES`` at once.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: A file's records are read by one task per so many bytes.
REGION_BYTES = 64 << 20

INDEX = ("page_id long, url string, payload_digest string, record_type string, refers_to long, "
         "file string, offset long, length long")
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")

_PAGE = "<urn:page:{}>"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record: the payload as an HTTP response, or a revisit without it."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _PAGE.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _PAGE.format(refers_to)}
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parsed_record(record: bytes) -> dict:
    """The fields of ``RECORDS`` from one uncompressed record. A revisit has no payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    page = lambda name: int(x) if (x := fields.get(name, "<:>")[:-1].rpartition(":")[2]) else None
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    return {"page_id": page("WARC-Record-ID"), "url": unquote(fields["WARC-Target-URI"]),
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload_digest": digest,
            "payload_bytes": size, "payload": None if revisit else payload}


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        # Every attempt at a task has a file of its own; only finished ones get into the index.
        name, offset = f"{uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    payload = row["payload"] or b""
                    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                    data = packer.compress(record_bytes(row["page_id"], row["url"], payload, row["refers_to"], date))
                    data += packer.flush()
                    out.write(data)
                    rows.append({"page_id": row["page_id"], "url": row["url"], "payload_digest": row["payload_digest"],
                                 "record_type": "response" if row["refers_to"] is None else "revisit",
                                 "refers_to": row["refers_to"], "file": name, "offset": offset, "length": len(data)})
                    offset += len(data)
                yield pa.RecordBatch.from_pylist(rows, _INDEX_TYPE)

    return write


_INDEX_TYPE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
                         ("record_type", pa.string()), ("refers_to", pa.int64()), ("file", pa.string()),
                         ("offset", pa.int64()), ("length", pa.int64())])
_RECORD_TYPE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                          ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                          ("payload", pa.binary())])


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", page_id: str = "page_id",
                   url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for every page below ``folder`` and return the stored index.

    Null pages have an empty payload. Of equal payloads of ``REVISIT_BYTES`` or more, the
    page with the largest id is stored and the others refer to it; pages without id, and
    rows that repeat the stored page, are stored in full.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                         payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    long = pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "payload_digest")
    stored = (long.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
              .where("least < refers_to").drop("least"))
    revisits = staged(long.join(stored, "payload_digest").where("page_id < refers_to").distinct(), "revisits")
    rows = pages.join(revisits, ["page_id", "payload_digest"], "left").select(
        "page_id", "url", "payload", "payload_digest", "refers_to")
    return staged(rows.mapInArrow(_writer(folder, date), INDEX), "warc-index")


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, ranges in _coalesced(batch):
                with system.open_input_file(f"{path}/{name}") as file:
                    begin, end = ranges[0][0], ranges[-1][0] + ranges[-1][1]
                    file.seek(begin)
                    data = memoryview(file.read(end - begin))
                records = [parsed_record(zlib.decompress(data[at - begin:at - begin + size], 31)) for at, size in ranges]
                yield pa.RecordBatch.from_pylist(records, _RECORD_TYPE)

    return read


def _coalesced(batch: pa.RecordBatch) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Ranges of one file that one read fetches together."""
    name, ranges = None, []
    for row in batch.to_pylist():
        place = row["offset"], row["length"]
        if ranges and (row["file"] != name or place[0] - sum(ranges[-1]) > GAP_BYTES
                       or sum(place) - ranges[0][0] > READ_BYTES):
            yield name, ranges
            ranges = []
        name = row["file"]
        ranges.append(place)
    if ranges:
        yield name, ranges


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name, with their payloads (null for revisits)."""
    places = index.select("file", "offset", "length", F.expr(f"offset div {REGION_BYTES}").alias("region"))
    places = places.repartition("file", "region").sortWithinPartitions("file", "offset")
    return places.mapInArrow(_reader(folder), RECORDS)


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archives all pages and reports what reading the archives back gives for each."""
    folder = f"{work_dir(spark)}/warc-{uuid4().hex}"
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
