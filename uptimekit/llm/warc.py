"""WARC archives of web pages with an index of byte ranges.

Writing returns the index: for every record its file, offset, length, URL and
digest. Reading starts from the index: the wanted records are sorted by place,
neighbouring byte ranges are merged into one read, and nothing else of the
archives is touched. Every record is a gzip member of its own, so a range can
be unpacked by itself.

Files are reached through Arrow's file systems, so a folder may be local to a
shared mount or a URI such as ``s3://`` or ``hdfs://``.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptimekit.llm.frames import broadcast_if_small, stored
from uptimekit.session import reliable_checkpoint

MERGE_GAP_BYTES = 64 * 1024
MAX_READ_BYTES = 8 * 1024 * 1024
TASK_BYTES = 8 << 20  # of compressed records, read by one task
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "page_id long, url string, digest string, file string, offset long, length long"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, payload binary"


def _open_folder(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", location))


def base32_digest(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def _record_id(page: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"


def pack_record(page: int | None, url: str | None, digest: str, html: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member holding a response, or a revisit that has the HTTP header only."""
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]", "", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
        "X-Page-ID": "" if page is None else str(page),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to), "X-Refers-To-Page": str(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def unpack_record(member: bytes) -> dict:
    """Header fields of one record, the length its HTTP header states, and its payload."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return fields | {"payload_bytes": stated, "payload": payload}


def first_copies(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Pages whose payload another page with a smaller id has too, with that smallest id."""
    sized = pages.where(F.octet_length("html") >= min_bytes).select("page_id", "sha1")
    groups = sized.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("largest"))
    repeated = groups.where(F.col("largest") > F.col("refers_to")).select("sha1", "refers_to")
    return (
        sized.join(repeated, "sha1").where(F.col("page_id") > F.col("refers_to")).distinct()
    )


def write_archives(
    pages: DataFrame, location: str, min_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z"
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the stored index.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id becomes a response and the others revisits of it. A
    null html is an empty payload, a null url an empty one. A page without an
    id is always a response. Rows that repeat an id give a record each. A task
    that runs again writes a new file; the index names only the files of tasks
    that finished. Other columns are ignored.
    """
    wanted = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha1"),
    )
    revisits = reliable_checkpoint(first_copies(wanted, min_revisit_bytes))
    labelled = wanted.join(broadcast_if_small(revisits), ["page_id", "sha1"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, offset = None, f"pages-{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            if out is None and batch.num_rows:
                system, folder = _open_folder(location)
                system.create_dir(folder, recursive=True)
                out = system.open_output_stream(f"{folder}/{name}", compression=None)
            rows = []
            for page, sha1, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                digest = base32_digest(sha1)
                record = pack_record(page, url, digest, html, refers_to, date)
                out.write(record)
                rows.append((page, url, digest, name, offset, len(record)))
                offset += len(record)
            if rows:
                columns = [*zip(*rows)]
                kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    names=["page_id", "url", "digest", "file", "offset", "length"],
                )
        if out is not None:
            out.close()

    columns = ["page_id", "sha1", "url", "html", "refers_to"]
    return stored(labelled.select(*columns).mapInArrow(write, INDEX_SCHEMA), "warc-index")


def merged_ranges(rows: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[int]]]:
    """Byte ranges covering the sorted (file, offset, length) rows, with the rows in each."""
    start, members = 0, []
    for i, (file, offset, length) in enumerate(rows):
        if members:
            last = rows[members[-1]]
            end = last[1] + last[2]
            if file != last[0] or offset - end > MERGE_GAP_BYTES or offset + length - start > MAX_READ_BYTES:
                yield last[0], start, end - start, members
                members = []
        if not members:
            start = offset
        members.append(i)
    if members:
        last = rows[members[-1]]
        yield last[0], start, last[1] + last[2] - start, members


def read_records(index: DataFrame, location: str) -> DataFrame:
    """The records that ``index`` lists, read from the archives in ``location``.

    ``payload_bytes`` and ``digest`` are those of the full payload, also for
    revisits, whose ``payload`` is empty. A response whose payload does not
    match its digest fails the read. Records come as often as ``index`` lists
    them. Every place must be given in full; an empty index gives no records.
    """
    # The index is small, so the archives' own bytes decide how many tasks read them.
    n_bytes = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    places = index.select("file", "offset", "length").repartitionByRange(n_bytes // TASK_BYTES + 1, "file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        system, folder = _open_folder(location)
        open_name, source = None, None
        for batch in batches:
            rows = [*zip(*(c.to_pylist() for c in batch.columns))]
            for file, start, size, members in merged_ranges(rows):
                if file != open_name:
                    open_name, source = file, system.open_input_file(f"{folder}/{file}")
                data = source.read_at(size, start)
                out = []
                for i in members:
                    _, offset, length = rows[i]
                    r = unpack_record(data[offset - start : offset - start + length])
                    digest = r["WARC-Payload-Digest"].removeprefix("sha1:")
                    if r["WARC-Type"] == "response" and base32_digest(hashlib.sha1(r["payload"]).hexdigest()) != digest:
                        raise ValueError(f"payload does not match its digest in {file} at {offset}")
                    number = lambda x: int(x) if x else None
                    out.append(
                        (
                            number(r["X-Page-ID"]), r["WARC-Target-URI"], r["WARC-Type"],
                            number(r.get("X-Refers-To-Page")), digest, r["payload_bytes"], r["payload"],
                        )
                    )
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
                names = ["page_id", "url", "record_type", "refers_to", "digest", "payload_bytes", "payload"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return places.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD_SCHEMA)
