"""WARC archives of web pages: written with a record index, read back by byte ranges.

Each page becomes one record, compressed as its own gzip member, so any record can be read
alone. Of pages with equal payloads one is stored in full (a response) and the others as
revisits that refer to it. The writer returns an index (archive, offset, length, URL,
digest ..) that is stored as a table; a reader selects records in the index, sorts them by
place and joins neighbouring ranges into one read.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nerforge.session import stage, work_path

INDEX = ("archive string, offset long, length long, url string, payload_digest string, record_type string, "
         "page_id long, payload_bytes long, refers_to long")
RECORDS = INDEX + ", payload binary"
_DATE = "1970-01-01T00:00:00Z"


def _open(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:/") else f"file://{folder}")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC writes it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_type: str, page_id: int | None, copy: int, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, whose Content-Length is that of the full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if record_type == "response" else b"")
    lines = ["WARC/1.1", f"WARC-Type: {record_type}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}:{copy}>",
             f"WARC-Date: {_DATE}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if record_type == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}:0>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers and payload of one uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda urn: int(x) if (x := urn.split(":")[2]) else None
    full = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    return {"record_type": fields["WARC-Type"], "page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": full,
            "refers_to": number(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None,
            "payload": payload if fields["WARC-Type"] == "response" else None}


def _rows(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.strip().split(" ") for f in schema.split(",")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in fields]))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every row as a WARC record below ``folder`` and return the index, already stored as a table.

    The payload is the html in UTF-8; null counts as empty. Of rows with equal payloads the
    one with the smallest page_id is the response and the others are revisits; null ids
    come last, and of rows that repeat an id with the same payload one is the first.
    Archives are named by task attempt and only those in the index count, so a retried or
    lost task leaves no wrong record. An empty table gives an empty index.
    """
    digest = F.sha1(F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8"))
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), digest.alias("digest"))
    light = pages.select("page_id", "digest")
    # Written first, so that the join can split a payload that many pages share.
    first = stage(light.groupBy("digest").agg(F.min("page_id").alias("first_id")), "first-pages")
    key = F.struct(F.coalesce("page_id", F.lit(0)).alias("i"), F.col("page_id").isNull().alias("n"), F.col("digest").alias("d"))
    decided = light.distinct().join(first, "digest").select(key.alias("key"), "first_id")
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pages.withColumn("key", key).repartition(parts, "key").join(decided, "key").sortWithinPartitions("key").drop("key")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        out, offset, last, copy = None, 0, None, 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                payload = (row["html"] or "").encode()
                same = (row["page_id"], row["digest"])
                copy, last = (copy + 1 if same == last else 0), same
                kind = "response" if row["page_id"] == row["first_id"] and not copy else "revisit"
                code, refers = payload_digest(payload), row["first_id"] if kind == "revisit" else None
                pack = zlib.compressobj(3, zlib.DEFLATED, 31)
                member = pack.compress(record_bytes(kind, row["page_id"], copy, row["url"], payload, code, refers)) + pack.flush()
                out.write(member)
                index.append({"archive": name, "offset": offset, "length": len(member), "url": row["url"], "payload_digest": code,
                              "record_type": kind, "page_id": row["page_id"], "payload_bytes": len(payload), "refers_to": refers})
                offset += len(member)
            yield _rows(index, INDEX)
        if out:
            out.close()

    return stage(dealt.mapInArrow(write, INDEX), "warc-index")


def read_records(selected: DataFrame, folder: str, gap: int = 1 << 16, most: int = 8 << 20) -> DataFrame:
    """Read the index rows' records: their headers, and the payload (null for a revisit).

    Rows are dealt by archive and region, sorted by offset, and ranges at most ``gap`` bytes
    apart are fetched in one read of at most ``most`` bytes (a longer record is read alone).
    """
    region = F.floor(F.col("offset") / (4 * most))
    parts = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = (selected.select("archive", "offset", "length").repartition(parts, "archive", region)
              .sortWithinPartitions("archive", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)

        def fetch(run: list[dict]) -> pa.RecordBatch:
            start, end = run[0]["offset"], run[-1]["offset"] + run[-1]["length"]
            with store.open_input_file(f"{path}/{run[0]['archive']}") as file:
                data = file.read_at(end - start, start)
            members = (data[r["offset"] - start:r["offset"] - start + r["length"]] for r in run)
            return _rows([r | parse_record(zlib.decompress(m, 31)) for r, m in zip(run, members, strict=True)], RECORDS)

        run: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if run and (row["archive"] != run[0]["archive"] or row["offset"] - run[-1]["offset"] - run[-1]["length"] > gap
                            or row["offset"] + row["length"] - run[0]["offset"] > most):
                    yield fetch(run)
                    run = []
                run.append(row)
        if run:
            yield fetch(run)

    return places.mapInArrow(read, RECORDS)


def archive_folder(spark) -> str:
    """A new folder for the archives of one run, in the shared checkpoint folder."""
    return work_path(spark, "warc")
