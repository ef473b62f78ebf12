"""Web pages written to and read from WARC 1.1 archives.

Records are sorted by page and dealt to shards by cut points that depend on the rows alone, so the same
pages always give the same files. A shard starts a new file once the compressed size is reached. Files are
written under temporary names; the manifest, a table that Spark commits as a whole, tells which of them
count, and only those get their final name. Readers follow the manifest, never a folder listing.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.joins import beside_texts
from starling.llm.labelled import sample
from starling.session import store

FILE_BYTES = 128_000_000       # of compressed data, at which a new file starts
SHARD_BYTES = 2_000_000_000    # of payload in a shard, on average, which makes several files
LEAST_SHARDS = 64              # unless they would hold less than LEAST_SHARD_BYTES, so few pages are written in parallel too
LEAST_SHARD_BYTES = 8_000_000
CUT_SAMPLE = 100_000           # page ids that the cut points are taken from
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, temporary string, records long, bytes long, sha256 string"
PAGES = ("page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, "
         "refers_to long, file string")


def digest_of(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page: int | str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page}')}>"


def _headers(first: str, fields: dict[str, str | None]) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None), "\r\n"]).encode()


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One response or revisit record, its headers and digests made anew. A revisit has no payload.

    A page without an id is named by its url and digest.
    """
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(size)})
    block = http + (payload or b"")
    # White space and control characters cannot stand in a header line.
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "") or \
        f"urn:page:{digest if page_id is None else page_id}"
    revisit = refers_to is not None
    return _headers("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Date": date,
        "WARC-Record-ID": record_id(f"{target} {digest}" if page_id is None else page_id),
        "WARC-Target-URI": target, "WARC-Profile": REVISIT if revisit else None,
        "WARC-Refers-To": record_id(refers_to) if revisit else None,
        "X-Refers-To-Page": str(refers_to) if revisit else None, "X-Page": None if page_id is None else str(page_id),
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{digest_of(block)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }) + block + b"\r\n\r\n"


def _member(data: bytes, level: int) -> bytes:
    squeeze = zlib.compressobj(level, zlib.DEFLATED, 31)
    return squeeze.compress(data) + squeeze.flush()


class _Files:
    """The files of one shard, each under a temporary name of this attempt."""

    def __init__(self, folder: str, shard: int, level: int, date: str):
        self.system, self.path = fs.FileSystem.from_uri(folder)
        self.shard, self.level, self.date, self.number, self.out = shard, level, date, 0, None

    def open(self) -> None:
        self.file = f"pages-{self.shard:06d}-{self.number:04d}.warc.gz"
        self.temporary = f".{self.file}.{uuid.uuid4().hex}"
        self.out = self.system.open_output_stream(f"{self.path}/{self.temporary}")
        self.hash, self.bytes, self.records = hashlib.sha256(), 0, 0
        about = b"software: starling\r\nformat: WARC File Format 1.1\r\n"
        self.write(_headers("WARC/1.1", {
            "WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, self.file)}>",
            "WARC-Date": self.date, "WARC-Filename": self.file, "Content-Type": "application/warc-fields",
            "Content-Length": str(len(about))}) + about + b"\r\n\r\n")

    def write(self, data: bytes) -> None:
        squeezed = _member(data, self.level)
        self.out.write(squeezed)
        self.hash.update(squeezed)
        self.bytes += len(squeezed)

    def close(self) -> tuple:
        self.out.close()
        self.out, self.number = None, self.number + 1
        return self.file, self.temporary, self.records, self.bytes, self.hash.hexdigest()


def _write_shards(folder: str, file_bytes: int, level: int, date: str):
    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, done = None, []
        for part in parts:
            for row in zip(*(c if c.type == pa.binary() else c.to_pylist() for c in part.columns), strict=True):
                shard, page_id, url, payload, size, digest, refers_to = row
                if files is None or files.shard != shard:
                    done += [files.close()] if files and files.out else []
                    files = _Files(folder, shard, level, date)
                if files.out is None:
                    files.open()
                files.write(record(page_id, url, payload.as_py(), size, base64.b32encode(digest.as_py()).decode(),
                                   refers_to, date))
                files.records += 1
                if files.bytes >= file_bytes:
                    done.append(files.close())
        done += [files.close()] if files and files.out else []
        columns = list(zip(*done, strict=True)) or [()] * 5
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                              names=["file", "temporary", "records", "bytes", "sha256"])
    return write


def _publish(folder: str):
    """Give committed files their final name; a repeated attempt finds the work done."""
    def publish(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for part in parts:
            for file, temporary in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                if system.get_file_info(f"{path}/{temporary}").type == fs.FileType.File:
                    system.move(f"{path}/{temporary}", f"{path}/{file}")
                elif system.get_file_info(f"{path}/{file}").type != fs.FileType.File:
                    raise FileNotFoundError(f"{path}/{temporary}")
            yield part
    return publish


def _shard(page_id, cuts: list[int]):
    """The number of cut points up to a page's id; pages without one are in the first shard."""
    @F.pandas_udf("int")
    def place(ids):
        import pandas as pd

        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="right"))
    return place(F.coalesce(page_id, F.lit(-1 << 63))) if cuts else F.lit(0)


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", least_revisit_bytes: int = 0,
                   shard_bytes: int | None = None, file_bytes: int = FILE_BYTES, level: int = 6) -> DataFrame:
    """Write pages (page_id, url, html) as WARC files in the new folder `folder`; returns the manifest.

    The payload is the page in UTF-8, empty for null. Of pages with equal payloads of `least_revisit_bytes`
    or more, the one with the largest page_id is a response and the others revisit it. A null or empty url becomes
    urn:page:<id>. A page without an id is always a response. Repeated rows and versions of a page are written each;
    an empty table gives an empty manifest; other columns are ignored. A shard holds about `shard_bytes` of payload, by
    default SHARD_BYTES, or less if there would be few shards. `folder` must be a place that all executors reach, as a URI or an absolute path.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.select("*", F.octet_length("payload").cast("long").alias("size"), F.unhex(F.sha1("payload")).alias("digest"))
    facts = store(rows.select("page_id", "size", "digest"), "page-digests")
    originals = store(facts.where(F.col("size") >= least_revisit_bytes).groupBy("digest")
                      .agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
                      .where("original > least").select("digest", "original"), "originals")
    revisits = beside_texts(facts.join(originals, "digest").where("page_id < original")
                     .select("page_id", "digest", F.col("original").alias("refers_to")).distinct(), "revisits")
    total = facts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shard_bytes = shard_bytes or min(SHARD_BYTES, max(LEAST_SHARD_BYTES, total // LEAST_SHARDS))
    shards = max(1, -(-total // shard_bytes))
    ids = np.sort(sample(facts.select("page_id").where("page_id IS NOT NULL"), "page_id", CUT_SAMPLE).toArrow()["page_id"].to_numpy())
    cuts = sorted({int(ids[len(ids) * k // shards]) for k in range(1, shards)}) if len(ids) else []
    marked = rows.join(revisits, ["page_id", "digest"], "left").select(
        _shard(F.col("page_id"), cuts).alias("shard"), "page_id", "url",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "size", "digest", "refers_to")
    spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder))
    written = store(marked.repartitionById(len(cuts) + 1, "shard").sortWithinPartitions("shard", "page_id", "url", "digest")
                    .mapInArrow(_write_shards(folder, file_bytes, level, date), MANIFEST), "written-archives")
    manifest = f"{folder.rstrip('/')}/manifest"
    written.repartition("file").mapInArrow(_publish(folder), MANIFEST).write.parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record in a gzipped WARC stream, one in memory at a time."""
    squeezed, data = zlib.decompressobj(31), b""
    rest = b""
    while chunk := rest or stream.read(1 << 20):
        data += squeezed.decompress(chunk)
        rest = b""
        if squeezed.eof:
            head, _, tail = data.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, tail[:int(fields["Content-Length"])]
            rest, data, squeezed = squeezed.unused_data, b"", zlib.decompressobj(31)
    if data:
        raise ValueError("the archive ends within a record")


def read_archives(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The pages of the archives that `manifest` lists, with every digest checked.

    Columns: page_id, url, record_type, payload (null for revisits, or if `payloads` is false), payload_bytes,
    payload_digest, refers_to (the page_id of the response that a revisit repeats) and file.
    """
    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for part in parts:
            for file in part.column(0).to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{path}/{file}", compression=None) as stream:
                    for fields, block in records(stream):
                        if fields["WARC-Type"] == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                        whole = kind == "response"
                        if f"sha1:{digest_of(block)}" != fields["WARC-Block-Digest"] or (
                                whole and digest_of(payload) != digest):
                            raise ValueError(f"{file}: record {fields['WARC-Record-ID']} doesn't match its digest")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        refers_to = fields.get("X-Refers-To-Page")
                        rows.append((int(fields["X-Page"]) if "X-Page" in fields else None, fields["WARC-Target-URI"], kind,
                                     payload if whole and payloads else None, size, digest,
                                     int(refers_to) if refers_to else None, file))
                        held += len(block)
                        if held > 32_000_000:
                            yield _page_batch(rows)
                            rows, held = [], 0
                yield _page_batch(rows)

    return manifest.select("file").repartition(4 * manifest.count() + 1, "file").mapInArrow(read, PAGES)


def _page_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload": pa.binary(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64(), "file": pa.string()}
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))
