"""Writing pages to WARC archives, and reading them back.

Records are sorted by key into shards of about equal size, so equal tables give equal
files. Each shard is written by one task, which starts a new file whenever the last one
has reached the size limit. Every record is a gzip member of its own. A page whose payload
an archived page has too is written as a revisit of that page.

Tasks write under temporary names. Once all are done, files get their final names, and the
manifest, written last, makes the archive valid: files that it doesn't list don't belong to
it, and a task that is run again harms nothing. Tasks reach the folder through pyarrow, which
knows local and mounted folders, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators.ranking import with_running_total

#: Shorter payloads are always written whole.
LEAST_SHARED = 1000
SHARD_BYTES = 1 << 27
FILE_BYTES = 1 << 30
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
MANIFEST = "file string, temporary string, records long, bytes long"
RECORDS = "key string, record_type string, url string, payload binary, payload_bytes long, payload_digest string, refers_to string"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", path)))


def _urn(key: str) -> str:
    return f"<urn:page:{quote(key, safe='')}>"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, key: str, url: str | None, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One gzipped record; a revisit has the HTTP header of its payload, but not the payload."""
    block = HTTP.format(len(payload)).encode() + (b"" if kind == "revisit" else payload)
    head = {"WARC-Type": kind, "WARC-Record-ID": _urn(key), "WARC-Date": date,
            "WARC-Target-URI": quote(url, safe="%:/?#[]@!$&'()*+,;=") if url else _urn(key)[1:-1],
            "WARC-Payload-Digest": _digest(payload), "WARC-Block-Digest": _digest(block)}
    if refers_to is not None:
        head |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": PROFILE}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _shards(narrow: DataFrame, key: str, shard_bytes: int) -> np.ndarray:
    """The first key of each shard of about ``shard_bytes`` of payload, in order."""
    placed = with_running_total(narrow.filter(F.col(key).isNotNull()).select(key, "bytes"), [key], "before", F.col("bytes") + 1)
    first = placed.groupBy(F.floor(F.col("before") / shard_bytes).alias("shard")).agg(F.min(key).alias("first")).select("first").toArrow()
    return np.sort(first["first"].to_numpy())


def write_archives(pages: DataFrame, target: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes a record for each page to archives in the new folder ``target`` and returns their manifest.

    Payloads are text (as UTF-8) or bytes; null ones are empty. Of the pages with one payload of at least
    ``LEAST_SHARED`` bytes, that with the largest key is written whole and the others revisit it, also where
    a key repeats. A null url becomes the record's own name, a null key an empty one. An empty table gives
    an empty manifest. ``date`` is the time of the crawl, such as 2018-01-31T00:00:00Z. Other columns don't matter.
    """
    spark = pages.sparkSession
    files, folder = open_folder(target)
    if files.get_file_info(folder).type != fs.FileType.NotFound:
        raise FileExistsError(target)
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    narrow = pages.select("key", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes"))
    firsts = _shards(narrow, "key", shard_bytes)
    large = narrow.filter(F.col("bytes") >= LEAST_SHARED)
    kept = large.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # What a page revisits travels as a row of its own, which sorts right before the page: payloads are shuffled once.
    revisits = large.join(kept, "digest").filter(~F.col("key").eqNullSafe(F.col("refers_to"))).select("key", "digest", "refers_to").distinct()
    rows = pages.select("key", F.sha1("payload").alias("digest"), F.lit(1).alias("kind"), "url", "payload", F.lit(None).cast(pages.schema["key"].dataType).alias("refers_to")).unionByName(
        revisits.select("key", "digest", F.lit(0).alias("kind"), "refers_to"), allowMissingColumns=True)

    @F.arrow_udf("int")
    def shard(keys: pa.Array) -> pa.Array:
        known = keys.drop_null()
        found = np.zeros(len(keys), np.int32)
        found[np.asarray(keys.is_valid())] = np.maximum(np.searchsorted(firsts, known.to_numpy(zero_copy_only=False), side="right") - 1, 0)
        return pa.array(found)

    temporary = f"{target.rstrip('/')}/_temporary"
    dealt = rows.withColumn("shard", shard("key")).repartitionById(max(1, len(firsts)), "shard").sortWithinPartitions("shard", "key", "digest", "kind", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(temporary)
        store.create_dir(base)
        out, size, records, part, number, name = None, 0, 0, None, 0, ""
        pending, whole = None, None

        def entry() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"file": f"pages-{part:06d}-{number:04d}.warc.gz", "temporary": name, "records": records, "bytes": size}],
                                              pa.schema([("file", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch.column(n)[i].as_py() for n in ("key", "digest", "kind", "url", "payload", "refers_to", "shard")}
                own = "" if row["key"] is None else str(row["key"])
                place = (own, row["digest"])
                if row["kind"] == 0:
                    pending = (place, str(row["refers_to"]))
                    continue
                if out and (row["shard"] != part or size >= file_bytes):
                    yield entry()
                    number, out = number + 1 if row["shard"] == part else 0, None
                if not out:
                    part, size, records, name = row["shard"], 0, 0, uuid.uuid4().hex
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                refers_to = pending[1] if pending and pending[0] == place else own if whole == place and len(row["payload"]) >= LEAST_SHARED else None
                data = record("response" if refers_to is None else "revisit", own, row["url"], date, row["payload"], refers_to)
                whole = place
                out.write(data)
                size, records = size + len(data), records + 1
        if out:
            yield entry()

    manifest = f"{temporary}/_manifest"
    dealt.mapInArrow(write, MANIFEST).write.parquet(manifest)

    def name_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(target)
        for batch in batches:
            for row in batch.to_pylist():
                source, final = f"{base}/_temporary/{row['temporary']}", f"{base}/{row['file']}"
                # A task that runs again finds the files that it had named before.
                if store.get_file_info(source).type == fs.FileType.File:
                    store.move(source, final)
                if store.get_file_info(final).size != row["bytes"]:
                    raise OSError(f"{final} is not the file that was written")
            yield batch

    listed = spark.read.parquet(manifest)
    listed.mapInArrow(name_files, MANIFEST).drop("temporary").write.parquet(f"{target.rstrip('/')}/_manifest")
    files.delete_dir(f"{folder.rstrip('/')}/_temporary")
    return read_manifest(spark, target)


def read_manifest(spark: SparkSession, target: str) -> DataFrame:
    """``file``, ``records`` and ``bytes`` of every archive in the folder; an error without a manifest."""
    try:
        return spark.read.parquet(f"{target.rstrip('/')}/_manifest")
    except AnalysisException as error:
        raise FileNotFoundError(f"{target} has no complete archives") from error


def records(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record; a block that doesn't fit its digest is an error."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("not the start of a record")
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        if _digest(block) != head["warc-block-digest"] or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head['warc-record-id']} is damaged")
        yield head, block


def read_archives(spark: SparkSession, target: str, payloads: bool = True, batch_bytes: int = 1 << 24) -> DataFrame:
    """Every record of the archives in the folder that :func:`write_archives` wrote.

    Digests are lower-case hexadecimal SHA-1. Revisits have the size and digest of the payload that they
    refer to, but no payload; without ``payloads`` no record has one. A task reads a file as a stream.
    """
    manifest = read_manifest(spark, target).select("file")

    def name(urn: str | None) -> str | None:
        return None if urn is None else unquote(urn[len("<urn:page:"):-1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(target)
        schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORDS.split(", "))])
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_file(f"{base}/{file}") as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for head, block in records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
                        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:"))
                        whole = head["warc-type"] == "response"
                        if whole and hashlib.sha1(payload).digest() != digest:
                            raise ValueError(f"payload of {head['warc-record-id']} is damaged")
                        rows.append({"key": name(head["warc-record-id"]), "record_type": head["warc-type"], "url": head["warc-target-uri"],
                                     "payload": payload if whole and payloads else None, "payload_bytes": length, "payload_digest": digest.hex(),
                                     "refers_to": name(head.get("warc-refers-to"))})
                        held += 200 + len(payload) * payloads
                        if held >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.repartition("file").mapInArrow(read, RECORDS)
