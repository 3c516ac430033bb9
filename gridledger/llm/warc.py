"""Web archives: pages written as sharded WARC files, and read back.

Pages are sorted by id in ranges of ids; each range is written by one task, which starts a new
file when the compressed size reaches a limit. Tasks write under temporary names. Only files that
Spark lists for tasks that succeeded get their final names; then the manifest is published beside
them, in the folder ``manifest``. What lost or repeated tasks left behind is never read. Equal
tables give equal files, byte by byte.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gridledger.llm.scratch import new_path, written

VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SHARED_BYTES = 100
RANGE_SAMPLE = 20_000
MANIFEST = "shard int, file int, name string, temporary string, records long, bytes long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, length: int, refers_to: int | None, date: str) -> bytes:
    """One record with fresh headers: a response with its payload, or a revisit that names the page with the same payload."""
    revisit = refers_to is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [VERSION, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _writer(folder: str, roll_bytes: int, date: str):
    """Writes rows sorted by (shard, page_id, digest, is_page); a row that isn't a page says what the next ones refer to."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        store.create_dir(f"{root}/temporary")
        done, out, now = [], None, None
        revisits = {}

        def close() -> None:
            if out:
                out.close()
                done.append(now)

        for batch in batches:
            for shard, page, digest, is_page, refers, url, html in batch.itertuples(index=False):
                page, refers = (None if pd.isna(x) else int(x) for x in (page, refers))
                if not is_page:
                    revisits = {(page, digest): refers}
                    continue
                if now is None or now["shard"] != shard or now["bytes"] >= roll_bytes:
                    close()
                    number = now["file"] + 1 if now and now["shard"] == shard else 0
                    name = f"{root}/temporary/{uuid.uuid4().hex}"
                    now = {"shard": shard, "file": number, "name": f"pages-{shard:05d}-{number:05d}.warc.gz", "temporary": name, "records": 0, "bytes": 0}
                    out = store.open_output_stream(name, compression=None)
                payload = (html or "").encode()
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = packer.compress(record(page, url, payload, digest, len(payload), revisits.get((page, digest)), date)) + packer.flush()
                out.write(data)
                now["records"] += 1
                now["bytes"] += len(data)
        close()
        yield pd.DataFrame(done, columns=["shard", "file", "name", "temporary", "records", "bytes"])

    return write


def write_pages(pages: DataFrame, folder: str, shard_bytes: int = 128 << 20, roll_bytes: int = 8 << 20, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a WARC record for every row of ``pages`` (page_id, url, html) into ``folder``; returns the manifest.

    Payloads are the html in UTF-8, empty for null. Of pages with equal payloads of at least 100
    bytes, the one with the smallest page_id is stored in full and the others refer to it. Rows
    without page_id never stand for others. Each row is shuffled once; ranges of ids come from a
    sample of about ``RANGE_SAMPLE`` ids, chosen by their hash, so that equal tables are cut alike.
    ``shard_bytes`` is the payload that a task writes, ``roll_bytes`` the compressed size at which
    a file ends; a page's html shrinks to about a quarter, so a task fills several files.
    """
    html = F.coalesce("html", F.lit(""))
    sums = written(pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).cast("long").alias("length")), "digests")
    total, count = sums.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("page_id")).first()
    picked = F.pmod(F.xxhash64("page_id"), F.lit(1 << 40)) < (RANGE_SAMPLE << 40) // max(count, RANGE_SAMPLE)
    sample = np.array(sorted(r[0] for r in sums.where("page_id IS NOT NULL").where(picked).select("page_id").distinct().collect()), np.int64)
    shards = min(total // shard_bytes + 1, len(sample) + 1)
    cuts = sample[np.arange(1, shards) * len(sample) // shards]

    @pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.fillna(-2 ** 63).astype("int64"), side="right"), dtype="int32")

    first = sums.where(F.col("length") >= SHARED_BYTES).groupBy(F.col("digest").alias("shared")).agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1 AND refers_to IS NOT NULL")
    revisits = sums.join(first, sums.digest == first.shared).where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select(
        "page_id", "digest", F.lit(False).alias("is_page"), "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    rows = revisits.distinct().unionByName(pages.select(
        "page_id", F.sha2(html, 256).alias("digest"), F.lit(True).alias("is_page"), F.lit(None).cast("long").alias("refers_to"), "url", "html"))
    keys = ["shard", "page_id", "digest", "is_page"]
    ordered = rows.select(shard_of(F.col("page_id").cast("long")).alias("shard"), "*").repartitionById(int(shards), F.col("shard")).sortWithinPartitions(*keys)
    files = ordered.select(*keys, "refers_to", "url", "html").mapInPandas(_writer(folder, roll_bytes, date), MANIFEST)
    return _commit(written(files, "manifest"), folder)


def _commit(manifest: DataFrame, folder: str) -> DataFrame:
    """Give finished files their final names and publish the manifest, a row per file, beside them."""
    def rename(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        for batch in batches:
            for name, temporary in zip(batch["name"], batch["temporary"]):
                # A task that runs again finds the files that its first run has named already.
                if store.get_file_info(temporary).type != fs.FileType.NotFound:
                    store.move(temporary, f"{root}/{name}")
            yield batch.drop(columns="temporary")

    columns = MANIFEST.replace("temporary string, ", "")
    manifest.repartition("name").mapInPandas(rename, columns).write.parquet(f"{folder}/manifest")
    return manifest.sparkSession.read.schema(columns).parquet(f"{folder}/manifest")


def _records(stream: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a gzip-compressed archive, one member at a time."""
    data, packed = b"", stream.read(1 << 20)
    unpacker = zlib.decompressobj(31)
    while packed:
        data += unpacker.decompress(packed)
        packed = unpacker.unused_data if unpacker.eof else b""
        if unpacker.eof:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield fields, rest[:int(fields["Content-Length"])]
            data, unpacker = b"", zlib.decompressobj(31)
        packed = packed or stream.read(1 << 20)
    if data:
        raise ValueError("the archive ends within a record")


def read_pages(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the manifest's files, with the payload of responses.

    Columns: page_id, url, payload_bytes and payload_digest (of the full payload, for revisits too),
    record_type, refers_to and html (null for revisits). A payload that doesn't fit its digest
    fails the query.
    """
    def page(urn: str | None) -> int | None:
        number = urn[len("<urn:page:"):-1] if urn else ""
        return int(number) if number else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]

        def frame(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

        for batch in batches:
            for name in batch["name"]:
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for fields, block in _records(stream):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
                        digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"payload of {fields['WARC-Record-ID']} in {name} doesn't fit its digest")
                        rows.append((page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), length, digest, kind,
                                     page(fields.get("WARC-Refers-To")), payload.decode() if kind == "response" else None))
                        size += len(payload)
                        if size >= 8 << 20:
                            yield frame(rows)
                            rows, size = [], 0
                yield frame(rows)

    # Names alone are little data, which Spark would put into one task; reading the files is the work.
    tasks = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    files = manifest.repartitionById(tasks, F.col("shard")).select("name")
    return files.mapInPandas(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")


def archived(pages: DataFrame, **options) -> DataFrame:
    """Write ``pages`` to a new folder of archives in the shared folder and read them back."""
    folder = new_path(pages.sparkSession, "archives")
    return read_pages(write_pages(pages, folder, **options), folder)
