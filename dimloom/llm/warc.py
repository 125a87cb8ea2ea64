"""Web archives of pages with a two-level index, written and read by Spark tasks.

Every task writes its pages to one file of separately compressed WARC records. A
page whose payload another page already holds becomes a revisit record that names
it and carries no payload.

The index lists all records by address with the host reversed, so that a site's
pages lie together. Each index file is a run of sorted lines in compressed blocks;
a directory keeps each block's first line. To find a page, its index file is known
from the files' first lines, its block from the directory by binary search, and only
then are that block and the record read, each by its byte range.

Files go through Arrow's file systems, so the folder can be any shared store that
they reach. A task that is run again writes a new file; only files that finished
tasks report are in the index.
"""

from __future__ import annotations

import bisect
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.sources.workspace import scratch_table

LEAST_BYTES = 100
_RECORD = "file string, offset bigint, length bigint"


def reversed_host_key(url: str | None) -> str:
    """``http://www.a.org/x`` as ``org,a,www)/x``: lower-case host back to front."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub(r"\s", "+", ",".join(reversed(host.lower().split("."))) + ")" + rest[len(host):])


def _header(lines: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None).encode() + b"\r\n"


def record(page_id, url: str | None, payload: bytes, refers_to=None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record: a response, or a revisit of page ``refers_to``."""
    http = b"HTTP/1.1 200 OK\r\n" + _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + payload if refers_to is None else http
    revisit = refers_to is not None
    return b"WARC/1.1\r\n" + _header({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}) + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Headers of a record's WARC and HTTP parts, and its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    fields["http"] = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return fields | {"payload": payload}


def store_address(folder: str) -> str:
    """A folder as Spark names it, in the form that Arrow's file systems know."""
    if re.match("s3[an]://", folder):
        return "s3" + folder[3:]
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"


def _store(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(store_address(folder))


def _tasks(df: DataFrame) -> int:
    """Named outright, so that Spark doesn't merge tasks whose rows are small but
    make them read much."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_records(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html") -> DataFrame:
    """Write all pages as WARC files in ``folder``; returns ``(key, page, file,
    offset, length)`` of every record.

    Of pages with equal payloads of at least 100 bytes, that with the smallest id is
    the response and the others revisit it. A missing payload is empty. Pages
    without an id are responses.
    """
    _store(folder)  # fails here, before any work, if the store can't be reached
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("page"), F.col(url_col).cast("string").alias("url"),
                        payload.alias("payload"))
    digest = F.when(F.octet_length("payload") >= LEAST_BYTES, F.sha2("payload", 256))
    shared = (rows.select("page", digest.alias("digest")).where("digest is not null").groupBy("digest")
              .agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"))
    # Small payloads match nothing; a key of their own keeps them spread.
    judged = (rows.withColumn("digest", F.coalesce(digest, F.col("page").cast("string"))).join(shared, "digest", "left")
              .select("page", "url", "payload", F.when(F.col("first") != F.col("page"), F.col("first")).alias("refers_to")))
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        fs, root = _store(folder)
        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                found = []
                for page, url, text, first in zip(*(c.to_pylist() for c in batch.columns)):
                    data = gzip.compress(record(page, url, text.encode(), first, date), 6, mtime=0)
                    out.write(data)
                    found.append((reversed_host_key(url), page, name, offset, len(data)))
                    offset += len(data)
                yield _batch(found, ("key", pa.string()), ("page", pa.int64()), ("file", pa.string()),
                             ("offset", pa.int64()), ("length", pa.int64()))

    records, _ = scratch_table(judged.mapInArrow(run, f"key string, page bigint, {_RECORD}"), "warc-records")
    return records


def _batch(rows: list[tuple], *fields: tuple[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])


def _line(key: str, page) -> str:
    return f"{key} {'' if page is None else page:>20}"


def write_index(records: DataFrame, folder: str, block_lines: int = 2000) -> DataFrame:
    """Write the sorted index and beside each of its files a directory of blocks.
    Returns ``(shard, first)``: the index files and their first lines."""
    def run(batches):
        fs, root = _store(folder)
        name, offset, blocks, lines = f"index-{uuid.uuid4().hex}", 0, [], []
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{name}.cdx.gz", compression=None) as out:
            def close(block):
                nonlocal offset
                data = gzip.compress("\n".join(block).encode(), 6, mtime=0)
                out.write(data)
                blocks.append(f"{block[0].partition("\t")[0]}\t{offset}\t{len(data)}")
                offset += len(data)
            for batch in batches:
                lines += ["\t".join(map(str, r)) for r in zip(*(c.to_pylist() for c in batch.columns))]
                while len(lines) >= block_lines:
                    close(lines[:block_lines])
                    lines = lines[block_lines:]
            if lines:
                close(lines)
        with fs.open_output_stream(f"{root}/{name}.directory", compression=None) as out:
            out.write("\n".join(blocks).encode())
        if blocks:
            yield _batch([(name, blocks[0].partition("\t")[0])], ("shard", pa.string()), ("first", pa.string()))

    line = F.concat_ws(" ", "key", F.lpad(F.coalesce(F.col("page").cast("string"), F.lit("")), 20, " "))
    lines = records.select(line.alias("line"), "file", "offset", "length")
    shards, _ = scratch_table(lines.repartitionByRange("line").sortWithinPartitions("line")
                              .mapInArrow(run, "shard string, first string"), "warc-index")
    return shards


class IndexShard:
    """One index file: its directory in memory, its blocks read as needed."""

    def __init__(self, fs: pafs.FileSystem, path: str):
        self.source = fs.open_input_file(f"{path}.cdx.gz")
        with fs.open_input_stream(f"{path}.directory", compression=None) as f:
            rows = [line.split("\t") for line in f.read().decode().split("\n")]
        self.firsts, self.ranges = [r[0] for r in rows], [(int(r[2]), int(r[1])) for r in rows]
        self.at, self.entries = None, {}

    def find(self, line: str) -> list[tuple[str, int, int]]:
        """The records filed under a line."""
        found, at = [], max(bisect.bisect_left(self.firsts, line) - 1, 0)  # equal lines may begin a block earlier
        while at < len(self.firsts) and self.firsts[at] <= line:
            if at != self.at:
                self.at, self.entries = at, {}
                for entry in gzip.decompress(self.source.read_at(*self.ranges[at])).decode().split("\n"):
                    key, file, offset, length = entry.split("\t")
                    self.entries.setdefault(key, []).append((file, int(offset), int(length)))
            found += self.entries.get(line, ())
            at += 1
        return found


def locate(wanted: DataFrame, shards: DataFrame, folder: str) -> DataFrame:
    """``(file, offset, length)`` of the records of ``wanted(url, page)``. A page that
    was archived several times gives a row for each record."""
    # One row per index file, each of which lists the records of a whole task.
    known = sorted((r["first"], r["shard"]) for r in shards.collect())
    firsts, names = [k[0] for k in known], [k[1] for k in known]

    @F.arrow_udf("struct<line:string,shard:string>")
    def place(urls: pa.Array, pages: pa.Array) -> pa.Array:
        lines = [_line(reversed_host_key(u), p) for u, p in zip(urls.to_pylist(), pages.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(lines, pa.string()), pa.array(
            [names[max(bisect.bisect_right(firsts, x) - 1, 0)] for x in lines], pa.string())], ["line", "shard"])

    def run(batches):
        fs, root = _store(folder)
        name, index = None, None
        for batch in batches:
            out = []
            for line, shard in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name != shard:
                    name, index = shard, IndexShard(fs, f"{root}/{shard}")
                out += index.find(line)
            yield _batch(out, ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()))

    if not known:
        return wanted.sparkSession.createDataFrame([], _RECORD)
    return (wanted.select(place(F.col("url").cast("string"), F.col("page").cast("bigint")).alias("p")).select("p.*")
            .distinct().repartition(_tasks(wanted), "shard").sortWithinPartitions("shard", "line").mapInArrow(run, _RECORD))


def read_records(located: DataFrame, folder: str) -> DataFrame:
    """Read records by byte range: ``page``, ``record_type``, ``refers_to``, and size
    and SHA-256 of the page's payload. Payloads that are present are checked."""
    def run(batches):
        fs, root = _store(folder)
        name, source = None, None
        for batch in batches:
            out = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    name, source = file, fs.open_input_file(f"{root}/{file}")
                r = parse(zlib.decompress(source.read_at(length, offset), 31))
                digest = r["WARC-Payload-Digest"].removeprefix("sha256:")
                if r["WARC-Type"] == "response" and hashlib.sha256(r["payload"]).hexdigest() != digest:
                    raise ValueError(f"{file} at {offset}: payload doesn't match its digest")
                page, first = (None if x in (None, "None") else int(x) for x in (
                    r[k][len("<urn:page:"):-1] if k in r else None for k in ("WARC-Record-ID", "WARC-Refers-To")))
                out.append((page, int(r["http"]["Content-Length"]), digest, r["WARC-Type"], first))
            yield _batch(out, ("page", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                         ("record_type", pa.string()), ("refers_to", pa.int64()))

    return (located.repartition(_tasks(located), "file").sortWithinPartitions("file", "offset")
            .mapInArrow(run, "page bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"))
