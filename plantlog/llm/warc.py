"""Web archives: writing, normalising to one gzip member per record, and reading back.

Spark writes each archive as one long gzip stream, in which no record can be
reached without inflating all before it.  The normaliser inflates each such
file once, from start to end, and rewrites every record as a gzip member of its
own.  Beside each archive it leaves an index of offsets, so a
single record can be read by itself.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlog.sources.staging import stage

END = "\r\n\r\n"
RECORDS_PER_FILE = 50_000
READ_BYTES = 1 << 20
GZIP = 31  # zlib's window setting for gzip streams
INDEX = "archive string, offset long, length long, record_id string"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a string in upper-case base 32: each five hex digits make four."""
    digits = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(captured_at: Column) -> Column:
    """A record's text, but for the two line ends that close it."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit(END))
    block = F.when(F.col("refers_to").isNull(), F.concat(http, "payload")).otherwise(http)
    fields = [
        ("WARC-Type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Date", captured_at),
        ("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        ("WARC-Profile", F.when(F.col("refers_to").isNotNull(), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END), block)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write one record per page to gzip files in ``folder``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest ``page_id`` is written whole and the others as revisits of it.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("payload_bytes"), payload_digest(payload).alias("payload_digest"))
    copied = stage(
        rows.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
        .agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "copied-payloads",
    )
    refers_to = F.when(F.col("newest") != F.col("page_id"), F.col("newest"))
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    (
        rows.join(copied, "payload_digest", "left").withColumn("refers_to", refers_to).select(_record(now))
        .write.option("lineSep", END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)
    )


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """A file system that tasks can write to, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def inflate(source) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    stream, within = zlib.decompressobj(GZIP), False
    while data := source.read(READ_BYTES):
        while data:
            yield stream.decompress(data)
            data, within = stream.unused_data, not stream.eof
            if stream.eof:
                stream = zlib.decompressobj(GZIP)
    if within:
        raise ValueError("the gzip stream is cut short")


def records(pieces: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record of a stream."""
    held = bytearray()

    def more() -> bool:
        piece = next(pieces, None)
        if piece is not None:
            held.extend(piece)
        return piece is not None

    while True:
        while (cut := held.find(b"\r\n\r\n")) < 0:
            if not more():
                if held.strip():
                    raise ValueError("the archive ends within a record's header")
                return
        length = re.search(rb"(?im)^content-length:\s*(\d+)", held[:cut])
        if not held.startswith(b"WARC/") or length is None:
            raise ValueError("not a WARC record")
        stop = cut + 4 + int(length[1])
        while len(held) < stop + 4:
            if not more():
                raise ValueError("the archive ends within a record's block")
        yield bytes(held[:cut]), bytes(held[cut + 4:stop])
        del held[:stop + 4]


def field(header: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + name.encode() + rb":[ \t]*(.*?)\r?$", header)
    return found and found[1].decode()


def normalise_file(source: str, target: str) -> list[tuple[str, int, int, str]]:
    """Rewrite one archive with a gzip member per record; returns and stores its index.

    Both files appear under their names only once whole, so a task that is
    lost or runs twice leaves the same result.
    """
    files, path = _open(source)
    out, final = _open(target)
    index, offset = [], 0
    ending = f".{uuid.uuid4().hex}.part"
    with files.open_input_stream(path, compression=None) as raw, out.open_output_stream(final + ending, compression=None) as sink:
        for header, block in records(inflate(raw)):
            member = zlib.compressobj(4, zlib.DEFLATED, GZIP)
            data = member.compress(header + b"\r\n\r\n" + block + b"\r\n\r\n") + member.flush()
            sink.write(data)
            index.append((target, offset, len(data), field(header, "WARC-Record-ID")))
            offset += len(data)
    with out.open_output_stream(f"{final}.idx{ending}", compression=None) as sink:
        sink.write("".join(f"{at}\t{size}\t{name}\n" for _, at, size, name in index).encode())
    out.move(f"{final}.idx{ending}", f"{final}.idx")
    out.move(final + ending, final)
    return index


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Normalise every gzip archive of a folder into ``target``; returns the index of all records.

    Both folders must be open to all executors.  One task handles whole files.
    """
    fs_, path = _open(target)
    fs_.create_dir(path, recursive=True)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("path").to_pylist():
                base = re.sub(r"(\.warc|\.txt)?\.gz$", ".warc.gz", name.rsplit("/", 1)[1])
                columns = [list(c) for c in zip(*normalise_file(name, f"{target}/{base}"))] or [[]] * 4
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["archive", "offset", "length", "record_id"])

    return stage(files.mapInArrow(run, INDEX), "archive-index")


READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archives(index: DataFrame) -> DataFrame:
    """Read every record that an index lists, by its offset, and check stored payloads against their digests."""
    def page(uri: str | None) -> int | None:
        number = re.search(r"urn:page:(-?\d+)", uri or "")
        return number and int(number[1])

    def read(data: bytes) -> tuple:
        header, block = next(records(iter([zlib.decompress(data, GZIP)])))
        kind, digest = field(header, "WARC-Type"), (field(header, "WARC-Payload-Digest") or "").removeprefix("sha1:")
        http, _, payload = block.partition(b"\r\n\r\n")
        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {field(header, 'WARC-Record-ID')} does not match its digest")
        size = len(payload) if kind == "response" else int(field(http, "Content-Length"))
        return page(field(header, "WARC-Record-ID")), size, digest, kind, page(field(header, "WARC-Refers-To"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            out = []
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if archive != name:
                    files, path = _open(archive)
                    name, source = archive, files.open_input_file(path)
                out.append(read(source.read_at(length, offset)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return index.mapInArrow(run, READ)


def archive_pages(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Archive every page under ``folder`` and return what the archives hold.

    Leaves ``folder/normalised`` with one gzip member per record and an index
    beside each file.  One row per page: ``page_id``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``record_type`` and ``refers_to``.  A
    null html is an empty payload, a null url leaves its field out, and a null ``page_id``
    comes back null.  Rows that repeat a page and payload are all written
    whole.  An empty table gives an empty result.
    """
    write_archives(pages, f"{folder}/streams", min_bytes)
    return read_archives(normalise_archives(pages.sparkSession, f"{folder}/streams", f"{folder}/normalised"))
