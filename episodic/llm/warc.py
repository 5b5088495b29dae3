"""Web archives with one Zstandard dictionary for many small records.

Pages become WARC records, each compressed on its own, so one record can be read
without the others.  What records have in common is in a dictionary trained on a
sample of them, which every archive file holds in its first frame: a reader needs
nothing but the file.  A payload is stored once; further pages with the same
payload are revisits of the page that keeps it.

Spark writes and reads the files, on any store it knows.  Records are the "lines"
of a text file whose line separator is an empty skippable frame: Zstandard readers
pass over it, while Spark can split a large archive there and read it in parallel.

Odd rows: a null payload is an empty one.  A null or repeated identifier is kept as
it is.  A page without an address is stored under its identifier.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.llm.storage import saved

#: An empty skippable frame, which ends every frame of an archive.
FRAME_END = "P*M\x18\x00\x00\x00\x00"
#: First bytes of the skippable frame that holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: Payloads shorter than this are stored every time.
LEAST_SHARED = 1000
#: The dictionary is trained on so many records at most, none of them longer than that.
SAMPLE, LONGEST_SAMPLE = 2000, 32_768
DICTIONARY_BYTES = 112_640
LEVEL = 6

_ID = "urn:page:"


def _record(page_id: str, url: str | None, digest: bytes, html: bytes, keeper: str | None, written: str) -> bytes:
    """One WARC record; ``keeper`` is the page that a revisit refers to."""
    name = _ID + quote(page_id)
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    body = answer if keeper else answer + html
    fields = {
        "WARC-Type": "revisit" if keeper else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": written,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c.group()), url or name),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if keeper:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{_ID}{quote(keeper)}>"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def _records(batch: pa.RecordBatch, written: str) -> Iterator[bytes]:
    columns = (batch.column(name) for name in ("page_id", "url", "sha1", "html", "keeper"))
    for page_id, url, sha1, html, keeper in zip(*columns):
        yield _record(page_id.as_py() or "", url.as_py(), sha1.as_py(), html.as_py(), keeper.as_py(), written)


def _with_keepers(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """(page_id, url, html, sha1, keeper) of every page; ``keeper`` is null where
    the page stores its own payload."""
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("content", F.when(F.octet_length("html") >= LEAST_SHARED, F.sha2("html", 256)))
    # One row for each payload that several pages share; Spark broadcasts it while it is small.
    shared = rows.filter("content is not null").groupBy("content").agg(F.max("id").alias("keeper"), F.count("*").alias("pages"))
    shared = saved(shared.filter("pages > 1").select(F.col("content").alias("shared"), "keeper"), "shared-payloads")
    keeper = F.when(F.col("keeper") != F.col("id"), F.col("keeper").cast("string"))
    rows = rows.join(shared, F.col("content") == F.col("shared"), "left")
    return rows.select(F.col("id").cast("string").alias("page_id"), "url", "html", F.unhex(F.sha1("html")).alias("sha1"), keeper.alias("keeper"))


def _trained(records: list[bytes]) -> bytes:
    """A Zstandard dictionary, or nothing if the records are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, written: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write ``pages`` to Zstandard-compressed WARC files in the new ``folder``, one
    per task.  ``written`` is the records' date, such as ``2026-05-04T00:00:00Z``.
    Files keep Spark's names; a tool that goes by names wants ``.warc.zst``."""
    rows = _with_keepers(pages, id_col, url_col, html_col)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = [record for batch in batches for record in _records(batch, written)]
        yield pa.RecordBatch.from_arrays([pa.array([_trained(records)], pa.binary())], names=["dictionary"])

    few = rows.filter(F.col("keeper").isNull() & (F.octet_length("html") <= LONGEST_SAMPLE)).orderBy(F.xxhash64("page_id", "sha1")).limit(SAMPLE)
    learned = few.repartition(1).mapInArrow(train, "dictionary binary").first()
    dictionary = learned.dictionary if learned else b""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packers = [zstandard.ZstdCompressor(level=LEVEL + more, dict_data=known, write_checksum=True) for more in range(4)]
        first = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary] if dictionary else []
        end = FRAME_END.encode()
        for batch in batches:
            frames, first = first, []
            for record in _records(batch, written):
                # A frame that happens to hold the separator is packed another way.
                frames.append(next(frame for frame in (packer.compress(record) for packer in packers) if end not in frame))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    frames = rows.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", FRAME_END).text(folder)


def _parsed(record: bytes) -> tuple:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) as the record says;
    a stored payload is measured and hashed anew."""
    head, body = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, payload = body[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    name = lambda field: unquote(fields[field][len(_ID) + 1 : -1]) if field in fields else None
    if fields["WARC-Type"] == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        size = int(re.search(rb"Content-Length: (\d+)", answer)[1])
        digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    return name("WARC-Record-ID"), size, digest, fields["WARC-Type"], name("WARC-Refers-To"), fields["WARC-Target-URI"], payload


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """All records in the archives of ``folder``: page_id, payload_bytes,
    payload_digest (hex SHA-1), record_type, refers_to, url and, if asked for, the
    payload (empty for revisits)."""
    frames = spark.read.option("lineSep", FRAME_END).text(folder).select(F.col("value").cast("binary").alias("frame"))
    magic = F.hex(F.substring("frame", 1, 4)) == struct.pack("<I", DICTIONARY_MAGIC).hex().upper()
    # Archives written together share one dictionary.
    dictionaries = [row.frame[8:] for row in frames.filter(magic).distinct().collect()]
    schema = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, url string, payload binary"

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {0: zstandard.ZstdDecompressor()}
        for data in dictionaries:
            found = zstandard.ZstdCompressionDict(data)
            known[found.dict_id()] = zstandard.ZstdDecompressor(dict_data=found)
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.binary()]
        for batch in batches:
            records = []
            for frame in batch.column(0):
                frame = frame.as_py()
                row = _parsed(known[zstandard.get_frame_parameters(frame).dict_id].decompress(frame))
                records.append(row if payloads else (*row[:-1], None))
            columns = list(zip(*records)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=[x.split()[0] for x in schema.split(", ")])

    found = frames.filter(~magic).mapInArrow(unpack, schema)
    return found if payloads else found.drop("payload")
