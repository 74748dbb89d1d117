"""WARC archives of web pages, one Zstandard frame per record, with a dictionary that leads each file.

Spark's text writer lays the files out: a row is a frame, and its line separator is an empty skippable frame, which
every Zstandard reader passes over. After each RECORDS rows Spark opens the next file, and the first frame of each file
is a skippable one with the dictionary, so a file can be read alone.

Pages with equal payloads of at least REVISIT_BYTES are stored once, with the smallest page_id; the others become
revisit records that refer to it. A null html is an empty payload. A null page_id is kept and never referred to. Rows
that repeat a page keep their own records.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

REVISIT_BYTES = 100
#: Frames in a file, the dictionary included.
RECORDS = 2048
#: The dictionary is trained on so many pages of at most so many bytes.
SAMPLE, SAMPLE_BYTES, DICTIONARY_BYTES = 400, 1 << 16, 1 << 15
_DICTIONARY, _FRAME = 0x184D2A5D, 0xFD2FB528
_EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from at most SAMPLE different whole pages, chosen by hash.

    Only pages with a low enough hash are compared, about four times as many as needed, so what the tasks hold and send
    doesn't grow with the table.
    """
    highest = 2**64 * 4 * SAMPLE // max(4 * SAMPLE, pages.count()) - 1 - 2**63
    page_hash = F.xxhash64("html")
    chosen = pages.where(F.octet_length("html").between(1, SAMPLE_BYTES) & (page_hash <= highest))
    rows = chosen.groupBy(page_hash.alias("hash")).agg(F.min("html").alias("html")).orderBy("hash").limit(SAMPLE).collect()
    samples = [r["html"].encode() for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few or too small samples to train on
        return (b"".join(samples) + _HTTP)[-DICTIONARY_BYTES:]


def _record(row: dict, date: str) -> bytes:
    payload = (row["html"] or "").encode()
    revisit = row["refers_to"] is not None
    block = _HTTP % len(payload) + (b"" if revisit else payload)
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(row["page_id"]), "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "", safe="%!#$&'()*+,/:;=?@[]~\"<>\\^`{|}"), "WARC-Payload-Digest": f"sha256:{row['digest']}",
    }
    if revisit:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": name(row["refers_to"])}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write `pages` (page_id, url, html) as WARC files into `folder`, which must not have any yet."""
    pages = pages.select("page_id", "url", "html", F.sha2(F.encode(F.coalesce("html", F.lit("")), "UTF-8"), 256).alias("digest"))
    large = F.octet_length("html") >= REVISIT_BYTES
    firsts = pages.where(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = pages.join(firsts, "digest", "left").withColumn("refers_to", F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first")))
    dictionary = train_dictionary(pages)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = struct.pack("<II", _DICTIONARY, len(dictionary)) + dictionary
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        count = 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                made = []
                for row in batch.slice(at, 256).to_pylist():
                    if count % RECORDS == 0:
                        made.append(lead)
                        count += 1
                    made.append(press.compress(_record(row, date)))
                    count += 1
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["frame"])

    made = rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(frames, "frame binary")
    made.select(F.col("frame").cast("string")).write.option("lineSep", _EMPTY_FRAME).option("maxRecordsPerFile", RECORDS).text(folder)


def _frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that starts at `at` ends, from its headers."""
    flags = data[at + 4]
    size = (0, 2, 4, 8)[flags >> 6] or (1 if flags & 32 else 0)
    here = at + 5 + (0 if flags & 32 else 1) + (0, 1, 2, 4)[flags & 3] + size
    last = False
    while not last:
        head = int.from_bytes(data[here : here + 3], "little")
        last, kind, length = head & 1, head >> 1 & 3, head >> 3
        if kind == 3 or here + 3 > len(data):
            raise ValueError("damaged Zstandard block")
        here += 3 + (1 if kind == 1 else length)
    return here + (4 if flags & 4 else 0)


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one archive file. Raises ValueError where a frame or a length is wrong."""
    view, at, reader = memoryview(data), 0, None
    while at < len(data):
        if at + 8 > len(data):
            raise ValueError("the file ends within a frame")
        magic, length = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + length > len(data):
                raise ValueError("the file ends within a skippable frame")
            if magic == _DICTIONARY and at == 0:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + length]))
            at += 8 + length
            continue
        if magic != _FRAME or reader is None:
            raise ValueError("not a Zstandard frame, or no dictionary before it")
        end = _frame_end(view, at)
        try:
            record = reader.decompress(view[at:end])
        except zstandard.ZstdError as e:
            raise ValueError(f"damaged record: {e}") from e
        head, gap, rest = record.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        if version != "WARC/1.1" or not gap or not {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= fields.keys():
            raise ValueError("incomplete WARC header")
        if len(rest) != int(fields["Content-Length"]) + 4 or rest[-4:] != b"\r\n\r\n":
            raise ValueError("a record's length differs from its header")
        yield fields, rest[:-4]
        at = end


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archive files in `folder`. Frames, headers, lengths and payload digests are checked; a revisit
    has no payload of its own. Without `payloads` they are checked but left out."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                made = []
                for fields, block in records(content.as_py()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = int(head.rsplit(b": ", 1)[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                        raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its length or digest")
                    own = payload if payloads and fields["WARC-Type"] == "response" else None
                    made.append((_page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), size, digest, own))
                    if len(made) == 512:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made, strict=True), _SCHEMA, strict=True)], schema=_SCHEMA)
                        made = []
                if made:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made, strict=True), _SCHEMA, strict=True)], schema=_SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    kind = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
    return files.where("length > 0").select("content").mapInArrow(rows, kind)
