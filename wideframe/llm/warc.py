"""Write pages as dictionary-compressed WARC files and read them back.

Each file starts with a skippable Zstandard frame that holds a dictionary
built from the file's own first records; every record is then a frame of its
own, compressed with that dictionary, so records can be read singly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.llm.common import saved
from wideframe.session import new_output_dir

DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
DICTIONARY_BYTES = 64 * 1024
SAMPLE_BYTES = 4 * 1024 * 1024  # records that a file's dictionary is built from
MIN_REVISIT_BYTES = 100
DATE = "1970-01-01T00:00:00Z"  # pages carry no fetch time
READ_BYTES = 256 * 1024


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(header: str | None) -> int | None:
    digits = (header or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has no payload but says which record has it."""
    revisit = refers_to is not None
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", record_id(page_id)),
        ("WARC-Date", DATE),
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Payload-Length", str(len(payload))),
    ]
    if revisit:
        headers += [
            ("WARC-Refers-To", record_id(refers_to)),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    body = b"" if revisit else payload
    headers += [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(body)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def decode_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and body of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or plain sample text where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=512, d=8)
    except zstandard.ZstdError:
        raw = b"".join(sample)[-DICTIONARY_BYTES:].rjust(8, b"\0")
        return zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _write_file(records: Iterator[bytes], folder: str) -> tuple[str, int] | None:
    """Write records into a new file; its name is unique, so a repeated task never touches an earlier one."""
    sample, size = [], 0
    for r in records:
        sample.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return None
    dictionary = _dictionary(sample)
    compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress
    store, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{uuid.uuid4().hex}.warc.zst"
    content, n = dictionary.as_bytes(), len(sample)
    with store.open_output_stream(path) as out:
        out.write(DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content)
        for r in sample:
            out.write(compress(r))
        sample.clear()
        for r in records:
            out.write(compress(r))
            n += 1
    return path.rpartition("/")[2], n


def read_records(stream) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    header = stream.read(8)
    if header[:4] != DICTIONARY_MAGIC:
        raise ValueError("the file does not start with a dictionary frame")
    content = stream.read(int.from_bytes(header[4:], "little"))
    trained = content[:4] == (0xEC30A437).to_bytes(4, "little")
    kind = zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=kind))
    data = stream.read(READ_BYTES)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data or stream.read(READ_BYTES)
                break
            data = stream.read(READ_BYTES)
            if not data:
                raise ValueError("the file ends inside a record")
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` under ``folder``, a URI that all executors reach.

    Returns ``file, n_records`` of the files that count; a task that was lost
    and run again leaves a file that this list does not name. Of equal
    payloads of at least 100 bytes, the page with the smallest id is stored
    and the others refer to it. Null html counts as empty; a page without id
    is stored by itself. No pages give no files.
    """
    source = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    copies = (
        source.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    own = F.col("page_id").isNull() | (F.col("page_id") == F.col("first"))
    small = F.octet_length("payload") < MIN_REVISIT_BYTES
    planned = source.join(copies, "digest", "left").withColumn(
        "refers_to", F.when(~own & ~small, F.col("first"))
    )

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for b in rows:
                columns = (b[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))
                for values in zip(*columns):
                    yield encode_record(*(v.as_py() for v in values))

        written = _write_file(records(), folder)
        if written:
            yield pa.RecordBatch.from_arrays(
                [pa.array([written[0]]), pa.array([written[1]], pa.int64())], names=["file", "n_records"]
            )

    columns = ["page_id", "url", "payload", "digest", "refers_to"]
    return saved(planned.select(columns).mapInArrow(write, "file string, n_records long"), "warc-files")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """All records of the listed files: ids, type, length and digest of the full payload, and the payload.

    The digest of a stored payload is computed anew; a revisit has that of the
    record it refers to.
    """

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        names = ["page_id", "record_type", "refers_to", "stated_bytes", "stated_digest", "payload"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def batch(records: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), types)], names=names)

        for b in rows:
            for name in b["file"].to_pylist():
                waiting, size = [], 0
                with store.open_input_stream(f"{path}/{name}") as stream:
                    for record in read_records(stream):
                        h, body = decode_record(record)
                        revisit = h["WARC-Type"] == "revisit"
                        waiting.append(
                            (
                                _page_id(h["WARC-Record-ID"]),
                                h["WARC-Type"],
                                _page_id(h.get("WARC-Refers-To")),
                                int(h["WARC-Payload-Length"]),
                                h["WARC-Payload-Digest"].removeprefix("sha256:"),
                                None if revisit else body,
                            )
                        )
                        size += len(body)
                        if size > 4 * SAMPLE_BYTES or len(waiting) == 10_000:
                            yield batch(waiting)
                            waiting, size = [], 0
                if waiting:
                    yield batch(waiting)

    schema = (
        "page_id long, record_type string, refers_to long, stated_bytes long, stated_digest string, payload binary"
    )
    n = max(1, files.count())
    records = files.select("file").repartition(n).mapInArrow(read, schema)
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "stated_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "stated_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        "payload",
    )


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared work folder and list the records read back."""
    folder = new_output_dir(spark, "warc")
    folder = folder if "://" in folder else f"file://{folder}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    files = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(files, folder).drop("payload")
