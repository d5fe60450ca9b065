"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that can be decompressed on their own; a seek
table in a skippable frame at the end gives every frame's size, so ordinary
tools read the whole file and others go straight to one frame.  Each record's
identifier is mapped to its file, frame and place in the frame.  Of equal long
payloads only one is stored; the other records refer to it.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.llm.files import new_folder, open_new, open_old
from weightwise.llm.tables import corpus_table
from weightwise.session import stage_table

#: Payloads shorter than this are stored again each time.
LEAST_REVISIT = 1000
FRAME_BYTES = 1 << 20
#: Marks of a skippable frame and of a seek table in the seekable Zstandard format.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


def _record(kind: str, page, url: str | None, date: str, digest: str, payload: bytes, original) -> bytes:
    """One record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    heads = {"WARC-Type": kind, "WARC-Record-ID": f"<{_ID}{page}>", "WARC-Date": date,
             "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"{_ID}{page}",
             "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if kind == "revisit":
        heads |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{_ID}{original}>"}
    heads["Content-Length"] = str(len(block))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in heads.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in a frame's bytes."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        heads = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        size = int(heads["Content-Length"])
        yield heads, data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


class BundleWriter:
    """Collects records into frames and ends the file with the seek table."""

    def __init__(self, stream):
        self.stream, self.waiting, self.size, self.frames = stream, [], 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame and offset in it."""
        if self.size and self.size + len(record) > FRAME_BYTES:
            self._write()
        place = len(self.frames), self.size
        self.waiting.append(record)
        self.size += len(record)
        return place

    def _write(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.waiting))
        self.stream.write(packed)
        self.frames.append((len(packed), self.size))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.size:
            self._write()
        table = np.array(self.frames, dtype="<u4").tobytes() + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.stream.close()


class Bundle:
    """Reads single frames of a seekable file."""

    def __init__(self, file):
        self.file = file
        n, flags, mark = struct.unpack("<IBI", file.read_at(9, file.size() - 9))
        if mark != _SEEKABLE or flags:
            raise ValueError("no seek table")
        sizes = np.frombuffer(file.read_at(8 * n, file.size() - 9 - 8 * n), "<u4").reshape(-1, 2).astype(np.int64)
        self.offsets, self.sizes = np.concatenate([[0], np.cumsum(sizes[:, 0])]), sizes[:, 1]

    def __len__(self) -> int:
        return len(self.sizes)

    def frame(self, i: int) -> bytes:
        packed = self.file.read_at(int(self.offsets[i + 1] - self.offsets[i]), int(self.offsets[i]))
        return zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(self.sizes[i]))


def write_archives(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for every page and return where each lies: key, file, frame, offset and length.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes the one with
    the largest key is stored as a response and the others revisit it; if that
    key is repeated, all its rows are responses.  A null page is an empty one; a
    page without address is addressed by its key.  An empty table gives no file.
    """
    folder = new_folder(pages.sparkSession, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(html), F.lit(""))
    same = F.when(F.octet_length(body) >= LEAST_REVISIT, F.sha2(body, 256))
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), body.alias("html"), same.alias("same"))
    stored = stage_table(pages.select(F.col(key).alias("page"), same.alias("same")).where("same IS NOT NULL")
                         .groupBy("same").agg(F.max("page").alias("original")), "stored")

    def write(batches):
        writer, address = None, ""
        for batch in batches:
            if writer is None and len(batch):
                address, stream = open_new(folder, ".warc.zst")
                writer = BundleWriter(stream)
            places = []
            for page, place, text, original in zip(batch["page"], batch["url"], batch["html"], batch["original"]):
                payload = text.encode("utf-8", "replace")
                kind = "response" if pd.isna(original) or original == page else "revisit"
                record = _record(kind, page, place, date, hashlib.sha1(payload).hexdigest(), payload,
                                 None if kind == "response" else int(original))
                places.append((page, address, *writer.add(record), len(record)))
            yield pd.DataFrame(places, columns=[key, "file", "frame", "offset", "length"])
        if writer is not None:
            writer.close()

    return stage_table(rows.join(stored, "same", "left").select("page", "url", "html", "original")
                       .mapInPandas(write, f"`{key}` long, file string, frame int, offset long, length long"), "records")


def read_record(file: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record's headers and block, reading only its frame."""
    with open_old(file) as opened:
        return next(parse_records(Bundle(opened).frame(frame)[offset:]))


def archive_contents(records: DataFrame, key: str = "page_id") -> DataFrame:
    """Read all files that the records lie in, and describe each record by what the file says."""
    def read(batches):
        for batch in batches:
            for address in batch["file"]:
                with open_old(address) as file:
                    bundle = Bundle(file)
                    for i in range(len(bundle)):
                        yield pd.DataFrame([_described(*r) for r in parse_records(bundle.frame(i))], columns=names) \
                            .astype({"refers_to": "Int64"})

    names = [key, "payload_bytes", "payload_digest", "record_type", "refers_to"]
    files = stage_table(records.select("file").distinct(), "files")
    return files.repartition(max(1, files.count()), "file").mapInPandas(
        read, f"`{key}` long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _described(heads: dict[str, str], block: bytes) -> tuple:
    http, payload = block.split(b"\r\n\r\n", 1)
    number = lambda name: int(heads[name].strip("<>").removeprefix(_ID)) if name in heads else None
    stored = heads["WARC-Type"] == "response"
    size = len(payload) if stored else int(http.decode().rsplit("Content-Length: ", 1)[1])
    digest = hashlib.sha1(payload).hexdigest() if stored else heads["WARC-Payload-Digest"].removeprefix("sha1:")
    return number("WARC-Record-ID"), size, digest, heads["WARC-Type"], number("WARC-Refers-To")


def run_page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and list what the archives hold."""
    return archive_contents(write_archives(corpus_table(spark, data_dir, "pages")))
