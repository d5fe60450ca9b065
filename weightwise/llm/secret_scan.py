"""Secrets in texts, also below layers of encoding.

Every text starts a worklist.  The text is scanned; then each kind of encoding
(URL escapes, Unicode escapes, base64 with or without compression) is undone
wherever it occurs, which gives further texts to scan, until no new one appears.
A text seen before is not taken up again, so data that decode to themselves end
too.  Every character remembers the part of the original it comes from; a secret
is reported at that place.

Base64 may be wrapped into lines and may begin within a run, as after a folder's
name.  All that it can stand for is scanned, together with what follows the run, as
a secret can begin within it and end behind it.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from weightwise.llm.tables import corpus_table

#: Kinds of secret, in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: One character each, as far as that can be told: an ASCII character or a run of other bytes; a pair of halves or one code.
_URL = re.compile(r"%[0-7][0-9A-Fa-f]|(?:%[89A-Fa-f][0-9A-Fa-f])+")
_UNICODE = re.compile(r"\\u[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
#: A run of base64 characters, with the lines after it that hold nothing else.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]++"
                     r"""(?=={0,2}(?:[`<)\]}\\]|["'](?!\w)|[ \t]*(?:\r?\n|\Z))))*+={0,2}""")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
_SEPARATOR = re.compile(r"[/_-]")
#: Characters that encoded text hardly has, but other data have when read as base64.
_ODD = re.compile(r"[\x00-\x08\x0e-\x1f\x7f-\x9f\ufffd]")
#: What follows a run and can belong to a secret that begins in it.
_REST = re.compile(r"""["']?\x20*+(?:[:=]\x20*+["']?)?[A-Za-z0-9+/_.=%\\-]*+""")
_COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")
#: So many bytes tell the format of compressed data.
MARK = 6
#: Characters of one piece of decompressed text, and how many the next one repeats at least.
PIECE, OVERLAP = 1 << 24, 1 << 12
#: Bytes that one call decompresses at most, and that are handed on together.
STEP, PORTION = 1 << 10, 1 << 20


def secrets_in(text: str) -> list[tuple[int, int, int]]:
    """Secrets written plainly in the text: start, kind's number, end."""
    low = text.encode("utf-8", "surrogatepass").lower()  # finding a name is much faster than the whole pattern
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6] if any(n in low for n in _NAMES) else []
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


@dataclass
class Layer:
    """A text with, for each character, its place in the original and whether it was decoded."""
    text: str
    first: np.ndarray
    last: np.ndarray
    decoded: np.ndarray

    @classmethod
    def original(cls, text: str) -> Layer:
        places = np.arange(len(text) + 1)
        return cls(text, places[:-1], places[1:], np.zeros(len(text), dtype=bool))

    def replaced(self, runs: list[tuple[int, int, str]]) -> Layer:
        """The layer with the given runs (start, end, new text) decoded; new characters have their run's place."""
        texts, first, last, decoded, at = [], [], [], [], 0
        for start, end, new in [*runs, (len(self.text), len(self.text), "")]:
            texts += [self.text[at:start], new]
            first += [self.first[at:start], np.repeat(self.first[start:start + 1], len(new))]
            last += [self.last[at:start], np.repeat(self.last[end - 1:end], len(new))]
            decoded += [self.decoded[at:start], np.ones(len(new), dtype=bool)]
            at = end
        return Layer("".join(texts), *(np.concatenate(x) for x in (first, last, decoded)))

    def apart(self, readings: list[tuple[list[tuple[int, int, str]], int]]) -> Layer:
        """Only the new texts of runs, each reading with the text behind it up to a given place, and a NUL."""
        runs, behind = [], []
        for parts, upto in readings:
            end = parts[-1][1]
            behind.append((len(runs) + len(parts), end, upto))
            runs += [*parts, (end, upto, self.text[end:upto]), (*parts[-1][:2], "\0")]
        sizes = np.array([len(new) for _, _, new in runs])
        ends = np.cumsum(sizes)
        first, last = np.repeat([a for a, _, _ in runs], sizes), np.repeat([b - 1 for _, b, _ in runs], sizes)
        decoded = np.ones(len(first), dtype=bool)
        for i, start, upto in behind:
            own = slice(ends[i] - sizes[i], ends[i])
            first[own] = last[own] = np.arange(start, upto)
            decoded[own] = self.decoded[start:upto]
        return Layer("".join(new for _, _, new in runs), self.first[first], self.last[last], decoded)


def _decompressor(data: bytes):
    """A decompressor for data that begin like a known format."""
    if data[:2] == b"\x1f\x8b":
        return zlib.decompressobj(31)
    if data[:1] == b"\x78" and len(data) > 2 and (data[0] * 256 + data[1]) % 31 == 0:
        return zlib.decompressobj()
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if data[:6] == b"\xfd7zXZ\x00" else None


class Level:
    """Data that come in portions: their text, and what they give when decompressed."""

    def __init__(self, closed: bool = False):
        self.closed, self.unpack, self.held, self.done = closed, None, b"", 0
        self.decoder, self.text, self.full = codecs.getincrementaldecoder("utf-8")("replace"), "", PIECE

    def read(self, data: bytes, last: bool = False) -> Iterator[str]:
        """The text in large pieces; the next piece repeats the end, and all of a base64 run that may go on."""
        self.text += self.decoder.decode(data, last)
        if last and self.text:
            yield self.text
        elif len(self.text) >= self.full:
            yield self.text
            keep, run = len(self.text) - OVERLAP, None
            for run in _BASE64.finditer(self.text):
                pass
            if run and not self.text[run.end():].strip():
                keep = min(keep, run.start())
            self.text = self.text[keep:]
            self.full = len(self.text) + PIECE

    def inflate(self, data: bytes | memoryview) -> Iterator[bytes]:
        """The decompressed data, one member after the other; broken data give what came before the break."""
        data, self.held = self.held + data if self.held else data, b""
        at, out, size = 0, [], 0
        while at < len(data) and not self.closed:
            if self.unpack is None:
                if data[at] == 0 and self.done:  # padding between members
                    at += 1
                elif len(data) - at < MARK:
                    self.held, at = bytes(data[at:]), len(data)
                else:
                    self.unpack = _decompressor(bytes(data[at:at + MARK]))
                    self.closed = self.unpack is None
                continue
            # A call that fails keeps its output to itself, so each one gets a single byte.
            given, at = data[at:at + 1], at + 1
            while True:
                try:
                    piece = self.unpack.decompress(given, STEP)
                except (zlib.error, OSError, EOFError, lzma.LZMAError):
                    self.closed = True
                    break
                if piece:
                    out.append(piece)
                    size += len(piece)
                    if size >= PORTION:
                        yield b"".join(out)
                        out, size = [], 0
                if self.unpack.eof:
                    self.unpack, self.done = None, at
                    break
                given = getattr(self.unpack, "unconsumed_tail", b"")
                if not given and getattr(self.unpack, "needs_input", len(piece) < STEP):
                    break
        if size:
            yield b"".join(out)


def _inflated(portions: Iterator[bytes]) -> Iterator[bytes]:
    level = Level()
    for portion in portions:
        yield from level.inflate(portion)


def _digest(data: bytes | memoryview, depth: int) -> bytes:
    """Tells all that lies below so many compressions from other data."""
    portions, digest = iter([data]), hashlib.blake2b()
    for _ in range(depth):
        portions = _inflated(portions)
    for portion in portions:
        digest.update(portion)
    return digest.digest()


def _unpacked(data: bytes | memoryview, outer: Level) -> Iterator[str]:
    """Texts below any number of compressions; data that decompress to themselves are taken once."""
    levels, waiting, begins = [outer], [outer.inflate(data)], {bytes(data[:1024]): [0]}
    while waiting:
        portion = next(waiting[-1], None)
        if portion is None:
            waiting.pop()
            continue
        depth = len(waiting)
        if depth == len(levels):
            # Data that begin like an outer layer are compared with it as a whole.
            alike = begins.setdefault(portion[:1024], [])
            levels.append(Level(closed=bool(alike) and _digest(data, depth) in {_digest(data, d) for d in alike}))
            alike.append(depth)
        level = levels[depth]
        yield from level.read(portion)
        waiting.append(level.inflate(portion))
    for level in reversed(levels[1:]):
        yield from level.read(b"", last=True)


def _base64_readings(run: re.Match) -> Iterator[list[tuple[int, int, str]]]:
    """What a run of base64 can say, as parts (start, end, text).

    As the encoded data may begin anywhere, the characters are grouped in all
    four ways, and compressed data are looked for in each.  Each line is a part.
    A part also ends at a separator behind characters that make no text, such as
    a folder's name before the data.
    """
    lines = [m.span() for m in _LINE.finditer(run[0])]
    place = np.concatenate([np.arange(a, b) for a, b in lines]) + run.start()
    body = "".join(run[0][a:b] for a, b in lines).translate({45: 43, 95: 47})
    ends = set(np.cumsum([b - a for a, b in lines]).tolist())
    separators = [m.end() for m in _SEPARATOR.finditer("".join(run[0][a:b] for a, b in lines))]
    for shift in range(4):
        some = body[shift:len(body) - ((len(body) - shift) % 4 == 1)]
        data, at = base64.b64decode(some + "=" * (-len(some) % 4)), 0
        while packed := _COMPRESSED.search(data, at):
            outer, start = Level(), int(place[shift + packed.start() * 4 // 3])
            for text in _unpacked(memoryview(data)[packed.start():], outer):
                yield [(start, run.end(), text)]
            at = packed.start() + max(1, outer.done)
        decoder, parts, begin, before, new = codecs.getincrementaldecoder("utf-8")("replace"), [], shift, shift, ""
        for upto in sorted(ends.union(i for i in separators if i % 4 == shift)):
            if upto > before:
                last = upto == len(body)
                new += decoder.decode(data[(before - shift) * 3 // 4:None if last else (upto - shift) * 3 // 4], last)
                before = upto
                if upto in ends or _ODD.search(new):
                    parts.append((int(place[begin]), run.end() if last else int(place[upto - 1]) + 1, new))
                    begin, new = upto, ""
        yield parts


def _decoded_layers(layer: Layer) -> Iterator[Layer]:
    """The layer with each kind of encoding undone."""
    text = layer.text
    if "%" in text and (runs := [(m.start(), m.end(), bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "replace"))
                                 for m in _URL.finditer(text)]):
        yield layer.replaced(runs)
    if "\\" in text and (runs := [(m.start(), m.end(), _unescaped(m[0])) for m in _UNICODE.finditer(text)]):
        yield layer.replaced(runs)
    aside, size, matches = [], 0, [*_BASE64.finditer(text)]
    for m, after in zip(matches, [*matches[1:], None]):
        # Up to the end of the next run at most, so that runs in a row are not repeated over and over.
        upto = min(_REST.match(text, m.end()).end(), after.end() if after else len(text))
        for parts in _base64_readings(m):
            aside.append((parts, upto))
            size += sum(len(new) for _, _, new in parts) + upto - m.end()
            if size >= PIECE:
                yield layer.apart(aside)
                aside, size = [], 0
    if aside:
        yield layer.apart(aside)


def _unescaped(run: str) -> str:
    """The characters of Unicode escapes; halves of a pair are joined."""
    codes = "".join(chr(int(x, 16)) for x in re.findall(r"\\[ux]([0-9A-Fa-f]+)", run))
    return codes.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def all_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Secrets written plainly, and all with those below encodings: start, kind's number, end."""
    plain = sorted(secrets_in(text))
    found, seen = set(plain), {_mark(Layer.original(text))}
    work = [_decoded_layers(Layer.original(text))] if _encoded(text) else []
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif (mark := _mark(layer)) not in seen:
            seen.add(mark)
            found |= {(int(layer.first[a]), kind, int(layer.last[b - 1])) for a, kind, b in secrets_in(layer.text)
                      if layer.decoded[a:b].any()}
            if _encoded(layer.text):
                work.append(_decoded_layers(layer))
    return plain, sorted(found)


def _mark(layer: Layer) -> bytes:
    """Tells a text at its place from others."""
    mark = hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"))
    mark.update(layer.first.tobytes())
    return mark.digest()


def _encoded(text: str) -> bool:
    return any(x.search(text) for x in (_URL, _UNICODE, _BASE64))


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: counts of plain secrets by kind, a digest of their spans, and all spans.

    Spans are ``kind:start:end`` in code points of the original text, end
    exclusive, by start, kind and end.  A null text is an empty one and has none.
    Columns of ``docs`` other than key and text are not read.
    """
    def scan(batches):
        for batch in batches:
            rows = []
            for body in batch[text]:
                plain, every = all_secrets(body or "")
                kinds = Counter(kind for _, kind, _ in plain)
                rows.append((kinds[0], kinds[1], kinds[2], hashlib.sha256(_listed(plain).encode()).hexdigest(), _listed(every)))
            yield pd.concat([batch[[key]], pd.DataFrame(rows, columns=names, index=batch.index)], axis=1)

    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    schema = docs.select(key).schema
    for name, kind in zip(names, ["long"] * 3 + ["string"] * 2):
        schema = schema.add(name, kind)
    return docs.select(key, text).mapInPandas(scan, schema)


def run_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the documents hold passwords, access keys and hexadecimal keys."""
    return secret_spans(corpus_table(spark, data_dir, "documents"))
