"""Tokenized text in binary files, compressed by Re-Pair grammars.

Texts become token ids, one document after the other in a given order.  The ids
are cut into blocks; in each block the frequent pairs of neighbouring ids are
replaced by new symbols, again and again, until none is left.  A block
holds the rules, the number of ids each rule stands for, and what is left of the
sequence, so any range of ids can be read without expanding the rest.

File format, all numbers little-endian: blocks; a table of blocks (offset, first
id: 64 bits each); a table of documents (key, first id: 64 bits; key present:
8 bits); and a trailer (number of blocks, number of documents, offset of the
tables: 64 bits each; the letters ``RPTF``).  A block has the numbers of rules and
symbols (32 bits each), the rules' left symbols, right symbols and lengths, and
the sequence, each symbol as 16 low bits in one array and 8 high bits in another.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weightwise.llm.files import new_folder, open_new, open_old
from weightwise.llm.tables import corpus_table
from weightwise.session import stage_table

#: Symbols from here on are rules.
FIRST_RULE = 1 << 16
BLOCK_IDS = 1 << 20
#: A pair is replaced if it occurs so often.
LEAST_COUNT = 8
END_OF_DOCUMENT = 0
#: Parts of texts whose ids a task remembers.
REMEMBERED = 800_000
#: How the vocabulary writes a space.
_SPACE = "\u0120"
#: A space that white space or the end of the text follows.
_LOOSE_SPACE = r" ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
#: Texts are encoded in portions of about so many bytes.
PORTION_BYTES = 1 << 23
_TRAILER = struct.Struct("<QQQ4s")
_HASH_BITS = 18
_NO_PAIR = np.uint64(2 ** 64 - 1)


class Encoder:
    """Token ids of texts, as little-endian 32-bit numbers.

    The tokenizer never joins what stands on two sides of a space that another
    character follows, so the parts between such spaces are encoded once and
    remembered.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        loose = pc.match_substring_regex(texts, _LOOSE_SPACE)
        if not pc.any(loose).as_py():
            return self._joined(pc.split_pattern(texts, " "))
        parts = [re.split(r" (?=\S)", text) for text in texts.filter(loose).to_pylist()]
        spaced = iter(self._joined(pa.array(parts, pa.list_(pa.string()))))
        plain = iter(self._joined(pc.split_pattern(texts.filter(pc.invert(loose)), " ")))
        return [next(spaced if x else plain) for x in loose.to_pylist()]

    def _joined(self, parts: pa.ListArray) -> list[bytes]:
        """The ids of texts that are given as their parts: each distinct part is looked up once."""
        starts, coded = np.asarray(parts.offsets), parts.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        place, first = np.array(coded.indices), starts[:-1]
        # No space precedes a text's first part, so it has ids of its own.
        heads = self._ids([distinct[i] for i in place[first].tolist()])
        place[first] = len(distinct) + np.arange(len(heads))
        used = np.zeros(len(distinct) + len(heads), dtype=bool)
        used[place] = True
        found = list(map(self.known.get, distinct))
        if len(self.known) > REMEMBERED:  # go on with the parts that these texts have again
            self.known = {p: x for p, x in zip(distinct, found) if x is not None}
        new = [i for i, (x, inside) in enumerate(zip(found, used.tolist())) if x is None and inside]
        self._remember([distinct[i] for i in new])
        for i in new:
            found[i] = self.known[distinct[i]]
        ids = pa.array([*found, *heads], pa.large_binary()).take(pa.array(place))
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, "<i8")[starts].tolist()
        found = [data[a:b].to_pybytes() for a, b in zip(ends, ends[1:])]
        del ids, data, coded, distinct
        pa.default_memory_pool().release_unused()
        return found

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, dtype="<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, parts: list[str]) -> None:
        """Encode many parts without spaces as one text; a token that begins with a space opens the next part."""
        spaced = [p for p in parts if " " in p]
        self.known.update(zip(spaced, self._ids([" " + p for p in spaced])))
        if spaced:
            parts = [p for p in parts if " " not in p]
        for at in range(0, len(parts), 1000):
            some = parts[at:at + 1000]
            ids = self._ids([" " + " ".join(some)])[0]
            starts = (4 * np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")])).tolist()
            self.known.update(zip(some, [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks that a Python process runs, with what it remembers."""
    return Encoder(tokenizer_json)


def repair(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs by rules: the rules (left, right) and the remaining sequence.

    In each round all frequent pairs are counted exactly and replaced at once.  Where
    two overlap, the more frequent one goes first and the other may follow in the
    next round.  Rounds end when no pair occurs ``LEAST_COUNT`` times any more
    without overlapping itself.  A round looks only at places where something can
    have become frequent: next to new symbols, and where a frequent pair was left.
    """
    symbols, rules, total = ids.astype(np.uint32), [np.empty((0, 2), dtype=np.uint32)], 0
    waits = np.ones(len(symbols), dtype=bool)
    for turn in range(len(symbols)):
        waits[-1] = False  # no pair begins at the last symbol
        at = np.flatnonzero(waits)
        left, right = symbols[at], symbols[at + 1]
        pairs = left.astype(np.uint64) << np.uint64(24) | right
        runs = np.flatnonzero(left == right)
        if len(runs):  # within a run of one symbol, every other pair counts
            starts = np.maximum.accumulate(np.where(np.diff(at[runs], prepend=-2) != 1, at[runs], 0))
            skipped = runs[(at[runs] - starts) % 2 == 1]
            pairs[skipped] = _NO_PAIR
        ordered = np.sort(pairs)
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))[:len(ordered)]
        counts = np.diff(np.append(first, len(ordered)))
        often = (counts >= LEAST_COUNT) & (ordered[first] != _NO_PAIR)
        if not often.any():
            break
        frequent, counts = ordered[first][often], counts[often]

        # Look pairs up by a hash, another one in each round; of two in one slot, one waits for the next round.
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * turn)
        table = np.full(1 << _HASH_BITS, len(frequent), dtype=np.int32)
        table[frequent * factor >> np.uint64(64 - _HASH_BITS)] = np.arange(len(frequent), dtype=np.int32)
        which = table[pairs * factor >> np.uint64(64 - _HASH_BITS)]
        waits[:] = False
        if len(runs):
            waits[at[skipped]] = True
        maybe = np.flatnonzero(which < len(frequent))
        at, which, pairs = at[maybe], which[maybe], pairs[maybe]
        waits[at] = True
        found = np.flatnonzero(frequent[which] == pairs)
        at, which = at[found], which[found]

        order = np.empty(len(frequent), dtype=np.int32)
        order[np.argsort(counts, kind="stable")] = np.arange(1, len(frequent) + 1, dtype=np.int32)
        ranks = np.zeros(len(symbols) + 1, dtype=np.int32)  # one place on, so that each has two neighbours
        ranks[at + 1] = order[which]
        own = order[which]
        chosen = np.flatnonzero((own > ranks[at]) & (own > ranks[np.minimum(at + 2, len(symbols))]))
        used = np.bincount(which[chosen], minlength=len(frequent)) >= LEAST_COUNT
        chosen = chosen[used[which[chosen]]]
        made = np.flatnonzero(used)
        names = np.zeros(len(frequent), dtype=np.uint32)
        names[made] = FIRST_RULE + total + np.arange(len(made))
        rules.append(np.stack([frequent[made] >> np.uint64(24), frequent[made] & np.uint64(0xFFFFFF)], axis=1).astype(np.uint32))
        total += len(made)

        place = at[chosen]
        symbols[place] = names[which[chosen]]
        waits[place] = waits[np.maximum(place, 1) - 1] = True
        keep = np.ones(len(symbols), dtype=bool)
        keep[place + 1] = False
        keep = np.flatnonzero(keep)
        symbols, waits = symbols[keep], waits[keep]
    return np.concatenate(rules), symbols


def rule_lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for; rules only use earlier ones."""
    lengths = np.zeros(len(rules), dtype=np.int64)
    while (lengths == 0).any():  # once per level of nesting
        sides = [np.where(side < FIRST_RULE, 1, lengths[np.where(side < FIRST_RULE, 0, side - FIRST_RULE)]) for side in rules.T]
        lengths = np.where((sides[0] > 0) & (sides[1] > 0), sides[0] + sides[1], 0)
    return lengths


def expand(rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Undo the rules: each one that occurs is expanded once and copied to all its places."""
    occurs = np.zeros(len(rules), dtype=bool)
    occurs[symbols[symbols >= FIRST_RULE] - FIRST_RULE] = True
    used = np.flatnonzero(occurs)
    # All ids, then what the rules stand for; where each symbol's part begins there, and its length.
    pool = np.concatenate([np.arange(FIRST_RULE, dtype=np.uint32), _by_level(rules, (FIRST_RULE + used).astype(np.uint32))])
    begins, lengths = np.arange(FIRST_RULE + len(rules)), np.ones(FIRST_RULE + len(rules), dtype=np.int64)
    lengths[FIRST_RULE:] = rule_lengths(rules)
    begins[FIRST_RULE + used] = FIRST_RULE + np.cumsum(lengths[FIRST_RULE + used]) - lengths[FIRST_RULE + used]
    own = lengths[symbols]
    ends = np.cumsum(own)
    return pool[np.repeat(begins[symbols] - ends + own, own) + np.arange(own.sum())]


def _by_level(rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Undo the rules, all of one level at a time."""
    while True:
        made = symbols >= FIRST_RULE
        if not made.any():
            return symbols
        at = np.cumsum(made + 1) - 1 - made
        out = np.empty(len(symbols) + int(made.sum()), dtype=np.uint32)
        pair = rules[symbols[made] - FIRST_RULE]
        out[at[~made]] = symbols[~made]
        out[at[made]], out[at[made] + 1] = pair[:, 0], pair[:, 1]
        symbols = out


def _packed(symbols: np.ndarray) -> bytes:
    return (symbols & 0xFFFF).astype("<u2").tobytes() + (symbols >> 16).astype("u1").tobytes()


def _unpacked(data: bytes, at: int, n: int) -> tuple[np.ndarray, int]:
    low = np.frombuffer(data, "<u2", n, at).astype(np.uint32)
    return low | np.frombuffer(data, "u1", n, at + 2 * n).astype(np.uint32) << np.uint32(16), at + 3 * n


class TokenFileWriter:
    """Writes documents' ids, block by block."""

    def __init__(self, stream):
        self.stream, self.waiting, self.bytes_waiting, self.ids = stream, [], 0, 0
        self.blocks, self.keys, self.starts = [], [], []

    def add(self, key: int | None, ids: bytes) -> None:
        self.keys.append(key)
        self.starts.append(self.ids + self.bytes_waiting // 4)
        self.waiting.append(ids)
        self.bytes_waiting += len(ids)
        if self.bytes_waiting >= 4 * BLOCK_IDS:
            data = b"".join(self.waiting)
            whole = len(data) - len(data) % (4 * BLOCK_IDS)
            for at in range(0, whole, 4 * BLOCK_IDS):
                self._write(data[at:at + 4 * BLOCK_IDS])
            self.waiting, self.bytes_waiting = [data[whole:]], len(data) - whole

    def _write(self, data: bytes) -> None:
        rules, symbols = repair(np.frombuffer(data, "<u4"))
        self.blocks.append((self.stream.tell(), self.ids))
        self.stream.write(struct.pack("<II", len(rules), len(symbols)) + _packed(rules[:, 0]) + _packed(rules[:, 1])
                          + rule_lengths(rules).astype("<u4").tobytes() + _packed(symbols))
        self.ids += len(data) // 4

    def close(self) -> None:
        if self.bytes_waiting:
            self._write(b"".join(self.waiting))
        tables = self.stream.tell()
        self.stream.write(np.array(self.blocks, dtype="<u8").tobytes())
        self.stream.write(np.array([k or 0 for k in self.keys], dtype="<i8").tobytes() + np.array(self.starts, dtype="<u8").tobytes()
                          + np.array([k is not None for k in self.keys], dtype="u1").tobytes())
        self.stream.write(_TRAILER.pack(len(self.blocks), len(self.keys), tables, b"RPTF"))
        self.stream.close()


class TokenFile:
    """Reads documents' ids, all in turn or one by its place."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        n_blocks, n, tables, mark = _TRAILER.unpack(file.read_at(_TRAILER.size, size - _TRAILER.size))
        if mark != b"RPTF":
            raise ValueError("not a token file")
        data = file.read_at(size - _TRAILER.size - tables, tables)
        self.offsets, self.first = np.frombuffer(data, "<u8", 2 * n_blocks).reshape(-1, 2).astype(np.int64).T
        self.offsets = np.append(self.offsets, tables)
        at = 16 * n_blocks
        present = np.frombuffer(data, "u1", n, at + 16 * n)
        self.keys = [int(k) if p else None for k, p in zip(np.frombuffer(data, "<i8", n, at), present)]
        self.starts = np.frombuffer(data, "<u8", n, at + 8 * n).astype(np.int64)

    def _block(self, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = self.file.read_at(int(self.offsets[i + 1] - self.offsets[i]), int(self.offsets[i]))
        n_rules, n_symbols = struct.unpack_from("<II", data)
        left, at = _unpacked(data, 8, n_rules)
        right, at = _unpacked(data, at, n_rules)
        lengths = np.frombuffer(data, "<u4", n_rules, at).astype(np.int64)
        return np.stack([left, right], axis=1), lengths, _unpacked(data, at + 4 * n_rules, n_symbols)[0]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from start to end, expanding only the symbols that reach into that range."""
        parts = [np.empty(0, dtype=np.uint32)]
        for i in range(max(0, int(np.searchsorted(self.first, start, side="right")) - 1), len(self.first)):
            if self.first[i] >= end:
                break
            rules, lengths, symbols = self._block(i)
            own = np.ones(len(symbols), dtype=np.int64)
            own[symbols >= FIRST_RULE] = lengths[symbols[symbols >= FIRST_RULE] - FIRST_RULE]
            ends = self.first[i] + np.cumsum(own)
            a, b = int(np.searchsorted(ends, start, side="right")), int(np.searchsorted(ends - own, end))
            if a < b:
                begin = int(ends[a] - own[a])
                parts.append(expand(rules, symbols[a:b])[max(0, start - begin):end - begin])
        return np.concatenate(parts)

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Key, first id's place and ids of every document; each block is expanded once."""
        have, at, block = np.empty(0, dtype=np.uint32), 0, 0
        ends = [*self.starts[1:].tolist(), None]
        for key, start, end in zip(self.keys, self.starts.tolist(), ends):
            parts = [have[start - at:]]
            at, n = start, len(parts[0])
            while block < len(self.first) and (end is None or at + n < end):
                rules, _, symbols = self._block(block)
                parts.append(expand(rules, symbols))
                n += len(parts[-1])
                block += 1
            have = np.concatenate(parts) if len(parts) > 1 else parts[0]
            yield key, start, have if end is None else have[:end - at]


def write_token_files(docs: DataFrame, tokenizer_json: str, order: Sequence[Column | str] = ("doc_id",),
                      key: str = "doc_id", text: str = "text", end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Write all texts' ids, in ascending order of the given columns, and list the files.

    Every document ends with ``end_id``; a null text has only that.  ``key`` must
    be a column of whole numbers.  Returns part, file, n_ids and first_id, the
    number of ids in all files before.  An empty table gives no file.
    """
    spark = docs.sparkSession
    folder, shared = new_folder(spark, "tokens"), spark.sparkContext.broadcast(tokenizer_json)
    names = [f"order{i}" for i in range(len(order))]
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"),
                       *[(F.col(c) if isinstance(c, str) else c).alias(n) for c, n in zip(order, names)])
    rows = rows.repartitionByRange(*names).sortWithinPartitions(*names, "text").select("key", "text")

    def write(batches):
        writer, address, encoder, end = None, "", shared_encoder(shared.value), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            sizes = np.array(pc.fill_null(pc.binary_length(batch["text"]), 0), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PORTION_BYTES)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                if writer is None:
                    address, stream = open_new(folder, ".rptf")
                    writer = TokenFileWriter(stream)
                for name, ids in zip(batch["key"][a:b].to_pylist(), encoder.encode(batch["text"][a:b])):
                    writer.add(name, ids + end)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "file": [address], "n_ids": [writer.ids]})

    files = stage_table(rows.mapInArrow(write, "part int, file string, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def token_index(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Read token files: key, place of the first id among all, number of ids and their checksum per document."""
    def read(batches):
        for batch in batches:
            for address, first in zip(batch["file"], batch["first_id"]):
                with open_old(address) as file:
                    yield pd.DataFrame([(name, first + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                                        for name, start, ids in TokenFile(file).documents()],
                                       columns=[key, "start", "n_tokens", "ids_crc32"]).astype({key: "Int64"})

    listed = stage_table(files, "token-files")
    return (listed.repartition(max(1, listed.count()), "part").mapInPandas(
        read, f"`{key}` long, start long, n_tokens long, ids_crc32 long"))


def tokenizer_text(spark: SparkSession, path: str) -> str:
    """The tokenizer file's text, read where the session's program runs."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def run_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the token files."""
    vocabulary = tokenizer_text(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_index(write_token_files(corpus_table(spark, data_dir, "documents"), vocabulary))
