import itertools
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from weightwise.llm.packing import Packer, Piece, fullest, pack_documents, run_packed_documents


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_fullest_against_all_subsets():
    draw = np.random.default_rng(6)
    for _ in range(200):
        lengths, room = draw.integers(1, 30, draw.integers(0, 9)).tolist(), int(draw.integers(1, 80))
        best = max(total for n in range(len(lengths) + 1) for some in itertools.combinations(lengths, n) if (total := sum(some)) <= room)
        found = fullest(room, Counter(lengths))
        assert sum(length * n for length, n in found.items()) == best
        assert all(n <= lengths.count(length) for length, n in found.items())


def check(rows, tokens, size):
    """Every id lies in one piece, pieces fill their sequence, and all lengths are the size or a power of two."""
    sequences, documents = defaultdict(list), defaultdict(list)
    for key, start, length, crc, doc_tokens, sequence, offset in rows:
        ids = tokens[key]
        assert length > 0 and doc_tokens == len(ids)
        assert crc == zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes())
        sequences[sequence].append((offset, length))
        documents[key].append((start, length))
    assert documents.keys() == tokens.keys()
    for pieces, whole in [(p, None) for p in sequences.values()] + [(p, len(tokens[k])) for k, p in documents.items()]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at == whole if whole else at == size or at < size and at & (at - 1) == 0
    return sequences


def test_whole_query_holds_every_token_once(spark, small_dir, vocabulary):
    plain = Tokenizer.from_str(vocabulary)
    table = spark.read.parquet(f"{small_dir}/documents.parquet").toPandas()
    tokens = {key: plain.encode(text or "", add_special_tokens=False).ids + [1] for key, text in zip(table.doc_id, table.text)}
    rows = run_packed_documents(spark, small_dir).collect()
    sequences = check(rows, tokens, 2048)
    assert len(sequences) < sum(map(len, tokens.values())) / 2048 + 11 * 8
    assert len(rows) < len(tokens) + 2 * len(sequences)  # few documents are cut


@pytest.mark.parametrize("lengths", [[1500] * 400, [7] * 1000, [2047] * 50 + [1] * 20, list(range(1, 300)), [2048, 4096, 5000], [1], [3, 2048]])
def test_any_mix_of_lengths_fills_sequences(lengths):
    packer, found = Packer(), []
    tokens = {i: list(range(n)) for i, n in enumerate(lengths)}
    for i, n in enumerate(lengths):
        found += packer.add(Piece(i, 0, np.arange(n, dtype="<u4").tobytes(), n))
        if packer.ids > 100_000:
            found += packer.sequences(25_000)
            assert packer.ids < 27_048
    found += [*packer.sequences(0), *packer.rest()]
    rows = []
    for number, sequence in enumerate(found):
        offsets = np.cumsum([0, *[p.length for p in sequence]]).tolist()
        rows += [(p.key, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens, number, at) for p, at in zip(sequence, offsets)]
    sequences = check(rows, tokens, 2048)
    assert sum(sum(n for _, n in s) < 2048 for s in sequences.values()) <= 11


def test_nulls_repeats_and_other_columns(spark, vocabulary):
    rows = [(None, None, 1, "x"), (1, "", 1, "x"), (2, "twice", None, None), (2, "twice", None, None), (3, "long text " * 5000, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string")
    found = pack_documents(docs, vocabulary, size=64).collect()
    assert sum(r.length for r in found if r.doc_id == 2) == 2 * next(r.doc_tokens for r in found if r.doc_id == 2)
    assert [(r.length, r.ids) for r in found if r.doc_id is None] == [(1, bytes([1, 0, 0, 0]))]
    assert pack_documents(docs.limit(0), vocabulary).collect() == []
