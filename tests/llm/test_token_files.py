import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from weightwise.llm import token_files
from weightwise.llm.files import open_old
from weightwise.llm.token_files import Encoder, TokenFile, expand, repair, rule_lengths, token_index, write_token_files


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_grammar_round_trip():
    draw = np.random.default_rng(2)
    phrase = draw.integers(0, 50_000, 700)
    for ids in (np.array([], int), np.array([5]), np.zeros(5000, int), np.tile(phrase, 40), draw.integers(0, 50_257, 4000),
                np.concatenate([np.tile([1, 2, 3, 1, 2], 300), draw.integers(0, 9, 3000)])):
        rules, symbols = repair(ids)
        assert (expand(rules, symbols) == ids).all()
        lengths = rule_lengths(rules)
        assert [len(expand(rules, np.array([token_files.FIRST_RULE + i], np.uint32))) for i in range(len(rules))] == lengths.tolist()
    assert len(repair(np.tile(phrase, 40))[1]) < 3000


def test_remembered_parts_give_the_library_s_ids(vocabulary):
    texts = ["", " ", "a", " a b", "a  b", "a \n b\n\n c ", "don't  'll stop ", "x  y 　z", "a <|endoftext|> b<|endoftext|>", "\tcode =  1;\n    more()",
             "é ß 漢字 12 3a_b", "a\x1c b", "\n\n", None, "a\u0085 b \u0085c", "ends  "]
    plain, encoder = Tokenizer.from_str(vocabulary), Encoder(vocabulary)
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(pa.array(texts))):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_files_hold_every_document_in_order(spark, vocabulary, monkeypatch):
    texts = {7: None, 3: "", 5: "some words and some words", -2: "long text " * 3000, 11: "é" * 50, 12: "again " * 400}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, start int")
    files = write_token_files(docs, vocabulary)
    found = {r.doc_id: r for r in token_index(files).collect()}
    plain, at = Tokenizer.from_str(vocabulary), 0
    for key in sorted(texts):
        ids = plain.encode(texts[key] or "", add_special_tokens=False).ids + [0]
        assert (found[key].start, found[key].n_tokens, found[key].ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert token_index(write_token_files(docs.limit(0), vocabulary)).collect() == []


def test_any_range_can_be_read(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1000)
    draw = np.random.default_rng(4)
    documents = [(None if i == 3 else i, draw.integers(0, 30, n).astype("<u4")) for i, n in enumerate([10, 3500, 1, 990, 0, 2000])]
    with open(tmp_path / "ids", "wb") as stream:
        writer = token_files.TokenFileWriter(stream)
        for key, ids in documents:
            writer.add(key, ids.tobytes())
        writer.close()
    every = np.concatenate([ids for _, ids in documents])
    with open_old(str(tmp_path / "ids")) as opened:
        file = TokenFile(opened)
        assert [(k, ids.tolist()) for k, _, ids in file.documents()] == [(k, ids.tolist()) for k, ids in documents]
        for start, end in ((0, 5), (995, 1005), (0, len(every)), (4400, 4400), (3000, 6000)):
            assert (file.ids(start, end) == every[start:end]).all()


def test_no_frequent_pair_is_left(vocabulary, data_root):
    """Counted without overlaps, no pair of neighbours remains that a rule would pay for."""
    texts = pq.read_table(os.path.join(data_root, "sf0.01", "documents.parquet"), columns=["text"])["text"].combine_chunks()
    ids = np.frombuffer(b"".join(Encoder(vocabulary).encode(texts)), "<u4")
    runs = np.repeat(np.random.default_rng(1).integers(0, 5, 3000), np.random.default_rng(2).integers(1, 40, 3000))
    for sequence in (ids, runs):
        rules, symbols = repair(sequence)
        assert (expand(rules, symbols) == sequence).all()
        counts, last = Counter(), {}
        for at, pair in enumerate(zip(symbols.tolist(), symbols[1:].tolist())):
            if last.get(pair, -2) < at - 1:
                counts[pair] += 1
                last[pair] = at
        assert max(counts.values()) < token_files.LEAST_COUNT


def test_recurring_words_are_encoded_once(vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 50)
    encoder, plain, asked = Encoder(vocabulary), Tokenizer.from_str(vocabulary), []
    remember = encoder._remember
    monkeypatch.setattr(encoder, "_remember", lambda parts: (asked.extend(parts), remember(parts)))
    for i in range(20):
        text = "so the same words " + " ".join(f"new{i}x{j}" for j in range(30))
        assert np.frombuffer(encoder.encode(pa.array([text]))[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert [asked.count(word) for word in ("the", "same", "words")] == [1, 1, 1]
    assert len(encoder.known) < 120


def test_a_rule_is_expanded_once(monkeypatch):
    ids = np.tile(np.random.default_rng(1).integers(0, 50_000, 100, dtype=np.uint32), 500)
    rules, symbols = repair(ids)
    done, by_level = [], token_files._by_level
    monkeypatch.setattr(token_files, "_by_level", lambda r, s: (done.extend(s.tolist()), by_level(r, s))[1])
    assert (expand(rules, symbols) == ids).all()
    assert len(done) == len(set(done)) == len(set(symbols[symbols >= token_files.FIRST_RULE].tolist()))
