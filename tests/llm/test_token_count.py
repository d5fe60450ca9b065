import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from weightwise.llm.token_count import MARK, PieceCounter, ranked_vocabulary, token_counts


def library(vocabulary):
    """The same tokenizer in a common library; characters without a piece become bytes there too."""
    table = [("<unk>", min(s for _, s in vocabulary))] + vocabulary + [(f"<0x{b:02X}>", min(s for _, s in vocabulary)) for b in range(256)]
    tokenizer = Tokenizer(models.Unigram(table, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement=MARK, prepend_scheme="always", split=True)
    return tokenizer


def test_counts_equal_a_tokenizer_library():
    draw = random.Random(3)
    letters = "abc"
    pieces = {"".join(draw.choices(letters, k=draw.randint(1, 4))) for _ in range(30)} | {MARK, MARK + "a", MARK + "ab", "ß"}
    vocabulary = [(p, -float(draw.randint(1, 6))) for p in sorted(pieces)]  # whole numbers make many ties
    tokenizer, counter = library(vocabulary), PieceCounter(vocabulary)
    for _ in range(500):
        text = "".join(draw.choices(letters + " ß€\n", weights=[9, 9, 9, 4, 1, 1, 1], k=draw.randint(1, 40)))
        assert counter.count(text) == len(tokenizer.encode(text).ids), repr(text)


def test_counts_on_a_real_vocabulary(spark, data_root):
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokenizer = library(vocabulary)
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in token_counts(docs, vocabulary).collect():
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id]).ids)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "a" * 100_000, 5), (3, " ", 5)], "doc_id long, text string, n_tokens int")
    found = sorted(map(tuple, token_counts(docs, [("aa", -1.0), ("a", -2.0), (MARK, -1.0)]).collect()))
    assert found == [(1, 0), (2, 0), (3, 1), (3, 50_001)]
    assert token_counts(docs.limit(0), [("a", -1.0)]).collect() == []
    assert PieceCounter([]).count("aé") == 3 + 1 + 2
