"""Token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character of a word.  Dynamic programming keeps, for each position, the best
score of a segmentation so far and its number of pieces; nothing is traced back.
Ties go to the segmentation whose last piece begins first, as in the common
tokenizer libraries.  Words repeat, so each task keeps the counts it has found.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from weightwise.llm.tables import corpus_table

#: Stands for a space, at the start of a word.
MARK = "▁"
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers, and the length up to which it does.
REMEMBERED, REMEMBERED_CHARS = 500_000, 64


class PieceCounter(dict):
    """Counts the pieces of words; remembers those of short words.

    ``vocabulary`` has (piece, score) pairs.  A character that no piece covers
    counts as one piece for each of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: Iterable[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        worst = 0.0
        for piece, score in vocabulary:
            worst = min(worst, score)
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = worst - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        n = self.segment(word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = n
        return n

    def segment(self, word: str) -> int:
        """Number of pieces in the word's best segmentation."""
        size = len(word)
        score, pieces = [0.0] + [-math.inf] * size, [0] * (size + 1)
        matches = self.automaton.iter(word) if len(self.automaton) else iter(())
        ahead = next(matches, None)
        for end in range(1, size + 1):
            single = False
            while ahead is not None and ahead[0] == end - 1:  # longest first: the earliest start wins a tie
                length, gain = ahead[1]
                start = end - length
                single |= length == 1
                if score[start] + gain > score[end]:
                    score[end], pieces[end] = score[start] + gain, pieces[start] + 1
                ahead = next(matches, None)
            if not single and score[end - 1] + self.unknown > score[end]:
                score[end] = score[end - 1] + self.unknown
                pieces[end] = pieces[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
        return pieces[size]

    def count(self, text: str) -> int:
        """Number of pieces of a text; every space begins a new word, and so does the text."""
        if not text:
            return 0
        words = text.split(" ")
        if not words[0]:
            del words[0]
        return sum(map(self.__getitem__, [MARK + w for w in words]))


def ranked_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file with unigram scores by their rank.

    Merge-based files hold ranks instead of probabilities; by Zipf's law the
    piece of rank r has a probability in proportion to 1 / r.  Control and byte
    pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranked = sorted(usable, key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return [(model.id_to_piece(i), -math.log(r) - total) for r, i in enumerate(ranked, 1)]


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Key and number of tokens of each row; null and empty texts have none.

    Columns of ``docs`` other than key and text are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        counter = PieceCounter(shared.value)
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "n_tokens": [counter.count(x or "") for x in batch[text]]})

    return docs.select(key, text).mapInPandas(count, docs.select(key).schema.add("n_tokens", "long"))


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has."""
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts(corpus_table(spark, data_dir, "documents"), vocabulary)
