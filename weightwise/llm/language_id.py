"""The language of a text, from averaged subword embeddings.

A text's letters are cut into overlapping runs of one to four characters within
and around its words; each run has an embedding by its hash, and a linear
softmax layer reads the language from the average of all embeddings.  Both are
trained by stochastic gradient descent on a bounded sample of labelled texts.
As the layer is linear, a trained model needs only one score per hash and
language.  A part of the sample that training does not see sets the softmax's
temperature, so that scores can be read as the chance of being right.

A score says which of the learned languages fits best, not whether any of them
does.  So the model also remembers all runs of four characters that it was trained
on.  A text in another language has many that are new, whatever its score; how many
a text may have is set by the part of the sample that training does not see.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.llm.tables import corpus_table

BUCKETS = 1 << 15
EMBEDDING = 16
UNDETERMINED = "und"
#: About so many labelled texts of each language train the model.
SAMPLE_PER_LANGUAGE = 600
#: A text is in a known language if it has this part of the familiar runs that 99 of 100 unseen sample texts have.
FAMILIAR_PART = 2 / 3
_RUN_BITS = 20
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], dtype=np.uint32)
_LETTER = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def subwords(text: str) -> tuple[np.ndarray, np.ndarray] | None:
    """How often each hashed run of one to four characters occurs, and the hashes of all runs of four.

    Everything that is not a letter counts as a blank, runs of blanks as one.  None
    for a text without letters.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where(_LETTER[codes], codes, np.uint32(0))
    codes = np.concatenate([np.zeros(1, np.uint32), codes, np.zeros(1, np.uint32)])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    if not codes.any():
        return None
    counts, mixed = np.zeros(BUCKETS, dtype=np.int64), np.zeros(len(codes), dtype=np.uint32)
    for i, factor in enumerate(_FACTORS):
        if i >= len(codes):
            return counts, mixed[:0]
        mixed = (mixed[:len(codes) - i] ^ (codes[i:] + np.uint32(i + 1))) * factor
        counts += np.bincount((mixed >> np.uint32(17)).astype(np.intp), minlength=BUCKETS)
    return counts, mixed >> np.uint32(32 - _RUN_BITS)


@dataclass
class LanguageModel:
    """A score for each hash and language, in order of the languages' names, and which runs are familiar."""
    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    familiar: np.ndarray
    temperature: float = 1.0
    least_familiar: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, the chance that it is right among those learned, and whether it is one of them."""
        found = subwords(text) if text else None
        if found is None or not self.languages:
            return UNDETERMINED, 0.0, False
        counts, runs = found
        logits = (counts @ self.scores / counts.sum() + self.bias) / self.temperature
        chance = np.exp(logits - logits.max())
        best = int(chance.argmax())
        return self.languages[best], float(chance[best] / chance.sum()), self._familiar_share(runs) >= self.least_familiar

    def _familiar_share(self, runs: np.ndarray) -> float:
        return float(self.familiar[runs].mean()) if len(runs) else 1.0


def train(samples: list[tuple[np.ndarray, np.ndarray, np.ndarray, str]], epochs: int = 8, rate: float = 20.0) -> LanguageModel:
    """Fit a model to texts given as hashes, their shares of the text, runs of four characters, and the language.

    Every fifth text is kept out of training; these calibrate the scores and tell
    how familiar a text in a known language is.
    """
    languages = sorted({s[-1] for s in samples})
    draw = np.random.default_rng(0)
    embedding = draw.normal(0, 0.1, (BUCKETS, EMBEDDING))
    layer, bias = draw.normal(0, 0.1, (EMBEDDING, len(languages))), np.zeros(len(languages))
    seen = [s for i, s in enumerate(samples) if i % 5]
    steps, step = epochs * len(seen), 0
    for _ in range(epochs):
        for i in draw.permutation(len(seen)):
            hashes, shares, _, language = seen[i]
            average = shares @ embedding[hashes]
            logits = average @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[languages.index(language)] -= 1
            pace = rate * (1 - step / steps)
            change = layer @ error
            layer -= pace / 20 * np.outer(average, error)
            bias -= pace / 200 * error
            embedding[hashes] -= pace * shares[:, None] * change
            step += 1
    familiar = np.zeros(1 << _RUN_BITS, dtype=bool)
    for _, _, runs, _ in seen:
        familiar[runs] = True
    model = LanguageModel(languages, (embedding @ layer).astype(np.float64), bias, familiar)
    held = [s for i, s in enumerate(samples) if i % 5 == 0]
    if held and seen:
        model.least_familiar = FAMILIAR_PART * float(np.quantile([model._familiar_share(runs) for _, _, runs, _ in held], 0.01))
    if held and len(languages) > 1:
        logits = np.array([shares @ model.scores[hashes] + bias for hashes, shares, _, _ in held])
        right = np.array([languages.index(s[-1]) for s in held])

        def loss(temperature: float) -> float:
            scaled = logits / temperature
            top = scaled.max(axis=1)
            return float((top + np.log(np.exp(scaled - top[:, None]).sum(axis=1)) - scaled[np.arange(len(held)), right]).mean())

        model.temperature = min(np.geomspace(1 / 256, 16, 97).tolist(), key=loss)
    return model


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on about ``per_language`` texts of each language, drawn by a hash of their keys.

    Rows without text, letters or language are no examples.  Without any
    example the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang"), F.col(key).alias("key")) \
        .where("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.groupBy("lang").count()
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / float(1 << 30)
    # The model holds a column per language, so a count per language fits anywhere too; texts stay in place.
    drawn = rows.join(F.broadcast(counts), "lang").where(chance * F.col("count") < per_language).select("key", "lang", "text")

    def features(batches):
        for batch in batches:
            out = []
            for name, lang, body in zip(batch["key"], batch["lang"], batch["text"]):
                if found := subwords(body):
                    counts, runs = found
                    hashes = np.flatnonzero(counts)
                    out.append((str(name), lang, hashes.astype("<i4").tobytes(), (counts[hashes] / counts.sum()).astype("<f4").tobytes(),
                                np.unique(runs).astype("<i4").tobytes()))
            yield pd.DataFrame(out, columns=["key", "lang", "hashes", "shares", "runs"])

    rows = drawn.mapInPandas(features, "key string, lang string, hashes binary, shares binary, runs binary").collect()
    return train([(np.frombuffer(r.hashes, "<i4"), np.frombuffer(r.shares, "<f4").astype(float), np.frombuffer(r.runs, "<i4"), r.lang)
                  for r in sorted(rows, key=lambda r: (r.key, r.lang, r.hashes))])


def predicted_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, language, score and whether it is a known language, for each row.

    Null texts and texts without letters are ``und`` with score 0, and not known.

    Columns of ``docs`` other than key and text are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            found = [shared.value.predict(x) for x in batch[text]]
            yield pd.DataFrame({key: batch[key], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found],
                                "known": [x[2] for x in found]})

    schema = docs.select(key).schema.add("lang_pred", "string").add("score", "double").add("known", "boolean")
    return docs.select(key, text).mapInPandas(predict, schema)


def in_known_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents in a language that the model has learned, with all their columns.

    Texts that mix such languages stay; null texts and those without letters go.
    """
    import pyarrow as pa

    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def keep(batches):
        for batch in batches:
            known = [shared.value.predict(x.as_py())[2] for x in batch.column(place)]
            yield batch.filter(pa.array(known, type=pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept out of training, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def run_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model trained on three quarters of the labels."""
    docs = corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return predicted_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "known")
