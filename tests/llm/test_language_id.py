import os
import zlib

from weightwise.llm.language_id import fit_language_model, held_out, in_known_language, predicted_languages, run_document_languages, subwords

SCHEMA = "doc_id long, text string, lang string, score string, lang_pred int"


def test_held_out_texts_are_told_apart(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = fit_language_model(docs.where(~held_out()))
    assert model.languages == ["de", "en", "es", "fr"]
    found = docs.where(held_out()).select("doc_id", "lang").join(predicted_languages(docs, model), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    assert 1 / 256 < model.temperature < 16
    assert in_known_language(docs, model).count() >= 0.99 * docs.count()
    told = predicted_languages(docs.where(held_out()), model).where("lang_pred != 'und'")
    assert told.where("known").count() >= 0.99 * told.count()
    # One sentence, translated for this test into languages that the tables don't have.
    for text in ("Wczoraj po południu poszliśmy na spacer do lasu, a potem zjedliśmy kolację przy otwartym oknie.",
                 "Eilen iltapäivällä kävelimme metsässä ja söimme sitten illallista avoimen ikkunan ääressä.",
                 "Ieri pomeriggio siamo andati a passeggiare nel bosco e poi abbiamo cenato davanti alla finestra aperta.",
                 "Ontem à tarde fomos passear na floresta e depois jantámos junto à janela aberta.",
                 "Dün öğleden sonra ormanda yürüyüşe çıktık, sonra açık pencerenin önünde akşam yemeği yedik.",
                 "Вчера днём мы гуляли в лесу, а потом ужинали у открытого окна."):
        assert not model.predict(text)[2], text


def test_every_row_against_the_rules(spark, data_root):
    """Which rows are held out, which have no language, and what a score can be, worked out row by row."""
    folder = os.path.join(data_root, "odd")
    found = {r.doc_id: r for r in run_document_languages(spark, folder).collect()}
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
    learned = {r.lang for r in docs if r.lang is not None and zlib.crc32(str(r.doc_id).encode()) % 4 != 2}
    assert len(found) == len(docs)
    for r in docs:
        row = found[r.doc_id]
        assert row.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        if any(c.isalpha() for c in r.text or ""):
            assert row.lang_pred in learned and 1 / len(learned) - 1e-9 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.known) == ("und", 0.0, False)


def test_odd_rows(spark):
    words = {"xx": "abba baba abab", "yy": "mnom nonm omon"}
    rows = [(i, words[k] + " " + words[k][i % 9:], k, "", 1) for k in words for i in range(40)]
    odd = [(90, None, "xx", "", 1), (91, "", "xx", "", 1), (92, "123 -- ", "yy", "", 1), (93, "abab " * 50_000, None, "", 1), (93, "m", None, "", 1)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    model = fit_language_model(docs)
    found = [(r.doc_id, r.lang_pred, r.score) for r in predicted_languages(docs, model).collect()]
    assert all(name == "und" and score == 0 for i, name, score in found if i in (90, 91, 92))
    assert ("xx" in [n for i, n, _ in found if i == 93]) and all(n == k for (i, n, _), (_, _, k, *_) in zip(found, rows))
    kept = in_known_language(docs, model)
    assert kept.columns == docs.columns and not {90, 91, 92} & {r.doc_id for r in kept.collect()}


def test_without_examples_nothing_is_known(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = fit_language_model(empty)
    assert model.predict("some text") == ("und", 0.0, False) and predicted_languages(empty, model).collect() == []


def test_letters_of_all_planes():
    assert subwords("\U0001f600\U0001f680 \U0001f44d!") is None  # emoji only
    assert subwords("\U00020000\U00010428") is not None  # a rare Chinese character and a Deseret letter
