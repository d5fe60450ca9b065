"""Prepare a text corpus for training: ``run(spark, folder)`` applies all stages to its documents.

Each stage takes what the one before has kept.  Between stages the documents are
written to the shared folder, so a lost executor costs part of one stage at most.
"""

import os

from pyspark.sql import functions as F

from weightwise.llm import decontaminate, fuzzy_dedup, language_id, mixing, token_files
from weightwise.llm.tables import corpus_table
from weightwise.session import stage_table


def known_languages(spark, docs, sf_dir):
    """Keep documents in a language that the labelled ones teach; null texts and those without letters go."""
    return language_id.in_known_language(docs, language_id.fit_language_model(docs))


def without_near_duplicates(spark, docs, sf_dir):
    """Keep one document of each group of near-duplicates, that of the smallest key; null and empty texts are one group."""
    return fuzzy_dedup.one_of_each(docs)


def without_benchmarks(spark, docs, sf_dir):
    """Keep documents that hold no benchmark passage; null and empty texts hold none."""
    return decontaminate.without_leaks(docs, corpus_table(spark, sf_dir, "benchmark"))


def in_training_order(spark, docs, sf_dir):
    """Take documents from each source by its weight, as often and in the order in which training reads them.

    Documents without words are not taken.
    """
    return mixing.mixed_documents(docs)


def tokens(spark, docs, sf_dir):
    """Write the documents' tokens in the order of the rows, and say where each document's lie.

    Rows that occur several times are written as often.  Spark numbers the files it
    writes; the order is that of the numbers, as names would put 100000 before 99999.
    """
    vocabulary = token_files.tokenizer_text(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    file = F.col("_metadata.file_name")
    written = [F.regexp_extract(file, r"part-(\d+)", 1).try_cast("long"), file, F.col("_metadata.row_index")]
    return token_files.token_index(token_files.write_token_files(docs, vocabulary, order=written))


STAGES = [
    ("language ID", known_languages),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", in_training_order),
    ("token-ID output", tokens),
]


def run(spark, sf_dir):
    """Apply all stages to ``<sf_dir>/documents.parquet``; the last one's result is returned as written."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
