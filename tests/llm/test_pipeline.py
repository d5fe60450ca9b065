import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_follow_each_other(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = kept
        kept = corpus_pipeline.stage_table(stage(spark, kept, folder), "test")
        assert kept.columns == docs.columns, name
        assert kept.join(before, "doc_id", "left_anti").count() == 0
    assert kept.where(F.col("text").isNull()).count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert tokens.count() == kept.count() > 500


def test_tokens_follow_the_rows_of_numbered_files(spark, tmp_path):
    """Also past the hundred thousandth file, whose name sorts before the one ahead of it."""
    schema, written = "doc_id long, text string", str(tmp_path / "docs")
    files = {"part-99999-x": [(7, "seven words"), (3, "three"), (7, "seven words")], "part-100000-x": [(1, "one"), (3, "three")], "part-00002-x": [(9, None)]}
    for name, rows in files.items():
        part = str(tmp_path / name)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
        os.makedirs(written, exist_ok=True)
        os.rename(next(os.path.join(part, f) for f in os.listdir(part) if f.endswith(".parquet")), os.path.join(written, f"{name}.parquet"))
    found = corpus_pipeline.STAGES[-1][1](spark, spark.read.parquet(written), None).orderBy("start").collect()
    assert [r.doc_id for r in found] == [9, 7, 3, 7, 1, 3]


def test_an_empty_table_passes_all_stages(spark, data_root, tmp_path):
    for name in ("documents", "benchmark"):
        rows = spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet"))
        (rows.limit(0) if name == "documents" else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
