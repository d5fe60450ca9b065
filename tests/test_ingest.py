"""Quarterly delivery ingest: counts, orphan lines, restarts and column checks."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from sql_compare import duck_query
from weightwise.plans.ce_ingest import delivered_table, ingest_quarters, read_ingested, run_ce_quarter_ingest, stack_deliveries
from weightwise.session import work_root
from weightwise.sources.tables import read_table


def test_ingest_counts_and_restart(spark, data_root):
    d = os.path.join(data_root, "odd")
    out = f"{work_root(spark)}/ingest-test-{uuid.uuid4().hex[:8]}"
    iv, ex = read_table(spark, d, "ce_interviews"), read_table(spark, d, "ce_expenditures")
    early = F.col("file_qtr") < "211"
    first = {(r.table_name, r.file_qtr) for r in ingest_quarters(iv.where(early), ex.where(early), out).collect()}
    summary = {(r.table_name, r.file_qtr): r for r in ingest_quarters(iv, ex, out).collect()}
    assert first < set(summary)
    expected = duck_query(d, """
        SELECT 'ce_interviews' AS t, file_qtr, count(*) AS rows_in,
               (SELECT count(*) FROM (SELECT DISTINCT * FROM ce_interviews i2 WHERE i2.file_qtr = i.file_qtr)) AS rows_out,
               0 AS orphan FROM ce_interviews i GROUP BY file_qtr
        UNION ALL
        SELECT 'ce_expenditures', file_qtr, count(*), count(*),
               count(*) FILTER (WHERE newid NOT IN (SELECT newid FROM ce_interviews)) FROM ce_expenditures
        GROUP BY file_qtr""")
    assert len(expected) == len(summary)
    for row in expected.itertuples():
        got = summary[(row.t, row.file_qtr)]
        assert (got.rows_in, got.rows_out, got.orphan_lines) == (row.rows_in, row.rows_out, row.orphan)
    assert read_ingested(spark, out, "ce_expenditures").count() == ex.count()
    assert read_ingested(spark, out, "ce_interviews").count() == iv.distinct().count()


def test_deliveries_with_other_columns_are_rejected(spark):
    q1 = spark.createDataFrame([(1, 2.0)], "NEWID long, COST double")
    q2 = spark.createDataFrame([(1, 2.0)], "newid long, cost double")
    q3 = spark.createDataFrame([(1, 2.0, 3)], "newid long, cost double, ucc int")
    assert stack_deliveries({"191": q1, "192": q2}).count() == 2
    with pytest.raises(ValueError):
        stack_deliveries({"191": q1, "193": q3})


def test_quantiles_do_not_depend_on_partitioning(spark):
    from weightwise.operators.quantile import weighted_quantiles
    rows = [(i % 4, float((i * 37) % 101), 1.0 + (i % 5) * 0.25) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, x double, w double")
    probs = (0.05, 0.5, 0.95)
    results = []
    for layout in (df.coalesce(1), df.repartition(13), df.repartition(7, "x")):
        results.append({(r.g, r.prob): r.quantile for r in
                        weighted_quantiles(layout, "x", "w", probs, ["g"], buckets=8).collect()})
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("change", [lambda df: df.drop("age2"), lambda df: df.withColumn("extra", F.lit(1))])
def test_a_last_quarter_with_other_columns_stops_the_job(spark, small_dir, tmp_path, change):
    for name in ("ce_interviews", "ce_expenditures"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        last = rows.agg(F.max("file_qtr")).first()[0]
        path = f"{tmp_path}/{name}.parquet"
        rows.where(F.col("file_qtr") < last).write.parquet(path)
        if name == "ce_expenditures":
            rows.where(F.col("file_qtr") == last).write.mode("append").parquet(path)
            continue
        rows.where(F.col("file_qtr") == last).withColumnRenamed("newid", "NEWID").write.mode("append").parquet(path)
        assert delivered_table(spark, str(tmp_path), name).count() == rows.count()
        change(rows.where(F.col("file_qtr") == last)).write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="age2|extra"):
        run_ce_quarter_ingest(spark, str(tmp_path))
