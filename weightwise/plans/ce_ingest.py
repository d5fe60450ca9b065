"""Stacking quarterly Consumer Expenditure deliveries into analysis tables.

Each quarter's interview and expenditure files arrive separately.  Column
names are matched case-insensitively; a quarter whose column set differs is
rejected.  Interview rows re-delivered as exact copies are written once;
expenditure lines are all kept, since equal lines can be real.  Tables are
written partitioned by delivery quarter.

Restarts: each run writes its quarters into a new folder of each table, and then
records them with that folder in a small commit log.  Readers take only recorded
folders, and a rerun skips recorded quarters; what a run left behind that failed
before its record is never read, and its quarters are written again.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weightwise.operators.frames import case_columns, union_by_name
from weightwise.session import work_root
from weightwise.sources.tables import column_names, read_table, schema_of

QUARTER = "file_qtr"
TABLES = ("ce_interviews", "ce_expenditures")
FILES_AT_ONCE = 32
LOG_SCHEMA = "table_name string, file_qtr string, rows_in bigint, rows_out bigint, batch string"


def stack_deliveries(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Stack per-quarter deliveries (quarter -> frame) into one frame with ``file_qtr``.

    Names are lower-cased; any quarter whose columns differ from the first
    quarter's is an error.
    """
    frames = []
    for quarter, df in deliveries.items():
        df = case_columns(df)
        if QUARTER in df.columns:
            df = df.drop(QUARTER)
        frames.append(df.withColumn(QUARTER, F.lit(quarter)))
    return union_by_name(frames)


def committed_quarters(spark: SparkSession, out_dir: str) -> DataFrame:
    """The commit log: one row per (table, quarter) already written, with its batch."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{out_dir}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def ingest_quarters(interviews: DataFrame, expenditures: DataFrame, out_dir: str) -> DataFrame:
    """Write pending quarters of both tables under ``out_dir`` and return the per-quarter summary.

    The summary has one row per (table_name, file_qtr) written so far: rows as
    delivered, rows as written, and expenditure lines whose ``newid`` has no
    interview in any written quarter (recounted on every run, since a later
    delivery can bring the interview of an earlier line).
    """
    spark = interviews.sparkSession
    done = {(r["table_name"], r[QUARTER]) for r in committed_quarters(spark, out_dir).collect()}
    batch = uuid.uuid4().hex[:12]
    for name, df in zip(TABLES, (case_columns(interviews), case_columns(expenditures))):
        delivered = df.groupBy(QUARTER).agg(F.count(F.lit(1)).alias("rows_in"))
        pending = sorted(r[QUARTER] for r in delivered.collect() if (name, r[QUARTER]) not in done)
        if not pending:
            continue
        part = df.where(F.col(QUARTER).isin(pending))
        if name == "ce_interviews":
            part = part.dropDuplicates()
        folder = f"{out_dir}/{name}/batch={batch}"
        part.write.partitionBy(QUARTER).parquet(folder)
        written = (spark.read.schema(df.schema).parquet(folder)
                   .groupBy(QUARTER).agg(F.count(F.lit(1)).alias("rows_out")))
        (delivered.join(written, QUARTER)
         .select(F.lit(name).alias("table_name"), QUARTER, "rows_in", "rows_out", F.lit(batch).alias("batch"))
         .coalesce(1).write.mode("append").parquet(f"{out_dir}/_commits"))
    return _with_orphans(spark, out_dir, committed_quarters(spark, out_dir).drop("batch"))


def _with_orphans(spark: SparkSession, out_dir: str, log: DataFrame) -> DataFrame:
    """Add, per written expenditure quarter, the lines whose unit has no written interview."""
    units = read_ingested(spark, out_dir, "ce_interviews").select("newid").distinct()
    lines = read_ingested(spark, out_dir, "ce_expenditures").select("newid", QUARTER)
    orphans = (lines.join(units, "newid", "left_anti")
               .groupBy(QUARTER).agg(F.count(F.lit(1)).alias("orphan_lines"))
               .withColumn("table_name", F.lit("ce_expenditures")))
    return (log.join(orphans, ["table_name", QUARTER], "left")
            .select("table_name", QUARTER, "rows_in", "rows_out",
                    F.coalesce("orphan_lines", F.lit(0)).cast("long").alias("orphan_lines")))


def read_ingested(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """An ingested table, with quarters pruned by a filter on ``file_qtr``."""
    batches = [r["batch"] for r in committed_quarters(spark, out_dir)
               .where(F.col("table_name") == name).select("batch").distinct().collect()]
    if not batches:
        return spark.createDataFrame([], schema_of(name))
    return (spark.read.schema(schema_of(name)).option("basePath", f"{out_dir}/{name}")
            .parquet(*[f"{out_dir}/{name}/batch={b}" for b in batches]))


def delivered_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A delivered table, each of whose files must have the declared columns, whatever their case.

    Spark would fill a column that a quarter's file lacks with nulls, so each file's
    own columns are compared.  Only the files' footers are read, many at a time.
    """
    declared, table = set(column_names(name)), read_table(spark, data_dir, name)
    read = spark.read.option("basePath", data_dir)
    files = sorted(table.inputFiles())
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        for file, columns in zip(files, pool.map(lambda f: read.parquet(f).columns, files)):
            if {c.lower() for c in columns} != declared:
                raise ValueError(f"{file} has other columns than {name}: {sorted({c.lower() for c in columns} ^ declared)}")
    return table


def run_ce_quarter_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both delivery tables of a folder; a later run for it takes up new quarters only."""
    out_dir = f"{work_root(spark)}/ingest/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
    return ingest_quarters(delivered_table(spark, data_dir, "ce_interviews"),
                           delivered_table(spark, data_dir, "ce_expenditures"), out_dir)
