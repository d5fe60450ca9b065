"""Monthly population spending that is kept current while deliveries arrive.

The ledger's files are read as a stream.  Spark keeps the sum of each month,
category and delivery as state in a checkpoint, together with the files already
taken in.  After each batch of new files all totals are written to a new folder,
which a small log then names.  A run that stops in between repeats its last batch
from the state before it, so no line is lost or counted twice, and readers go on
seeing the totals that the log named last.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weightwise.plans.ce_units import consumer_units
from weightwise.session import work_root
from weightwise.sources.tables import read_table, schema_of

KEYS = ["ref_yr", "ref_mo", "ucc", "file_qtr"]
#: So many new files are taken in before the totals are written again.
FILES_PER_UPDATE = 1000


def delivery_sums(lines: DataFrame, interviews: DataFrame) -> DataFrame:
    """Lines and weighted spending per reference month, category and delivery.

    Each line takes the weight of its unit's interview.  Lines without an interview,
    weight, cost or month are left out; repeated lines count each time.
    """
    weights = consumer_units(interviews.where(F.col("finlwt21").isNotNull())).select("newid", "finlwt21")
    return (lines.where(F.col("cost").isNotNull() & F.col("ref_mo").isNotNull()).join(weights, "newid")
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("finlwt21") * F.col("cost")).alias("added")))


def with_revisions(sums: DataFrame) -> DataFrame:
    """Add each month's total up to and with a delivery, and by how many percent that delivery changed it.

    Deliveries count in the order of their quarters, whenever they arrived.
    ``revision_pct`` is null for a month's first delivery and after a total of 0.
    """
    earlier = Window.partitionBy(*KEYS[:3]).orderBy("file_qtr").rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum("added").over(earlier)
    return sums.select(*KEYS, "lines", "added", (F.coalesce(before, F.lit(0.0)) + F.col("added")).alias("total_to_date"),
                       (100 * F.try_divide("added", before)).alias("revision_pct"))


def update_spending(spark: SparkSession, ledger_files: str, interviews: DataFrame, folder: str,
                    files_per_update: int = FILES_PER_UPDATE) -> DataFrame:
    """Take in the ledger files that are new since the last run, and return the current totals.

    ``ledger_files`` is a folder or a pattern.  ``folder`` holds the checkpoint and
    the totals, and must be the same in each run.
    """
    lines = (spark.readStream.schema(schema_of("ce_expenditures")).option("maxFilesPerTrigger", files_per_update)
             .option("recursiveFileLookup", True).parquet(ledger_files))

    def write(sums: DataFrame, batch: int) -> None:
        name = uuid.uuid4().hex
        with_revisions(sums).write.parquet(f"{folder}/totals/{name}")
        (sums.sparkSession.createDataFrame([(batch, name)], "batch long, name string")
         .coalesce(1).write.mode("append").parquet(f"{folder}/log"))

    query = (delivery_sums(lines, interviews).writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_spending(spark, folder)


def current_spending(spark: SparkSession, folder: str) -> DataFrame:
    """The totals as last written."""
    name = spark.read.parquet(f"{folder}/log").orderBy(F.desc("batch")).first()["name"]
    return spark.read.parquet(f"{folder}/totals/{name}")


def run_spending_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current monthly spending of a folder's ledger; a later run for it takes in new files only."""
    folder = f"{work_root(spark)}/revisions/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
    # A pattern, as the ledger can be one file or a folder of them.
    return update_spending(spark, f"{data_dir.rstrip('/')}/ce_expenditures[.]parquet", read_table(spark, data_dir, "ce_interviews"), folder)


SPENDING_REVISIONS_SQL = """WITH u AS (SELECT DISTINCT newid, finlwt21 FROM ce_interviews WHERE finlwt21 IS NOT NULL),
s AS (SELECT ref_yr, ref_mo, ucc, file_qtr, count(*) AS lines, sum(finlwt21 * cost) AS added
  FROM ce_expenditures JOIN u USING (newid) WHERE cost IS NOT NULL AND ref_mo IS NOT NULL GROUP BY ALL)
SELECT *, sum(added) OVER w AS total_to_date,
  100 * added / nullif(sum(added) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS revision_pct
FROM s WINDOW w AS (PARTITION BY ref_yr, ref_mo, ucc ORDER BY file_qtr)"""
