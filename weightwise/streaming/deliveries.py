"""Incremental landing of survey delivery files with Structured Streaming.

Delivery files (one or more per quarter) arrive in a landing folder.  A
streaming query with a file source and a file sink copies every new file into
a table partitioned by delivery quarter:

* the source's checkpoint records which files were processed, so a restart
  (or the next scheduled run) reads only files that arrived since;
* the file sink commits each micro-batch in its metadata log, so readers of
  the table never see a half-written batch, and a retried batch is not
  counted twice.

Runs with ``availableNow``: each run processes what has arrived and stops,
which suits deliveries that come a few times a year.  Re-delivered exact
copies inside a file are kept here and removed by the analyses that need
distinct units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weightwise.sources.tables import schema_of


def start_delivery_landing(spark: SparkSession, landing_dir: str, schema: StructType | str,
                           out_dir: str, checkpoint_dir: str, partition_by: str = "file_qtr",
                           max_files_per_batch: int = 64) -> StreamingQuery:
    """Start copying newly arrived Parquet delivery files into ``out_dir``."""
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_batch)
              .option("recursiveFileLookup", "true")
              .parquet(landing_dir))
    return (stream.writeStream.format("parquet")
            .partitionBy(partition_by)
            .option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start())


def land_deliveries(spark: SparkSession, landing_dir: str, table: str, out_dir: str,
                    checkpoint_dir: str) -> DataFrame:
    """Land every delivery file of a survey table that arrived since the last run.

    Returns the landed table (all quarters landed so far).
    """
    query = start_delivery_landing(spark, landing_dir, schema_of(table), out_dir, checkpoint_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(schema_of(table)).parquet(out_dir)
