"""Loading deliveries that arrive as CSV files into one typed table."""

from __future__ import annotations

from functools import reduce
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from weightwise.session import unique_path
from weightwise.sources.tables import schema_of

#: Holds a line that does not fit the declared types.
MISFIT = "_misfit"


def read_delivery(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one delivery with its columns in the declared order, and misfitting lines in ``_misfit``.

    The first line of each file names the columns, in any order and case; a missing
    or additional column is an error.  All files of a delivery have the same first
    line.  White space is kept, and empty fields are null.
    """
    delivered = spark.read.option("header", True).csv(path).columns
    declared = {f.name.lower(): f for f in schema}
    names = [c.lower() for c in delivered]
    if sorted(names) != sorted(declared):
        raise ValueError(f"{path} is delivered with other columns: {sorted(set(names) ^ set(declared)) or delivered}")
    fields = [StructField(name, declared[name.lower()].dataType) for name in delivered]
    rows = (spark.read.schema(StructType([*fields, StructField(MISFIT, StringType())]))
            .option("header", True).option("enforceSchema", False)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", MISFIT).csv(path))
    return rows.select(*[F.col(f.name) for f in schema], MISFIT)


def load_deliveries(spark: SparkSession, deliveries: Mapping[str, str], table: str) -> tuple[DataFrame, DataFrame]:
    """Load CSV deliveries (name -> path) of a declared table; return its rows and the lines set aside.

    Both are written in one pass over the files.  A line with a value that does not
    fit its column's type, or with too few or too many fields, is not loaded but kept
    as ``line`` with the name of its ``delivery``.  Repeated lines are all loaded.
    """
    schema = schema_of(table)
    rows = reduce(DataFrame.unionByName, [read_delivery(spark, path, schema).withColumn("delivery", F.lit(name))
                                          for name, path in sorted(deliveries.items())])
    path = unique_path(spark, "deliveries", table)
    rows.write.parquet(path)
    written = spark.read.parquet(path)
    return (written.where(F.col(MISFIT).isNull()).select(*schema.fieldNames()),
            written.where(F.col(MISFIT).isNotNull()).select("delivery", F.col(MISFIT).alias("line")))
