"""CSV sources and report sinks.

Reports are written as CSV with a header and ``NA`` for missing values, each
to its own new path below the shared work folder (no report overwrites
another).  Small finished reports are written as one file in report order;
row-level exports keep their partitioning.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from weightwise.operators.frames import ordered_report
from weightwise.session import stage_table, unique_path

MISSING = "NA"


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with a header, a declared schema and ``NA`` as missing."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", MISSING)
            .option("mode", "FAILFAST").csv(path))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header and ``NA`` for missing values."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).option("nullValue", MISSING).csv(path)
    return path


def _write_report(df: DataFrame, name: str, order: Sequence[str | Column] | None,
                  single_file: bool) -> tuple[DataFrame, str]:
    staged = stage_table(df, name)
    out = ordered_report(staged, order) if order else staged
    path = unique_path(df.sparkSession, "reports", name)
    write_csv(out, path, single_file=single_file)
    return out, path


def write_report_csv(df: DataFrame, name: str, order: Sequence[str | Column] | None = None,
                     single_file: bool = True) -> DataFrame:
    """Compute a report once, write it as CSV to a new path, and return it.

    The report is first kept as a Parquet table in the shared work folder, so
    the CSV write and the caller's read do not recompute it.  With ``order``
    the CSV rows (and the returned frame) follow that order, missing last.
    """
    return _write_report(df, name, order, single_file)[0]


def export_reports(reports: Mapping[str, DataFrame],
                   order: Mapping[str, Sequence[str | Column]] | None = None) -> DataFrame:
    """Write each finished report as CSV (header, ``NA`` for missing) to its own new path.

    Returns one row per report: name, CSV path, and row and column counts.
    """
    if not reports:
        raise ValueError("no reports to export")
    rows, spark = [], None
    for name, df in reports.items():
        spark = df.sparkSession
        out, path = _write_report(df, name, (order or {}).get(name), True)
        rows.append((name, path, out.count(), len(out.columns)))
    return spark.createDataFrame(rows, "report string, path string, rows bigint, columns int")
