"""Fixed-width survey extracts described by a DDI codebook.

A DDI Codebook (version 2.5) lists each variable as a ``<var>`` element with
its column positions (``<location StartPos EndPos width>``), implied decimal
places (``dcml``), a label, a description and, for coded variables, the
categories with their value labels.  The codebook is read with Spark's XML
source; the data file is read with the text source and each variable is cut
out with ``substring`` and cast, so the extract is parsed on the executors.
Only the layout (one row per variable) comes to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField, StructType)

CODEBOOK_SCHEMA = StructType([
    StructField("_name", StringType()),
    StructField("_dcml", IntegerType()),
    StructField("_rectype", StringType()),
    StructField("location", StructType([
        StructField("_StartPos", IntegerType()),
        StructField("_EndPos", IntegerType()),
        StructField("_width", IntegerType()),
    ])),
    StructField("labl", StringType()),
    StructField("txt", StringType()),
    StructField("varFormat", StructType([StructField("_type", StringType())])),
    StructField("catgry", ArrayType(StructType([
        StructField("catValu", StringType()),
        StructField("labl", StringType()),
    ]))),
])


@dataclass(frozen=True)
class Variable:
    name: str
    start: int
    width: int
    decimals: int
    numeric: bool
    label: str | None
    description: str | None
    record_types: tuple[str, ...] = ()


def read_codebook(spark: SparkSession, path: str) -> DataFrame:
    """The codebook's variables: name (lower case), start, width, decimals, type, label,
    description and categories."""
    raw = (spark.read.schema(CODEBOOK_SCHEMA).option("rowTag", "var")
           .option("ignoreNamespace", True).xml(path))
    width = F.coalesce(F.col("location._width"),
                       F.col("location._EndPos") - F.col("location._StartPos") + 1)
    return raw.select(
        F.lower("_name").alias("name"),
        F.col("location._StartPos").alias("start"),
        width.alias("width"),
        F.coalesce(F.col("_dcml"), F.lit(0)).alias("decimals"),
        F.coalesce(F.lower("varFormat._type"), F.lit("numeric")).alias("type"),
        F.trim("labl").alias("label"),
        F.trim("txt").alias("description"),
        F.col("catgry").alias("categories"),
        F.trim("_rectype").alias("record_types"))


def value_labels(codebook: DataFrame) -> DataFrame:
    """One row per (variable, code, label) from the codebook's categories."""
    return (codebook.select("name", F.explode("categories").alias("c"))
            .select(F.col("name").alias("variable"), F.trim("c.catValu").alias("code"),
                    F.trim("c.labl").alias("label")))


def layout(codebook: DataFrame) -> list[Variable]:
    """The variables in column order (one small row per variable, on the driver)."""
    rows = codebook.select("name", "start", "width", "decimals", "type", "label",
                           "description", "record_types").collect()
    return sorted((Variable(r.name, r.start, r.width, r.decimals, r.type != "character",
                            r.label, r.description,
                            tuple((r.record_types or "").split())) for r in rows),
                  key=lambda v: (v.start, v.name))


def _field(v: Variable) -> Column:
    text = F.trim(F.substring(F.col("value"), v.start, v.width))
    if not v.numeric:
        return F.when(text != "", text)
    if v.decimals > 0:
        return text.try_cast("long").cast("double") / F.lit(float(10 ** v.decimals))
    return text.try_cast("int" if v.width <= 9 else "long")


def load_extract(spark: SparkSession, data_path: str, variables: Sequence[Variable],
                 columns: Iterable[str] | None = None) -> DataFrame:
    """Parse a fixed-width extract into typed columns.

    Blank fields are missing; numeric fields with ``decimals`` implied decimal
    places are divided by ``10 ** decimals``.  ``columns`` keeps a subset.
    Each column carries its codebook label and description as metadata.
    """
    wanted = None if columns is None else {c.lower() for c in columns}
    chosen = [v for v in variables if wanted is None or v.name in wanted]
    text = spark.read.text(data_path)
    return text.select(*[
        _field(v).alias(v.name, metadata={"label": v.label or "", "description": v.description or ""})
        for v in chosen])


def load_hierarchical(spark: SparkSession, data_path: str, variables: Sequence[Variable],
                      record_type: str) -> dict[str, DataFrame]:
    """Split a hierarchical fixed-width extract into one typed table per record type.

    Every line starts with the ``record_type`` variable; each other variable
    lists the record types it belongs to (``rectype`` in the codebook; none
    means all types).  One text scan feeds every table: each table filters
    the lines of its type and parses only its own variables.
    """
    by_name = {v.name: v for v in variables}
    rt = by_name[record_type.lower()]
    codes = sorted({t for v in variables for t in v.record_types})
    text = spark.read.text(data_path)
    kind = F.trim(F.substring(F.col("value"), rt.start, rt.width))
    tables = {}
    for code in codes:
        own = [v for v in variables if v.name == rt.name or not v.record_types or code in v.record_types]
        tables[code] = text.where(kind == F.lit(code)).select(*[
            _field(v).alias(v.name, metadata={"label": v.label or "",
                                              "description": v.description or ""})
            for v in own])
    return tables


def decode_labels(df: DataFrame, labels: DataFrame, suffix: str = "_label",
                  columns: Iterable[str] | None = None) -> DataFrame:
    """Add ``<column><suffix>`` with the value label of each coded column's value.

    The label table is small (one row per category); it is turned into one map
    literal per variable, so decoding is a map lookup inside the projection.
    """
    by_var: dict[str, dict[str, str]] = {}
    for r in labels.collect():
        by_var.setdefault(r.variable, {})[r.code] = r.label
    targets = [c for c in df.columns if c in by_var and (columns is None or c in set(columns))]
    out = df
    for c in targets:
        pairs = []
        for code, lab in sorted(by_var[c].items()):
            pairs += [F.lit(code), F.lit(lab)]
        key = F.col(c).cast("string")
        if dict(df.dtypes)[c] == "double":
            key = F.regexp_replace(key, r"\.0$", "")
        out = out.withColumn(c + suffix, F.try_element_at(F.create_map(*pairs), key))
    return out
