"""Small fixed lookup tables built from literal values.

Their size is fixed by construction, which is the bound that lets joins
broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Factors that restate a year's dollars in 2022 dollars, for 2010 to 2022.
INFLATION_TO_2022 = {
    2010: 1.402, 2011: 1.359, 2012: 1.331, 2013: 1.312, 2014: 1.291, 2015: 1.29, 2016: 1.274,
    2017: 1.247, 2018: 1.217, 2019: 1.196, 2020: 1.181, 2021: 1.128, 2022: 1.045,
}

# Lower bound, plus one dollar, of each household income bracket 1..12 of the
# early-childhood survey (the bottom bracket is imputed as 1).
INCOME_BRACKET_FLOOR = {
    1: 1.0, 2: 10001.0, 3: 20001.0, 4: 30001.0, 5: 40001.0, 6: 50001.0, 7: 60001.0,
    8: 75001.0, 9: 100001.0, 10: 150001.0, 11: 200001.0, 12: 250001.0,
}


def inline_lookup(spark: SparkSession, mapping: dict, key: str, value: str,
                  key_type: str = "int", value_type: str = "double") -> DataFrame:
    """A two-column table from a literal mapping."""
    rows = [(k, v) for k, v in mapping.items()]
    return spark.createDataFrame(rows, f"{key} {key_type}, {value} {value_type}")


def inflation_factors(spark: SparkSession) -> DataFrame:
    return inline_lookup(spark, INFLATION_TO_2022, "year", "factor")


def income_bracket_floor(spark: SparkSession) -> DataFrame:
    return inline_lookup(spark, INCOME_BRACKET_FLOOR, "ttlhhinc", "income")
