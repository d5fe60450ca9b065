"""Declared schemas of the survey tables and a reader that enforces them.

Tables are read with an explicit schema (no inference), so a delivery whose
types drift fails at the scan instead of deep inside an analysis.  Readers take
the folder holding ``<name>.parquet`` as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # Consumer Expenditure interview survey: one row per consumer-unit interview.
    "ce_interviews": (
        "newid bigint, qintrvyr int, qintrvmo int, file_qtr string, finlwt21 double, "
        "fincbtxm double, inc_rank double, state string, smsastat int, fam_size int, "
        "fam_type int, inc_hrs1 int, inc_hrs2 int, childage int, age2 int"),
    # Consumer Expenditure ledger: one row per reported expenditure line.
    "ce_expenditures": (
        "newid bigint, ucc int, cost double, ref_yr int, ref_mo int, gift int, "
        "pubflag int, file_qtr string"),
    # Consumer Expenditure interview survey: the unit's reference person.
    "ce_reference_persons": "newid bigint, age_ref int",
    # Time-use diary: household (1), person (2) and activity (3) records mixed.
    "time_use_records": (
        "caseid bigint, rectype int, year int, hh_size int, hh_child int, pernum int, "
        "wt06 double, sex int, kidund13 int, day int, actline int, activity int, "
        "duration int, scc_own_ln int, where_code int, spousepres int"),
    # Harmonised historical time-diary respondents.
    "heritage_respondents": (
        "persid bigint, country string, year int, recwght double, sex int, famstat int, "
        "wkhrs int, empstat int"),
    # Early-childhood care survey: one row per sampled child.
    "ecpp_children": (
        "basmid bigint, age2018 int, fewt double, "
        "rcnow int, rcweek int, rchrs int, rcdays int, rccost double, rcunit int, rcfee int, "
        "ncnow int, ncweek int, nchrs int, ncdays int, nccost double, ncunit int, ncfee int, "
        "cpnnowx int, cpweekx int, cphrs int, cpdays int, cpcost double, cpunit int, cpfee int, "
        "ncplace int, ncalkne int, cpheadst int, cpplacex int, ttlhhinc int, "
        "p1rel int, p1sex int, p1hrswk int, par1educ int, par1empl int, par1type int, "
        "par1marst int, p2rel int, p2sex int, p2hrswk int, par2educ int, par2empl int, "
        "par2type int, par2marst int"),
    # Family panel, one row per family, with columns per wave.
    "psid_families": (
        "family_id bigint, er66001 int, er72001 int, er78001 int, er70941 int, er71040 int, "
        "er71041 int, er71042 double, er71043 int, er71044 double, er71045 int, "
        "er71046 double, er71047 int, er71048 double, er71049 int, er71050 double, "
        "er71051 int, er71052 double, er71053 int, er71054 double, er71055 int, "
        "er71056 double, er71057 int, er71058 double, er71059 int, er71060 double, "
        "er71061 int, er71063 double, er71426 double, er76966 int, er81426 double, "
        "er81999 int"),
    # Income-supplement extract: one row per person.
    "cps_asec": (
        "cpsidp bigint, year int, serial bigint, pernum int, ftotval double, "
        "spmchxpns double, famsize int, nchlt5 int, asecwth double, spmwt double"),
    # State code lookup.
    "state_names": "state int, s_names string",
}


def column_names(name: str) -> list[str]:
    """Column names of a declared table, in order."""
    return [part.strip().split()[0] for part in SCHEMAS[name].split(",")]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))
