"""Run a named analysis over a folder of survey tables from the command line.

    python -m weightwise.jobs --list
    python -m weightwise.jobs giving_by_quintile /data/survey_tables [--show 20]

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``, memory) come from
``spark-submit`` or the environment.  Results are printed; jobs that publish
files (CSV reports, written tables) write them below the shared work folder.
"""

from __future__ import annotations

import argparse
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from weightwise.plans import (ce_calibration, ce_food, ce_food_matching, ce_giving, ce_giving_models, ce_giving_profile,
                              ce_ingest, ce_ledger, ce_release, childcare, childcare_income, common_patterns, cps,
                              cps_regression, day_types, heritage, panel, panel_imputation, reports, time_use)
from weightwise.streaming import revisions

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, Job]:
    """Every ``run_*`` job of the analysis modules, by its name without the prefix."""
    jobs: dict[str, Job] = {}
    for module in (ce_giving, ce_giving_profile, ce_giving_models, ce_release, ce_food, ce_food_matching, ce_ledger,
                   ce_calibration, ce_ingest, revisions, common_patterns, childcare, childcare_income, cps, cps_regression,
                   heritage, panel, panel_imputation, time_use, day_types, reports):
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and callable(fn) and not attr.endswith("_reports"):
                jobs[attr[len("run_"):]] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.folder:
        parser.error(f"need a known job and a folder; jobs: {', '.join(sorted(jobs))}")
    spark = SparkSession.builder.appName(f"weightwise-{args.job}").getOrCreate()
    jobs[args.job](spark, args.folder).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
