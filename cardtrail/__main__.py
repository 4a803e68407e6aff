"""Command line: run one job over a data folder.

    python -m cardtrail list
    python -m cardtrail best_route_report /data/visits --show 30
    python -m cardtrail route_deviation_report /data/visits --out /results/deviations --format parquet
"""

from __future__ import annotations

import argparse
import sys

from cardtrail.plans import analysis, approx_jobs, flag_jobs, ingest_jobs, kmodes_jobs, swipe_jobs, visitor_jobs
from cardtrail.streaming import jobs as streaming_jobs

MODULES = [swipe_jobs, flag_jobs, kmodes_jobs, ingest_jobs, approx_jobs, analysis, visitor_jobs, streaming_jobs]
HELPERS = {"load_clean", "best_route", "load_rows", "load_mode_sets", "fit_category_rows", "fit_flag_clusters",
           "run_all", "delivered"}


def jobs() -> dict:
    """Every public function of ``(spark, data_dir)`` in the job modules, by name."""
    out = {}
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if (callable(fn) and not name.startswith("_") and name not in HELPERS
                    and getattr(fn, "__module__", "") == mod.__name__):
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "data_dir"):
                    out[name.removesuffix("_job")] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="cardtrail", description="Run a visit-log job over a data folder.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.data_dir:
        parser.error("unknown job or missing data folder; see 'list'")
    from pyspark.sql import SparkSession

    from cardtrail.session import DEFAULT_CONF, intermediate_tables_removed
    builder = SparkSession.builder.appName(f"cardtrail-{args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    with intermediate_tables_removed(spark):
        result = table[args.job](spark, args.data_dir)
        if args.out:
            result.write.mode("errorifexists").format(args.format).option("header", True).save(args.out)
        else:
            result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
