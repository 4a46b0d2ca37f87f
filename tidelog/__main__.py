"""Run one job from the command line and write its result as Parquet.

    python -m tidelog bank_balance /data/logs /data/out/balances
    python -m tidelog --list
"""

from __future__ import annotations

import argparse

from tidelog.plans import (account_reports, bank_balance, change_reports, favourite_color, indexing, keyed_tables,
                           log_tools, search, word_count)

MODULES = (word_count, bank_balance, account_reports, favourite_color, keyed_tables, indexing, change_reports,
           search, log_tools)
# Every function of these modules whose name ends in ``_job``, by the name before that.
JOBS = {name.removesuffix("_job"): job for module in MODULES
        for name, job in vars(module).items() if name.endswith("_job")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidelog", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out_dir", nargs="?", help="folder for the Parquet result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if not (args.data_dir and args.out_dir):
        parser.error("job, data_dir and out_dir are required")

    from pyspark.sql import SparkSession

    from tidelog.session import configure
    spark = configure(SparkSession.builder.appName(f"tidelog-{args.job}")
                      .config("spark.ui.enabled", "false").getOrCreate())
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
