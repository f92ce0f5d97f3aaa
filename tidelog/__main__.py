"""Run one batch job from the command line and write its result.

    python -m tidelog plans.balances.bank_balance_job /data/logs /data/out/balances

The job is named by its module path under ``tidelog`` and function name; it
reads the landed logs under the tables folder and its result is written to
the output folder as Parquet (overwritten, so a rerun leaves the same
files).  The session comes from ``spark-submit`` settings, or is a local one
when run directly.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tidelog.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidelog", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under tidelog, e.g. plans.words.word_count_job")
    parser.add_argument("tables_dir", help="folder holding the landed logs (<name>.parquet)")
    parser.add_argument("output", help="folder to write the result to")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tidelog.{module_name}"), function_name)
    active = SparkSession.getActiveSession()
    spark = active if active is not None else local_session()
    job(spark, args.tables_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
