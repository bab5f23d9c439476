"""Run one job from the command line.

    python -m seriesforge JOB DATA_DIR [--output PATH] [--show N]

JOB is a function name in ``seriesforge.jobs`` (``refine_silver``, ``kpi_summary``, ...). The
result is written as Parquet to ``--output`` when given, otherwise its first rows are printed.
"""

import argparse
import inspect

from pyspark.sql import SparkSession

from seriesforge import jobs


def job_names() -> list:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="seriesforge", description="Run one refinery job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"seriesforge-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
