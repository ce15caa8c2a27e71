"""Run one job from the command line (for example under spark-submit).

    python -m tidewise JOB TABLES_DIR [--output PATH] [--show N]

JOB is the name of a job function in one of the plan modules (rentals,
sensors, text, weather, clicks, sales, topics), for example ``busiest_station`` or
``sales_etl``.  The job's result is written as Parquet to ``--output`` when
given, and its first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidewise import session
from tidewise.plans import clicks, rentals, sales, sensors, text, topics, weather

PLAN_MODULES = (rentals, sensors, text, weather, clicks, sales, topics)


def find_job(name: str):
    """The job function called ``name``: public, defined in a plan module, and
    taking a session and a tables folder first."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidewise", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = session.configure(SparkSession.builder.appName(f"tidewise-{args.job}").getOrCreate())
    result = job(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
