"""Run one job from the command line and show or save its result.

    python -m cinemetry plans.catalog.build_catalog /data/tables --show 20
    python -m cinemetry plans.training.compare_models /data/tables --out /data/reports/models

The job is named by its module path under ``cinemetry`` and function name;
it is called with (spark, tables_dir). The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings (master,
``spark.checkpoint.dir``, ...) come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    """The job function named by ``<module>.<function>`` under the package."""
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise SystemExit(f"name the job as <module>.<function>, e.g. plans.catalog.build_catalog, not {job!r}")
    module = importlib.import_module(f"cinemetry.{module_name}")
    try:
        return getattr(module, function_name)
    except AttributeError:
        raise SystemExit(f"no job {function_name!r} in cinemetry.{module_name}") from None


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and show or save its result."""
    parser = argparse.ArgumentParser(prog="python -m cinemetry", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module path and function, e.g. plans.catalog.build_catalog")
    parser.add_argument("tables_dir", help="folder holding one Parquet table per input")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--out", help="also write the result as Parquet to this folder (must not exist)")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"cinemetry {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("error").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
