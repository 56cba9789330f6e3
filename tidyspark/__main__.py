"""Run one job over a folder of tables and write its result as Parquet.

    python -m tidyspark admissions.insurer_share s3://exports/2025-01 s3://out/insurer_share

Jobs named run_... write several tables of their own into the output folder:

    python -m tidyspark social.run_transform s3://exports/2025-01 s3://out/social
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tidyspark.session import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidyspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<job>, for example ledger.load_ledger or social.extract_page_posts")
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="where the result is written")
    args = parser.parse_args(argv)
    module_name, _, job_name = args.job.rpartition(".")
    module = importlib.import_module(f"tidyspark.jobs.{module_name}")
    job = getattr(module, job_name)
    builder = SparkSession.builder.appName(f"tidyspark {args.job}").config("spark.ui.enabled", "false")
    spark = configure(builder.getOrCreate())
    if job_name.startswith("run_"):
        job(spark, args.folder, args.output)
    else:
        job(spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
