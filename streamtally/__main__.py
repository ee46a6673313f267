"""Run one named job and write its result as Parquet.

    spark-submit --py-files streamtally.zip streamtally/__main__.py word_count s3://landed s3://out/wc

or ``python -m streamtally JOB FOLDER OUTPUT`` with PySpark installed. FOLDER
holds the landed ``<table>.parquet`` files; ``spark.checkpoint.dir`` must name
the shared folder for state and intermediate tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from streamtally.plans import stream_jobs, table_jobs, topic_jobs, word_jobs

JOB_MODULES = (stream_jobs, topic_jobs, word_jobs, table_jobs)


def find_job(name: str):
    """The job function called ``name`` in the plans modules."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="streamtally", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. word_count or scan_family")
    parser.add_argument("folder", help="folder holding the landed <table>.parquet files")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--work", help="folder of an earlier run of a stream or ingestion job, to go on from there")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"streamtally {args.job}").getOrCreate()
    more = {"work": args.work} if args.work else {}
    find_job(args.job)(spark, args.folder, **more).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
