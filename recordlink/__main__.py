"""Run one job from the command line and write its result as Parquet.

    python -m recordlink --list
    python -m recordlink JOB ROOT --out PATH [--shuffle-bytes N]
    spark-submit --py-files recordlink.zip recordlink/__main__.py JOB ROOT --out PATH

``ROOT`` is the folder of ``<table>.parquet`` datasets. Jobs are the
``*_job(spark, root)`` functions of ``recordlink.plans`` and
``recordlink.streaming``, named without the ``_job`` suffix. A new session
takes the recommended settings that the submitted configuration leaves
unnamed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recordlink.plans import (
    contacts, documents, enrich, graphs, lifecycle, linking, partners, places, publishing, quality, scoring)
from recordlink.session import RECOMMENDED, shuffle_partitions_for
from recordlink.streaming import changes

MODULES = [contacts, documents, enrich, graphs, lifecycle, linking, partners, places, publishing, quality, scoring,
           changes]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name, found as the ``*_job`` functions of the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def session(shuffle_bytes: int | None) -> SparkSession:
    """The running session, or a new one with the recommended settings.

    A new session takes each recommended setting that the submitted
    configuration does not name; a session that is already running is used
    as it is.
    """
    running = SparkSession.getActiveSession()
    if running is not None:
        return running
    spark = SparkSession.builder.appName("recordlink").getOrCreate()
    submitted = spark.sparkContext.getConf()
    for key, value in RECOMMENDED.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
    if shuffle_bytes and not submitted.contains("spark.sql.shuffle.partitions"):
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(shuffle_bytes)))
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m recordlink", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; --list shows them")
    parser.add_argument("root", nargs="?", help="folder of <table>.parquet datasets")
    parser.add_argument("--out", help="Parquet folder for the result (overwritten)")
    parser.add_argument("--shuffle-bytes", type=int, help="size of the largest shuffle input, to size partitions")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(available))
        return 0
    if args.job not in available or not args.root or not args.out:
        parser.error(f"give a job ({', '.join(available)}), ROOT and --out")
    spark = session(args.shuffle_bytes)
    available[args.job](spark, args.root).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
