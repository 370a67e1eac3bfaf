"""Run one ready-made job from the command line, for example under spark-submit:

    spark-submit --py-files curbside.zip curbside/cli.py summary_report --data /data/drones
    python -m curbside top_states --data /data/drones --output /reports/top_states

Without ``--output`` the first rows are printed; with it the result is written
as Parquet to a new folder (an existing one is refused, never replaced).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbside.plans import archive_report, feed_audit, history, outbox, patrols, streams
from curbside.session import build_session

_PLAN_MODULES = (archive_report, history, feed_audit, outbox, patrols, streams)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, data_dir) -> DataFrame`` job in ``curbside.plans``."""
    jobs = {}
    for module in _PLAN_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or function.__module__ != module.__name__:
                continue
            signature = inspect.signature(function)
            returns = signature.return_annotation
            returns_frame = returns is DataFrame or returns == "DataFrame"
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
                jobs[name] = function
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="curbside", description="Run a curbside job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--data", required=True, help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"curbside-{args.job}")
    result = jobs[args.job](spark, args.data)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
