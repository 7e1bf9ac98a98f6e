"""List the jobs, or run one: ``python -m rowtide.jobs [JOB DATA_DIR [--output FOLDER]]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs import (
    capture,
    checkpoints,
    cleaning,
    loading,
    monitoring,
    profiling,
    replicas,
    runs,
)
from rowtide.session import build_session

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    capture,
    runs,
    loading,
    checkpoints,
    cleaning,
    profiling,
    replicas,
    monitoring,
)


def all_jobs() -> dict[str, Job]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: func
        for module in _MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and not name.startswith("_")
        and list(inspect.signature(func).parameters) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the given job and show or save its result. If none is given, list the available jobs."""
    jobs = all_jobs()
    parser = argparse.ArgumentParser(
        prog="rowtide.jobs", description="Run one billing job."
    )
    parser.add_argument(
        "job", nargs="?", choices=jobs, metavar="JOB", help="omit to list them"
    )
    parser.add_argument(
        "data_dir", nargs="?", metavar="DATA_DIR", help="folder of the tables"
    )
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")
    args = parser.parse_args(argv)

    if not args.job:
        for name, job in jobs.items():
            print(f"{name:28}{job.__doc__.splitlines()[0]}")
    elif not args.data_dir:
        parser.error("a job needs DATA_DIR")
    elif args.output:
        jobs[args.job](build_session(), args.data_dir).write.parquet(args.output)
    else:
        jobs[args.job](build_session(), args.data_dir).show()


if __name__ == "__main__":
    main()
