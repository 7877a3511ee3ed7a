"""Command line: run a job file to file, or a job over a folder of Parquet tables.

    python -m keyfold list
    python -m keyfold run word_count /in/lines.txt /out/word_count
    python -m keyfold run sales_totals /in/online.csv /in/store.csv /out/totals --quarantine /out/bad
    python -m keyfold table top_ips /data/tables /out/top_ips

Use ``spark-submit -m keyfold ...`` style submission or plain ``python -m`` with a configured
Spark; the session comes from ``SparkSession.builder.getOrCreate()``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from keyfold.plans import runners, tables


def _runner_jobs() -> dict:
    return {name[4:]: fn for name, fn in vars(runners).items() if name.startswith("run_") and callable(fn)}


def _table_jobs() -> dict:
    skip = {"read_table"}
    return {
        name: fn
        for name, fn in vars(tables).items()
        if callable(fn) and not name.startswith("_") and name not in skip and getattr(fn, "__module__", "") == tables.__name__
    }


def _paths_of(fn) -> list[str]:
    """The runner's required path parameters, in order (everything without a default)."""
    params = list(inspect.signature(fn).parameters.values())[1:]
    return [p.name for p in params if p.default is inspect.Parameter.empty]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyfold")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job from text inputs to a text output")
    run.add_argument("job")
    run.add_argument("paths", nargs="+", help="the job's paths in order (see 'list'): inputs, then outputs")
    run.add_argument("--quarantine", help="folder for rejected rows, next to the output by default (jobs that validate numbers)")
    run.add_argument("--mode", choices=["overwrite", "errorifexists"], help="override the job's save mode")
    tab = sub.add_parser("table", help="run a job over a folder of Parquet tables, writing Parquet")
    tab.add_argument("job")
    tab.add_argument("root")
    tab.add_argument("output")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_runner_jobs().items()):
            print(f"run   {name} {' '.join(_paths_of(fn))}")
        for name, fn in sorted(_table_jobs().items()):
            summary = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"table {name} root output  # {summary}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"keyfold {args.job}").getOrCreate()
    if args.command == "run":
        fn = _runner_jobs().get(args.job)
        if fn is None:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        names = _paths_of(fn)
        if len(args.paths) != len(names):
            parser.error(f"{args.job} takes {len(names)} paths: {' '.join(names)}")
        kwargs = {}
        if args.quarantine:
            if "quarantine" not in inspect.signature(fn).parameters:
                parser.error(f"{args.job} does not quarantine rows")
            kwargs["quarantine"] = args.quarantine
        if args.mode:
            kwargs["mode"] = args.mode
        result = fn(spark, *args.paths, **kwargs)
        if result is not None:
            print(result)
        return 0
    fn = _table_jobs().get(args.job)
    if fn is None:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    fn(spark, args.root).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
