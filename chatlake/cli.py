"""Command line: run any job of ``chatlake.plans`` on a folder of tables.

    python -m chatlake list
    python -m chatlake run recent_message_counts /data/chat --param channel=달빛라디오
    python -m chatlake run top_chatters /data/chat --out /lake/reports/top_chatters --format parquet

Under ``spark-submit`` the session comes from the submit configuration; run
directly, a local session is started.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import SparkSession

import chatlake.plans


def jobs() -> dict[str, object]:
    """Every public job function of the plan modules, by name."""
    found = {}
    for info in pkgutil.iter_modules(chatlake.plans.__path__):
        module = importlib.import_module(f"chatlake.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and params[:2] == ["spark", "tables_dir"]
            ):
                found[name] = fn
    return dict(sorted(found.items()))


def _parse_params(fn, pairs: list[str]) -> dict[str, object]:
    """``key=value`` pairs, each converted to the type of the parameter's default."""
    signature = inspect.signature(fn)
    params = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep or key not in signature.parameters:
            raise SystemExit(f"parameter {pair!r} is not key=value for a parameter of the job")
        default = signature.parameters[key].default
        if isinstance(default, bool):
            params[key] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            params[key] = int(value)
        elif isinstance(default, float):
            params[key] = float(value)
        else:
            params[key] = value
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chatlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0]
            print(f"{name:32} {summary}")
        return
    if args.job not in registry:
        raise SystemExit(f"unknown job {args.job!r}; see `python -m chatlake list`")
    spark = SparkSession.builder.appName(f"chatlake-{args.job}").getOrCreate()
    job = registry[args.job]
    result = job(spark, args.tables_dir, **_parse_params(job, args.param))
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
