"""Run one job from the command line.

    python -m barlake <job> <tables_dir> [--out PATH] [--show N] [name=value ...]

``<job>`` is any function of ``barlake.plans.jobs`` that takes
``(spark, tables_dir)``, for example ``ohlcv_summary`` or ``daily_refresh``.
With ``--out`` the result is written there as Parquet (replacing it);
otherwise its first ``--show`` rows are printed. ``name=value`` sets any other
parameter of the job, for example::

    python -m barlake daily_refresh /data/tables run_date=2026-12-31 lake_root=/data/lake
    python -m barlake quote_card /data/tables lake_root=/data/lake
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from barlake.plans import jobs


def _job_names() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
            out.append(name)
    return sorted(out)


def _value(text: str) -> object:
    """Dates and truth values as such, anything else as text."""
    if text in ("true", "false"):
        return text == "true"
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m barlake", description="Run one bar-lake job.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("parameters", nargs="*", metavar="name=value", help="other parameters of the job")
    args = parser.parse_intermixed_args(argv)
    job = getattr(jobs, args.job)
    parameters = dict(p.split("=", 1) for p in args.parameters if "=" in p)
    unknown = [p for p in args.parameters if p.split("=", 1)[0] not in list(inspect.signature(job).parameters)[2:] or "=" not in p]
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(unknown)}")
    spark = SparkSession.builder.appName(f"barlake-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **{k: _value(v) for k, v in parameters.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
