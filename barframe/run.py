"""Run one job over a folder of tables from the command line.

    python -m barframe.run build_stock_analytics /data/market --out /data/out/indicators
    python -m barframe.run rsi_zones /data/market --show 20

The job is any public ``(spark, tables_dir)`` function of the plan and
streaming modules. With ``--out`` the result is written as Parquet; with
``--show`` the first rows are printed; otherwise the row count is printed.
"""

from __future__ import annotations

import argparse
import inspect

from barframe.plans import analytics, checks, daily, files, forecasting, history, landing, loads, returns
from barframe.session import build_session
from barframe.streaming import jobs as streaming_jobs

MODULES = [analytics, landing, loads, checks, history, forecasting, returns, streaming_jobs, daily, files]


def find_job(name: str):
    """The job function called ``name`` in the plan or streaming modules."""
    for module in MODULES:
        job = getattr(module, name, None)
        if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m barframe.run", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. build_stock_analytics")
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    elif args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
