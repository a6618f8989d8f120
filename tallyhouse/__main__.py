"""Command line: run one job over a folder of raw tables.

    spark-submit -m tallyhouse clean_fact_sales /data/raw --out /data/out/facts
    python -m tallyhouse top_sales_by_city /data/raw --param start=2024-01-01 --param n=5

Parameters are ``name=value``; ISO dates, timestamps and integers are
converted.  Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date, datetime


def _value(text: str):
    for parse in (int, date.fromisoformat, datetime.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    from pyspark.sql import SparkSession

    from tallyhouse import jobs

    names = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_"))
    parser = argparse.ArgumentParser(prog="tallyhouse", description="Run a tallyhouse job over a folder of raw tables.")
    parser.add_argument("job", choices=names)
    parser.add_argument("source_folder")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--out", help="write the result as parquet here (mode errorifexists)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"tallyhouse-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.source_folder, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
