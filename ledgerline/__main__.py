"""Run one job from the command line.

    spark-submit --py-files ledgerline.zip ledgerline/__main__.py JOB DATA_FOLDER [--output PATH]
    python -m ledgerline daily_fraud_rollup /data/lake --output /data/out/daily

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (replacing what is there).
"""

from __future__ import annotations

import argparse
import inspect

from ledgerline import jobs
from ledgerline.session import build_session


def available_jobs() -> dict:
    """Job name -> function, for every ``(spark, data_folder)`` job."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and params[:2] == ["spark", "root"] and fn.__module__ == jobs.__name__:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run a ledgerline job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_folder", help="folder holding the tables as Parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = build_session()
    result = known[args.job](spark, args.data_folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
