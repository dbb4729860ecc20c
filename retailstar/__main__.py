"""Command line: run one job over a folder of raw tables.

    python -m retailstar top_categories /data/raw [--out /data/out/top_categories] [--master local[8]]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. Under ``spark-submit`` the session comes from the submit settings.
"""

from __future__ import annotations

import argparse
import inspect

from retailstar import jobs
from retailstar.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="retailstar", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("raw", help="folder holding one Parquet file per raw table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master when not run under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    result = getattr(jobs, args.job)(spark, args.raw)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
