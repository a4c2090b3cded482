"""Run one job from the command line.

    python -m cardrecon <job> <folder> [--out PATH] [--format csv|json|parquet] [--master local[*]]

Without ``--out`` the first rows are printed; with it the whole result is written (CSV with a
header row).  ``python -m cardrecon --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from cardrecon import jobs
from cardrecon.session import build_session
from cardrecon.sources.export import export_report


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cardrecon", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="csv", choices=["csv", "json", "parquet"])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=8)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    spark = build_session(args.master, args.shuffle_partitions)
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        export_report(df, args.out, fmt=args.format)
    else:
        df.show(50, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
