"""Command line: ``python -m gristmill list`` or
``python -m gristmill run JOB DATA_DIR [--show N] [--parquet OUT] [--master URL]``."""

from __future__ import annotations

import argparse
import sys

from gristmill.jobs import all_jobs, run_job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gristmill")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--parquet", help="also write the result to this new Parquet folder")
    run.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in all_jobs().items():
            doc = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:34s} {doc}")
        return 0
    from gristmill.session import build_session

    spark = build_session(master=args.master)
    df = run_job(spark, args.job, args.data_dir)
    if args.parquet:
        df.write.mode("errorifexists").parquet(args.parquet)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
