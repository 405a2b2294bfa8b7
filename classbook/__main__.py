"""Run one job on a folder of tables: ``python -m classbook <job> <tables_dir> [options]``.

The result is shown (``--show N``) or written as Parquet to a new folder
(``--out PATH``). ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from classbook.plans.registry import jobs
from classbook.session import build_session


def _param(text: str) -> tuple[str, object]:
    """``name=value``; integers become ints, true/false become booleans, the rest stays text."""
    name, _, value = text.partition("=")
    if value.lower() in ("true", "false"):
        return name, value.lower() == "true"
    try:
        return name, int(value)
    except ValueError:
        return name, value


def main(argv=None) -> int:
    """Parse the command line, run one job and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m classbook", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master, such as local[8]; default: from spark-submit")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter such as as_of=2025-06-18 or account_id=1 (repeatable)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(available))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    params = dict(_param(p) for p in args.param)
    spark = build_session(args.master)
    result = available[args.job](spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
