"""Command line: run one query over a folder of raw tables.

    python -m fundmarts <query> <source_dir> [--show N] [--out PATH]

Prints the first N rows (default 20), or writes the whole result as Parquet to
PATH. The daily refresh exits with status 1 when a data check finds violations;
its models are written and published all the same.
"""

from __future__ import annotations

import argparse
import sys

from .plans import queries as Q
from .plans.refresh import run_daily_refresh
from .session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fundmarts")
    parser.add_argument("query")
    parser.add_argument("source_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    run = getattr(Q, args.query, None)
    if run is None or not callable(run):
        parser.error(f"unknown query {args.query}")
    spark = build_session(master=args.master)
    try:
        violations = {}
        if run is Q.daily_full_refresh:
            daily = run_daily_refresh(spark, args.source_dir)
            df, violations = daily.row_counts, {check: n for check, n in daily.violations.items() if n}
        else:
            df = run(spark, args.source_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        if violations:
            print(f"data checks failed: {violations}", file=sys.stderr)
        return 1 if violations else 0
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
