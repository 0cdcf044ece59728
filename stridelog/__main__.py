"""Command line for the three batch jobs (works with spark-submit too).

    python -m stridelog year-report   --data DIR --out DIR [--as-of YYYY-MM-DD] [--store DIR]
    python -m stridelog career-report --data DIR --out DIR [--store DIR]
    python -m stridelog refresh       --data DIR --snapshots DIR [--table DIR] [--store DIR]

``--data`` is a folder with one parquet table per input.  The year and
career reports write the clean table, the quarantined rows and one table per
panel under ``--out``.  The refresh validates every athlete's landed feed and
replaces the snapshot file of each athlete whose feed is usable under
``--snapshots`` (and, with ``--table``, upserts the activities table there).
With ``--store``, it also keeps all snapshots as one table in that folder, which
the next refresh takes known calories from and the reports read.
"""

from __future__ import annotations

import argparse
import datetime as dt

from .plans import dashboards, refresh
from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stridelog")
    sub = parser.add_subparsers(dest="job", required=True)
    year = sub.add_parser("year-report")
    year.add_argument("--data", required=True)
    year.add_argument("--out", required=True)
    year.add_argument("--as-of", type=dt.date.fromisoformat)
    career = sub.add_parser("career-report")
    career.add_argument("--data", required=True)
    career.add_argument("--out", required=True)
    ref = sub.add_parser("refresh")
    ref.add_argument("--data", required=True)
    ref.add_argument("--snapshots", required=True)
    ref.add_argument("--table")
    for job in (year, career, ref):
        job.add_argument("--store")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.job == "year-report":
        dashboards.year_report(spark, args.data, out_root=args.out, as_of=args.as_of, snapshots=args.store)
    elif args.job == "career-report":
        dashboards.career_report(spark, args.data, out_root=args.out, snapshots=args.store)
    else:
        written = refresh.write_snapshot(spark, args.data, args.snapshots)
        print(f"snapshot rows now on disk: {written.count()}")
        if args.table:
            refresh.merge_snapshot(spark, args.data, args.table)
        if args.store:
            refresh.refresh_store(spark, args.data, args.store)


if __name__ == "__main__":
    main()
