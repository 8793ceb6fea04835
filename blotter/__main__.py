"""Command line: ``python -m blotter clean|reports|deliveries DATA_DIR OUT_DIR``.

``clean`` writes the audit, statistics, quarantine and cleaned table of the records in DATA_DIR, or
in the CSV export named by ``--csv``. ``reports`` reads the cleaned table in OUT_DIR and writes every
report under OUT_DIR/reports. ``deliveries`` takes in all delivered lines that are new since its last
run, merges them into the cleaned table and restates the yearly borough counts.
"""

from __future__ import annotations

import argparse

from blotter.plans.runs import run_cleaning, run_deliveries, run_reports
from blotter.session import get_session
from blotter.sources.sinks import settle_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="blotter")
    parser.add_argument("command", choices=["clean", "reports", "deliveries"])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--csv", default=None, help="raw CSV export to clean instead of the complaints table")
    parser.add_argument("--one-line-records", action="store_true",
                        help="the export has no line breaks within values, so one large file can be read in parallel")
    args = parser.parse_args(argv)
    spark = get_session(args.master)
    if args.command == "clean":
        run_cleaning(spark, args.data_dir, args.out_dir, args.csv, line_breaks=not args.one_line_records)
    elif args.command == "deliveries":
        run_deliveries(spark, args.data_dir, args.out_dir)
    else:
        settle_table(spark, f"{args.out_dir}/cleaned_table")
        run_reports(spark, args.data_dir, f"{args.out_dir}/cleaned_table", f"{args.out_dir}/reports")


if __name__ == "__main__":
    main()
