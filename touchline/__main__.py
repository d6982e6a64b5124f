"""Command line: load capture files into a tweet store, and run reports over a folder of tables.

    python -m touchline load /data/capture --tables /data/tables
    python -m touchline list
    python -m touchline run hashtag_share --tables /data/tables --out /data/out/hashtag_share

The session comes from the environment (``spark-submit`` settings); the shared folder
for intermediate tables is ``spark.checkpoint.dir``.
"""

import argparse
import inspect
import sys

from touchline.operators.curate import curate_tweets
from touchline.plans import reports
from touchline.plans.tables import tweet_store_path
from touchline.sources.capture import read_capture_folder
from touchline.sources.store import append_store


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")
    )


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="touchline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and write it as Parquet")
    run.add_argument("report", choices=report_names())
    run.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    load = sub.add_parser("load", help="add the tweets of a folder of capture files to the tweet store")
    load.add_argument("folder", help="folder holding the *.json capture files")
    load.add_argument("--tables", required=True, help="folder of tables that holds the store")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return 0

    from touchline.session import build_session

    if args.command == "load":
        spark = build_session("touchline-load")
        append_store(curate_tweets(read_capture_folder(spark, args.folder)), tweet_store_path(args.tables))
        return 0

    spark = build_session(f"touchline-{args.report}")
    result = getattr(reports, args.report)(spark, args.tables)
    result.write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
