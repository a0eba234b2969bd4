"""Command line: list the jobs, run one over an input folder, or load a star from raw files.

    python -m tunestar list
    python -m tunestar run top_user_songs /data/music --show 10
    python -m tunestar run session_playlists /data/music --write /data/reports/playlists
    python -m tunestar explain top_user_songs /data/music
    python -m tunestar load lake /warehouse/lake --songs /delivered/song_data --log /delivered/log_data
    python -m tunestar load relational /warehouse/star --songs ... --log ... --users /data/music/known_users.parquet
    python -m tunestar load serving /warehouse/serving --events /delivered/event_data

A run uses the session configured by ``spark-submit`` or the environment; ``--write``
stores the result as Parquet instead of printing it.  A load reads every JSON or CSV file at any
depth and stops at a malformed line.
"""

import argparse
import sys

from pyspark.sql import SparkSession

from tunestar import schemas
from tunestar.jobs import JOBS
from tunestar.plans import lake, relational, serving, warehouse


def load(spark: SparkSession, args: argparse.Namespace) -> dict[str, int]:
    """Runs one load from raw files; the rows of each table."""
    if args.profile == "lake":
        return lake.load_from_files(spark, args.songs, args.log, args.out)
    if args.profile == "serving":
        return serving.load_from_files(spark, args.events, args.db or "serving", args.out)
    users = spark.read.schema(schemas.KNOWN_USERS).parquet(args.users) if args.users else spark.createDataFrame([], schemas.KNOWN_USERS)
    profile, more = (relational, {"batch": args.batch}) if args.profile == "relational" else (warehouse, {})
    return profile.load_from_files(spark, args.songs, args.log, users, args.db or args.profile, args.out, clean=args.clean, **more)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tunestar")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over an input folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("root", help="folder holding play_log, event_csv, song_catalog and known_users")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--write", help="write the result as Parquet to this folder instead of printing")
    explain = sub.add_parser("explain", help="print the formatted physical plan of a query job (load and stream jobs still write)")
    explain.add_argument("job", choices=sorted(JOBS))
    explain.add_argument("root", help="folder holding the input tables")
    raw = sub.add_parser("load", help="load a star from folders of raw files")
    raw.add_argument("profile", choices=["lake", "relational", "warehouse", "serving"])
    raw.add_argument("out", help="folder for the tables")
    raw.add_argument("--songs", help="folder of song records (JSON)")
    raw.add_argument("--log", help="folder of activity logs (JSON lines)")
    raw.add_argument("--events", help="folder of activity exports (CSV), for serving")
    raw.add_argument("--users", help="users table of earlier loads (Parquet), for relational and warehouse")
    raw.add_argument("--db", help="database of the tables; by default named like the profile")
    raw.add_argument("--clean", action="store_true", help="start with empty tables")
    raw.add_argument("--batch", help="name of this delivery; a stopped relational load of that name is completed")
    args = parser.parse_args(argv)
    needed = ["events"] if args.command == "load" and args.profile == "serving" else ["songs", "log"]
    if args.command == "load" and not all(getattr(args, n) for n in needed):
        parser.error(f"load {args.profile} needs " + " and ".join(f"--{n}" for n in needed))

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34} {doc[0] if doc else ''}")
        return 0

    if args.command == "load":
        spark = SparkSession.builder.appName(f"tunestar-load-{args.profile}").getOrCreate()
        for table, rows in load(spark, args).items():
            print(f"{table:20} {rows}")
        return 0

    spark = SparkSession.builder.appName(f"tunestar-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.root)
    if args.command == "explain":
        result.explain("formatted")
    elif args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
