"""Command line: publish a CSV drop folder, load a message log into a star, report.

    python -m starloom publish DROP_FOLDER LOG_ROOT [--strict]
    python -m starloom load LOG_PATH STAR_ROOT [--full-reload]
    python -m starloom stream LOG_FOLDER STAR_ROOT CHECKPOINT [--max-files N]
    python -m starloom follow DROP_FOLDER LOG_ROOT STAR_ROOT
    python -m starloom report STAR_ROOT

Each command runs on the session that ``spark-submit`` or the environment
provides (``--master`` picks a local one); intermediate tables go below the
session's checkpoint folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _session(master: str | None) -> SparkSession:
    from starloom.session import builder
    if master:
        return builder(master).getOrCreate()
    return (SparkSession.builder.config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.adaptive.enabled", "true").getOrCreate())


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom")
    parser.add_argument("--master", help="run on this master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("publish", help="publish the CSV exports of a drop folder as a new log run")
    p.add_argument("drop_folder"), p.add_argument("log_root")
    p.add_argument("--strict", action="store_true", help="fail instead of withholding records with bad numbers")
    p = sub.add_parser("load", help="load a landed log (or the newest publish run) into a star")
    p.add_argument("log_path"), p.add_argument("star_root")
    p.add_argument("--full-reload", action="store_true", help="empty the six tables first")
    p = sub.add_parser("stream", help="drain a folder of log files into a star through a stream")
    p.add_argument("log_folder"), p.add_argument("star_root"), p.add_argument("checkpoint")
    p.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    p = sub.add_parser("follow", help="publish exports as they arrive and keep a star current from them, until stopped")
    p.add_argument("drop_folder"), p.add_argument("log_root"), p.add_argument("star_root")
    p = sub.add_parser("report", help="row counts of the six stored tables")
    p.add_argument("star_root")
    args = parser.parse_args(argv)

    spark = _session(args.master)
    from starloom.plans import csv, load, stream
    from starloom.sinks import fs
    from starloom.sinks.store import StarStore
    from starloom.sources.landing import read_drop_folder, read_drop_folder_stream
    from starloom.sources.topic import read_log, read_log_stream
    from starloom.streaming.live import LiveLoad

    if args.command == "publish":
        folder = fs.qualified(spark, args.drop_folder)
        run = csv.publish_files(spark, read_drop_folder(spark, folder), args.log_root, folder, quarantine=not args.strict)
        print(f"published {run.published} messages to {run.log}; {run.withheld} records withheld, their cells listed in {run.rejects}")
    elif args.command == "follow":
        folder = fs.qualified(spark, args.drop_folder)
        LiveLoad(StarStore(spark, args.star_root), args.log_root, folder).start(read_drop_folder_stream(spark, folder)).run_on()
    elif args.command == "load":
        store = StarStore(spark, args.star_root)
        runs = fs.partition_values(spark, args.log_path, "run")
        log = csv.read_published_log(spark, args.log_path) if runs else read_log(spark, args.log_path)
        report = load.full_reload(store, log) if args.full_reload else load.load_log(store, log)
        report.show(truncate=False)
    elif args.command == "stream":
        store = StarStore(spark, args.star_root)
        stream.stream_into(store, read_log_stream(spark, args.log_folder, max_files_per_trigger=args.max_files),
                           args.checkpoint).show(truncate=False)
    else:
        StarStore(spark, args.star_root).report().show(truncate=False)


if __name__ == "__main__":
    main()
