"""Command-line entry points for the batch jobs.

    python -m barflow.cli capture-history --messages PATH --out DIR
    python -m barflow.cli history --tables DIR --out DIR
    python -m barflow.cli archive (--folder DIR | --lines PATH) --root DIR [--prefix bars] [--quarantine DIR]
    python -m barflow.cli register --root DIR --database DB --name NAME [--prefix P] [--description TEXT]
    python -m barflow.cli download --messages PATH --out DIR

Input tables are Parquet; ``--tables`` is a folder holding ``<name>.parquet``.
"""

from __future__ import annotations

import argparse

from barflow.schemas import HISTORY_LINES, MESSAGES
from barflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barflow")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("capture-history", help="decode captured responses into one history CSV per request")
    p.add_argument("--messages", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("history", help="serve every history request from trades")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("archive", help="archive downloaded history files by month")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="downloaded or saved history CSV files")
    source.add_argument("--lines", help="a table of the files' text lines")
    p.add_argument("--root", required=True)
    p.add_argument("--prefix", default="bars")
    p.add_argument("--quarantine")
    p = sub.add_parser("register", help="register or refresh the archive as a catalog table")
    p.add_argument("--root", required=True)
    p.add_argument("--database", required=True)
    p.add_argument("--name", required=True)
    p.add_argument("--prefix", default="")
    p.add_argument("--description", default="")
    p = sub.add_parser("download", help="decode, archive by month and register, in order")
    p.add_argument("--messages", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session("barflow")
    if args.command == "capture-history":
        from barflow.plans.capture_jobs import save_capture_histories
        bars = save_capture_histories(spark, spark.read.schema(MESSAGES).parquet(args.messages), args.out)
        bars.groupBy("request_id").count().orderBy("request_id").show(50, truncate=False)
    elif args.command == "history":
        from barflow.plans.request_jobs import serve_history_requests
        serve_history_requests(spark, args.tables, args.out).groupBy("request_id").count().show(50)
    elif args.command == "archive":
        from barflow.plans.archive_jobs import archive_csv_folder, archive_history_files
        if args.folder:
            manifest = archive_csv_folder(spark, args.folder, args.root, args.prefix, args.quarantine)
        else:
            lines = spark.read.schema(HISTORY_LINES).parquet(args.lines)
            manifest = archive_history_files(spark, lines, args.root, args.prefix, args.quarantine)
        manifest.orderBy("year", "month").show(1000, truncate=False)
    elif args.command == "register":
        from barflow.sources.catalog import register_table
        register_table(spark, args.root, args.database, args.name, args.prefix, args.description).printSchema()
    elif args.command == "download":
        from barflow.plans.archive_jobs import download_history_to_catalog
        download_history_to_catalog(spark, spark.read.schema(MESSAGES).parquet(args.messages), args.out) \
            .groupBy("year", "month").count().orderBy("year", "month").show(1000)


if __name__ == "__main__":
    main()
