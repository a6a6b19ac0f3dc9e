"""Command line: run the catalogue ETL or show a named report.

    python -m marquee etl DATA_DIR TARGET_ROOT [--mode overwrite]
    python -m marquee etl-files WIKI_JSON METADATA_CSV RATINGS_CSV TARGET_ROOT [--mode overwrite]
    python -m marquee report NAME DATA_DIR [--rows 20]
    python -m marquee list

``DATA_DIR`` holds ``wiki_records``, ``film_metadata`` and ``film_ratings``
as Parquet; ``TARGET_ROOT`` receives the ``movies``, ``ratings`` and
``movies_with_ratings`` tables.  Spark settings come from the usual
``spark-submit`` / ``spark-defaults.conf`` configuration.
"""

from __future__ import annotations

import argparse
import inspect

from marquee.queries import (loads, matching_reports, metadata_reports, ratings_reports,
                             wiki_reports, wiki_text)

_MODULES = [wiki_reports, wiki_text, metadata_reports, ratings_reports, matching_reports, loads]


def named_reports() -> dict:
    """Every named job or report: functions of ``(spark, data_dir)``."""
    return {name: fn for m in _MODULES for name, fn in inspect.getmembers(m, inspect.isfunction)
            if fn.__module__ == m.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="extract, transform and load the catalogue")
    etl.add_argument("data_dir")
    files = sub.add_parser("etl-files", help="the same from a JSON array and two CSV exports")
    for name in ("wiki_json", "metadata_csv", "ratings_csv"):
        files.add_argument(name)
    for command in (etl, files):
        command.add_argument("target_root")
        command.add_argument("--mode", default="errorifexists",
                             choices=["errorifexists", "append", "overwrite"])
    report = sub.add_parser("report", help="show one named report")
    report.add_argument("name")
    report.add_argument("data_dir")
    report.add_argument("--rows", type=int, default=20)
    sub.add_parser("list", help="list the named reports")
    args = parser.parse_args(argv)

    reports = named_reports()
    if args.command == "list":
        for name, fn in sorted(reports.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return

    from marquee.plans.etl import parquet_targets, report_frame, run_etl
    from marquee.queries.common import metadata, ratings, wiki
    from marquee.session import build_session
    from marquee.sources.files import read_json_array_records, read_metadata_csv, read_ratings_csv

    spark = build_session("marquee")
    if args.command == "report":
        reports[args.name](spark, args.data_dir).show(args.rows, truncate=False)
        return
    if args.command == "etl":
        sources = [read(spark, args.data_dir) for read in (wiki, metadata, ratings)]
    else:
        sources = [read_json_array_records(spark, args.wiki_json),
                   read_metadata_csv(spark, args.metadata_csv), read_ratings_csv(spark, args.ratings_csv)]
    loaded = run_etl(*sources, parquet_targets(args.target_root), mode=args.mode)
    report_frame(spark, loaded).show(truncate=False)


if __name__ == "__main__":
    main()
