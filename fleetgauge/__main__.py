"""Run a named report over a folder of tables and export it.

    python -m fleetgauge list
    python -m fleetgauge run miles_driven --tables <folder> --out <folder> \\
        --param start=2024-01-01 --param end=2024-12-31 --param code_from=0900 --param code_to=9999
"""

from __future__ import annotations

import argparse
import json
import sys

from fleetgauge.plans.catalog import REPORTS, bind, parameters


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetgauge", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and their parameters")
    run = sub.add_parser("run", help="run one report and export it")
    run.add_argument("report", choices=sorted(REPORTS))
    tables = run.add_mutually_exclusive_group(required=True)
    tables.add_argument("--tables", help="folder holding <table>.parquet for each table")
    tables.add_argument("--schema", help="catalog schema holding the tables, such as lake.fleet")
    run.add_argument("--out", required=True, help="folder to export the report to")
    run.add_argument("--format", default="csv", choices=["csv", "parquet"])
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(REPORTS):
            print(f"{name}: {', '.join(parameters(name)) or '(no parameters)'}")
        return 0
    from fleetgauge.session import build_session
    from fleetgauge.sinks.export import export_report
    from fleetgauge.sources import FleetTables

    values = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    source = FleetTables.in_schema(spark, args.schema) if args.schema else FleetTables(spark, args.tables)
    report = REPORTS[args.report](source, **bind(args.report, values))
    path, rows = export_report(report, args.out, args.format)
    print(json.dumps({"report": args.report, "format": args.format, "path": path, "rows": rows}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
