"""Command-line entry points for the scheduled jobs.

    python -m tarmac.cli extract --tables DIR --out DIR --carrier DL
    python -m tarmac.cli clean   --extract DIR/DL_flights.csv --out DIR/DL_clean.csv
    python -m tarmac.cli fanout  --tables DIR --out DIR --carriers DL,AA,UA
    python -m tarmac.cli ingest  --landing DIR --table DIR --quarantine DIR --checkpoint DIR
    python -m tarmac.cli compare --tables DIR --carrier DL
    python -m tarmac.cli correlate --tables flights.csv --out DIR --carrier DL
    python -m tarmac.cli knn       --tables flights.csv --out DIR --carrier DL
    python -m tarmac.cli sweep     --tables flights.csv --out DIR --carrier DL

``--tables`` is a folder of Parquet tables or, if it ends with .csv, header CSV
files (a file, folder or pattern).  One task reads each of these files, as quoted
fields may hold line breaks.  Where none does, ``--one-line-rows`` before the command
lets Spark split large files among tasks.

``fanout`` and ``ingest`` are the daily jobs: the fan-out replaces exactly the
listed carriers' rows and prints the folder with theirs; the ingest processes the files landed since its last
run (its checkpoint remembers them) and stops.  Submit with ``spark-submit``
(or run with a local master for small data).
"""

from __future__ import annotations

import argparse
import sys

from tarmac.schema import DEFAULT_CARRIER, DEFAULT_FANOUT_CARRIERS
from tarmac.session import build_session

REPORT_COMMANDS = {"correlate": "correlation", "knn": "knn", "sweep": "polynomial"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarmac")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("extract", help="write one carrier's flights as a CSV folder")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--carrier", default=DEFAULT_CARRIER)

    p = sub.add_parser("clean", help="clean an extract folder into a new CSV folder")
    p.add_argument("--extract", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("fanout", help="daily: one CSV folder per listed carrier")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--carriers", default=",".join(DEFAULT_FANOUT_CARRIERS))

    p = sub.add_parser("ingest", help="daily: parse newly landed files into the typed table")
    p.add_argument("--landing", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--checkpoint", required=True)

    p = sub.add_parser("compare", help="print the KNN versus polynomial comparison of one carrier")
    p.add_argument("--tables", required=True)
    p.add_argument("--carrier", default=DEFAULT_CARRIER)

    for command, report in REPORT_COMMANDS.items():
        p = sub.add_parser(command, help=f"save the {report} report of one carrier")
        p.add_argument("--tables", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--carrier", default=DEFAULT_CARRIER)

    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--one-line-rows", action="store_true", help="CSV fields hold no line breaks, so large files can be split")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"tarmac-{args.command}")

    if args.command == "extract":
        from tarmac.plans.jobs import extract_carrier
        from tarmac.sources.csv_files import read_flight_files

        print(extract_carrier(read_flight_files(spark, args.tables, multiline=not args.one_line_rows), args.carrier, args.out))
    elif args.command == "clean":
        from tarmac.plans.jobs import clean_extract

        print(clean_extract(spark, args.extract, args.out))
    elif args.command == "fanout":
        from tarmac.plans.jobs import fanout_carriers
        from tarmac.sources.csv_files import read_flight_files

        print(fanout_carriers(read_flight_files(spark, args.tables, multiline=not args.one_line_rows), args.carriers.split(","), args.out))
    elif args.command == "ingest":
        from tarmac.streaming.landing import ingest

        ingest(spark, args.landing, args.table, args.quarantine, args.checkpoint)
    elif args.command == "compare":
        from tarmac.operators.stats import correlations
        from tarmac.plans.model_selection import compare_models
        from tarmac.plans.polynomial_models import keyed_flights
        from tarmac.sources.csv_files import read_flight_files

        keyed = keyed_flights(read_flight_files(spark, args.tables, multiline=not args.one_line_rows), args.carrier)
        correlations(keyed).select("feature", "r").show(truncate=False)
        compare_models(keyed).show(truncate=False)
    elif args.command in REPORT_COMMANDS:
        from tarmac.plans.carrier_reports import save_reports
        from tarmac.sources.csv_files import read_flight_files

        flights = read_flight_files(spark, args.tables, multiline=not args.one_line_rows)
        save_reports(flights, args.out, args.carrier, [REPORT_COMMANDS[args.command]]).show(truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
