"""Command line: run the periodic refresh or one job over a folder of staged tables.

    spark-submit --py-files roteiro.zip -m roteiro refresh --tables <dir> --out <dir> --year 2023 --month 7
    python -m roteiro land --archives <dir> --out <dir>
    python -m roteiro report --archives <dir> --out <dir> --year 2024 --month 1
    python -m roteiro job top_countries --tables <dir> --out <dir>

``refresh`` runs the whole period (newest files, input check, staging, fact, publishing,
typed load, reports) and prints its step summary. ``land`` takes downloaded ZIP archives into
staged tables, from which ``refresh`` can start; ``--root`` then names the archives' folder.
``report`` takes archives all the way to one fact and both reports on it. ``job`` runs one named
job and writes its result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from roteiro.plans import (archive_reports, archives, deliveries, fact, learning, payments, quality, refresh, reports, routes,
                           staging, texts, trips)
from roteiro.session import configure, discard_work
from roteiro.sources.archives import read_archives

JOBS = {
    "travel_fact": fact.travel_fact,
    "travel_fact_normalized_keys": fact.travel_fact_normalized_keys,
    "travel_fact_fill_within_trip": fact.travel_fact_fill_within_trip,
    "period_fact": deliveries.period_fact,
    "archive_fact": archives.archive_fact,
    "top_countries": reports.top_countries,
    "trips_by_agency": reports.trips_by_agency,
    "urgent_share": trips.urgent_share,
    "traveller_activity": trips.traveller_activity,
    "trip_durations": trips.trip_durations,
    "trip_cost_totals": trips.trip_cost_totals,
    "ticket_lead_time": trips.ticket_lead_time,
    "trip_chains": trips.trip_chains,
    "agency_payment_totals": payments.agency_payment_totals,
    "spend_rollup": payments.spend_rollup,
    "payment_reconciliation": payments.payment_reconciliation,
    "feed_quality_report": quality.feed_quality_report,
    "duplicate_report": quality.duplicate_report,
    "missing_inputs": deliveries.missing_inputs,
    "route_fares": routes.route_fares,
    "fare_outliers": routes.fare_outliers,
    "route_components": routes.route_components,
    "feed_upsert": staging.feed_upsert,
    "purpose_near_duplicates": texts.purpose_near_duplicates,
    "urgent_trip_classifier": learning.urgent_trip_classifier,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roteiro")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="run one delivery period end to end")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--year", type=int, required=True)
    run.add_argument("--month", type=int, required=True)
    run.add_argument("--root", default="portal", help="first folder of the delivered paths")
    land = sub.add_parser("land", help="take a folder of ZIP archives into staged tables")
    land.add_argument("--archives", required=True)
    land.add_argument("--out", required=True)
    report = sub.add_parser("report", help="take a folder of ZIP archives to the fact and both reports")
    report.add_argument("--archives", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--year", type=int, required=True)
    report.add_argument("--month", type=int, required=True)
    one = sub.add_parser("job", help="run one job and write its result as Parquet")
    one.add_argument("name", choices=sorted(JOBS))
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"roteiro-{args.command}").getOrCreate())
    if args.command == "refresh":
        refresh.run_period(spark, args.tables, args.out, args.year, args.month, args.root).show(truncate=False)
    elif args.command == "land":
        archives.stage_archives(read_archives(spark, args.archives), args.out)
    elif args.command == "report":
        archive_reports.report_archives(read_archives(spark, args.archives), args.out, args.year, args.month).show(truncate=False)
    else:
        JOBS[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    discard_work(spark)


if __name__ == "__main__":
    main()
