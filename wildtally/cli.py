"""Command-line interface. See ``python -m wildtally --help``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from wildtally.catalog import jobs
from wildtally.functions.dates import today
from wildtally.plans.ingest.exports import ingest_occurrence_exports
from wildtally.plans.ingest.study_areas import ingest_boundary_files
from wildtally.plans.ingest.workbooks import (
    TraitWorkbooks,
    ingest_nest_workbooks,
    ingest_trait_workbooks,
)
from wildtally.plans.reports.per_area import publish_study_area_reports
from wildtally.plans.reports.publish import REPORTS, publish_report
from wildtally.plans.reports.suite import publish_report_suite
from wildtally.schema import InputError
from wildtally.session import build_session
from wildtally.sinks.tables import store
from wildtally.sources.csv_pieces import ENCODINGS
from wildtally.sources.tables import Lookups
from wildtally.streaming.exports import ExportIngestStream

LOADERS = {
    "exports": ingest_occurrence_exports,
    "traits": ingest_trait_workbooks,
    "nests": ingest_nest_workbooks,
    "boundaries": ingest_boundary_files,
}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="wildtally", description="Wildlife sighting analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that run on a data folder")

    job = subparsers.add_parser("run", help="run one job on a data folder")
    job.add_argument("name", choices=jobs(), metavar="JOB")
    report = subparsers.add_parser(
        "report", help="make one standard report from sighting CSV or Parquet"
    )
    report.add_argument("name", choices=REPORTS)
    suite = subparsers.add_parser(
        "suite", help="make all standard reports from a folder of CSV downloads"
    )
    areas = subparsers.add_parser(
        "areas",
        help="make all standard reports for each study area, from a Parquet table",
    )
    areas.add_argument(
        "--boundaries", required=True, help="a KML file, or a folder of them"
    )
    load = subparsers.add_parser("load", help="load a folder of raw files into a table")
    load.add_argument("name", choices=LOADERS)
    watch = subparsers.add_parser(
        "watch", help="keep loading CSV downloads as they land in a folder"
    )
    watch.add_argument(
        "--every",
        help="an interval such as '1 minute'; by default, stop when nothing is waiting",
    )

    for subparser in (job, report, suite, areas, load, watch):
        subparser.add_argument(
            "--input", required=True, help="the file or folder to read"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder to write into"
        )
    for subparser in (job, report, suite, areas):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="the day that 'the past six months' end on",
        )
    for subparser in (job, report, suite):
        help_text = "a format such as DD/MM/YYYY for dates that are not ISO 8601; may be given several times"
        subparser.add_argument(
            "--date-format",
            action="append",
            default=[],
            dest="date_formats",
            help=help_text,
        )
    for subparser in (report, suite, areas):
        subparser.add_argument(
            "--workbook",
            help="an XLSX file with the bird traits and nests, or a folder of them",
        )
        subparser.add_argument(
            "--lookups",
            help="a data folder with species lists, statuses and bird traits",
        )
    for subparser in (report, suite, watch):
        subparser.add_argument("--encoding", choices=ENCODINGS, help="of the CSV input")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    match args.command:
        case "run":
            job = jobs()[args.name]
            cli_kwargs = {
                "output_dir": args.output,
                "as_of": args.as_of,
                "date_formats": args.date_formats,
            }
            job_kwargs = {
                name: cli_kwargs[name]
                for name in inspect.signature(job).parameters
                if cli_kwargs.get(name)
            }
            store(
                job(spark, args.input, **job_kwargs),
                f"{args.output}/results/{args.name}",
            ).show()
        case "report":
            report_args = (
                _load_lookups(spark, args),
                args.as_of,
                args.encoding,
                args.date_formats,
            )
            publish_report(spark, args.name, args.input, args.output, *report_args)
        case "suite":
            lookups = Lookups(spark, args.lookups)
            encoding = args.encoding or "utf-8"
            report_args = (
                args.as_of or today(),
                lookups,
                encoding,
                args.workbook,
                args.date_formats,
            )
            publish_report_suite(spark, args.input, args.output, *report_args).show()
        case "areas":
            sightings_df = spark.read.parquet(args.input)
            report_args = args.as_of or today(), _load_lookups(spark, args)
            publish_study_area_reports(
                sightings_df, args.boundaries, args.output, *report_args
            ).show()
        case "load":
            LOADERS[args.name](spark, args.input, args.output).show()
        case "watch":
            stream = ExportIngestStream(
                spark, args.output, args.input, args.encoding or "utf-8"
            )
            stream.start(every=args.every).awaitTermination()
            stream.read().groupBy("outcome").count().show()


def _load_lookups(spark: SparkSession, args: argparse.Namespace) -> Lookups:
    lookups = Lookups(spark, args.lookups)
    if not args.workbook:
        return lookups
    workbooks = TraitWorkbooks(spark, args.workbook)
    workbooks.quarantine(args.output)
    return workbooks.added_to(lookups)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    if args.command == "jobs":
        print(
            "\n".join(
                f"{name:32} {inspect.getdoc(job)}" for name, job in jobs().items()
            )
        )
        return
    try:
        run(build_session(), args)
    except InputError as exc:
        raise SystemExit(str(exc)) from None
