"""Supplier analytics on Spark. Paths may be on any file system that the cluster can reach."""

import argparse
import importlib
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.delivery import Delivery, read_validated_parquet_feeds
from tallyhouse.jobs.ingest import ingest_folder
from tallyhouse.jobs.quarantine import load_with_quarantine
from tallyhouse.jobs.refresh import refresh
from tallyhouse.jobs.restatement import restate, vendor_changes
from tallyhouse.reports import figures, packs
from tallyhouse.session import build_session
from tallyhouse.sources.csv_files import CsvError, read_csv
from tallyhouse.sources.curated import VENDOR_SUMMARY
from tallyhouse.sources.feeds import (
    BOOKING_DATE_COLUMNS,
    FEED_COLUMNS,
    FeedError,
    FeedFormat,
    Feeds,
    read_feed,
    read_feed_stream,
)
from tallyhouse.sources.publication import Publication
from tallyhouse.streaming import controls, scorecard, totals

QUERY_PACKAGES = (
    "plans",
    "reports",
    "audits",
    "sourcing",
    "inventory",
    "sketches",
    "models",
    "jobs",
)

PACKS = {
    "dashboard": packs.export_dashboard,
    "management": packs.export_management_reports,
    "portfolio": packs.export_portfolio_review,
    "ranking": packs.export_ranking_review,
}


# Each streaming job and its input feeds, in argument order. Dated feeds are read as streams; the others are static.
STREAMS = {
    "sales_totals": (totals.start_sales_totals, ["retail_sales"]),
    "weekly_lead_time": (totals.start_weekly_lead_time, ["purchases"]),
    "stock_levels": (
        totals.start_stock_levels,
        ["begin_inventory", "purchases", "retail_sales"],
    ),
    "overprice_alerts": (
        controls.start_overprice_alerts,
        ["purchases", "purchase_prices"],
    ),
    "invoice_match": (controls.start_invoice_match, ["purchases", "vendor_invoice"]),
    "repeated_invoices": (controls.start_invoice_screening, ["vendor_invoice"]),
    "vendor_scorecard": (
        lambda *feeds, **kwargs: scorecard.start_vendor_scorecard(
            Feeds(*feeds), **kwargs
        ),
        FEED_COLUMNS,
    ),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run directly on a folder of Parquet feeds, keyed by name."""
    modules = [
        importlib.import_module(f"tallyhouse.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        options.run(options)
    except (CsvError, FeedError, FileExistsError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _validate(options: argparse.Namespace) -> None:
    """Validate that a CSV delivery contains all six feeds with their required columns."""
    delivery = _build_delivery(options)
    delivery.report().show(truncate=False)
    delivery.check()


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild and publish the six curated tables."""
    refresh(
        _load_feeds(options), options.output, options.namespace, on_written=_announce
    )


def _restate(options: argparse.Namespace) -> None:
    """Republish the curated tables without the withdrawn lines, and export the changes per vendor."""
    spark = build_session()
    previous = Publication.latest(spark, options.output)
    feeds = _load_feeds(options)
    withdrawn = read_csv(spark, options.withdrawn).selectExpr(
        "Feed", "bigint(LineSeq) AS LineSeq"
    )
    restated = restate(feeds, withdrawn, options.output, options.namespace)
    changes = {
        f"restatement_{restated.version}": vendor_changes(
            previous, restated, feeds, withdrawn
        )
    }
    _print_output_paths(packs.deliver(changes, options.output), options.output)


def _quarantine(options: argparse.Namespace) -> None:
    """Load the valid records of a CSV and quarantine the malformed ones."""
    for name, df in (
        load_with_quarantine(build_session(), options.csv, options.output)
        ._asdict()
        .items()
    ):
        _announce(f"{df.count()} {name}", f"{options.output}/{name}")


def _dashboard(options: argparse.Namespace) -> None:
    """Export the KPIs and both overview panels using only a vendor summary CSV."""
    _print_output_paths(
        packs.export_dashboard_from_csv(build_session(), options.csv, options.output),
        options.output,
    )


def _report(options: argparse.Namespace) -> None:
    """Export a pack of reports or chart datasets from the published tables, as CSV."""
    publication = Publication.latest(build_session(), options.published)
    _print_output_paths(
        PACKS[options.pack](publication, options.output), options.output
    )


def _kpis(options: argparse.Namespace) -> None:
    """Print the six KPIs of the published vendor summary as JSON."""
    summary = Publication.latest(build_session(), options.published).read(
        VENDOR_SUMMARY
    )
    print(json.dumps(figures.portfolio_kpis(summary).first().asDict()))


def _ingest(options: argparse.Namespace) -> None:
    """Load every CSV in a folder into a SQL table named after it."""
    for table in ingest_folder(
        build_session(), options.folder, options.namespace, options.storage
    ):
        print(f"{options.namespace}.{table}")


def _query(options: argparse.Namespace) -> None:
    """Run one analysis on a folder of Parquet feeds."""
    result = discover_queries()[options.name](build_session(), options.feeds)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in FEEDS/<feed>/."""
    spark = build_session()
    start_job, feed_names = STREAMS[options.job]
    feeds = [
        (read_feed_stream if name in BOOKING_DATE_COLUMNS else read_feed)(
            spark, options.feeds, name
        )
        for name in feed_names
    ]
    start_job(
        *feeds, folder=options.output, interval=options.interval
    ).awaitTermination()


def _list(_options: argparse.Namespace) -> None:
    """List the analyses that `query` can run."""
    sys.stdout.write(
        "".join(
            f"{name}: {function.__doc__}\n"
            for name, function in discover_queries().items()
        )
    )


def _announce(name: str, path: str) -> None:
    # Tables finish in parallel, so use a single write per line to avoid interleaved output.
    sys.stdout.write(f"{name}: {path}\n")


def _print_output_paths(datasets: packs.Datasets, folder: str) -> None:
    for name in datasets:
        _announce(name, f"{folder}/{name}.csv")


def _build_delivery(options: argparse.Namespace) -> Delivery:
    feed_format = FeedFormat(
        options.number_lines, options.text_ids, options.date_format
    )
    return Delivery(build_session(), options.feeds, feed_format)


def _load_feeds(options: argparse.Namespace) -> Feeds:
    return (
        read_validated_parquet_feeds(build_session(), options.feeds)
        if options.parquet
        else _build_delivery(options).feeds()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    feed_args = argparse.ArgumentParser(add_help=False)
    feed_args.add_argument("feeds", help="folder with the six feeds")
    feed_args.add_argument(
        "--number-lines",
        action="store_true",
        help="derive a missing LineSeq from record order",
    )
    feed_args.add_argument(
        "--text-ids",
        action="store_true",
        help="keep vendor, brand and order ids as text",
    )
    feed_args.add_argument(
        "--date-format", help="pattern of the CSV dates, e.g. 'M/d/yyyy[ HH:mm:ss]'"
    )
    publish_args = argparse.ArgumentParser(add_help=False, parents=[feed_args])
    publish_args.add_argument("output", help="folder to publish in")
    publish_args.add_argument(
        "--namespace", help="also publish as SQL tables of this namespace"
    )
    publish_args.add_argument(
        "--parquet", action="store_true", help="the feeds are Parquet, not CSV"
    )
    curated_input_args = argparse.ArgumentParser(add_help=False)
    curated_input_args.add_argument("published", help="output folder of a refresh")
    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument("csv", help="CSV file or folder of parts")
    csv_args.add_argument("output", help="folder to deliver in")

    add_command("validate", _validate, feed_args)
    add_command("refresh", _refresh, publish_args)
    add_command("restate", _restate, publish_args).add_argument(
        "withdrawn", help="CSV with the lines' Feed and LineSeq"
    )
    add_command("quarantine", _quarantine, csv_args)
    add_command("dashboard", _dashboard, csv_args)

    report_parser = add_command("report", _report, curated_input_args)
    report_parser.add_argument("pack", choices=PACKS)
    report_parser.add_argument("output", help="folder to deliver in")

    add_command("kpis", _kpis, curated_input_args)

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("folder", help="folder of CSV files")
    ingest_parser.add_argument("namespace", help="SQL namespace of the tables")
    ingest_parser.add_argument("storage", help="folder for the tables' files")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the `list` command",
    )
    query_parser.add_argument("feeds", help="folder with the six feeds as Parquet")
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, a preview is shown",
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "feeds",
        help="folder with a subfolder per arriving feed, and static feeds as Parquet",
    )
    stream_parser.add_argument(
        "output", help="folder for the job's checkpoint and tables"
    )
    stream_parser.add_argument(
        "--interval",
        help="keep running, e.g. '5 minutes'; without it, catch up and stop",
    )

    add_command("list", _list)
    return parser
