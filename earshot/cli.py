"""The command line: ``python -m earshot <command> ...``, or the same through ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from earshot import schemas
from earshot.operators.browsing import Filters
from earshot.plans import deliveries, erasure, exports, intake, listing, runs
from earshot.plans.panels import PANEL_NAMES, Panels
from earshot.queries.catalog import discover_queries
from earshot.session import build_session
from earshot.sources.inputs import Inputs
from earshot.sources.store import Store
from earshot.streaming.jobs import JOBS, start_job

EXPORTS = (
    "reviews",
    "reviews-json",
    "filtered",
    "campaigns",
    "voice",
    "tables",
    "archive",
    "dashboard",
)


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    outcome = options.command(build_session(), options)
    if outcome is not None:
        print(json.dumps(outcome, indent=2))


def run(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Run all stages, or the named ones, from an input folder into a store."""
    inputs, store = _create_inputs_and_store(spark, options)
    run_date = (
        options.run_date
        or (options.resume and runs.recorded_run_date(store))
        or date.today()
    )
    return runs.run(
        inputs,
        store,
        run_date,
        options.stages,
        options.resume,
        options.set_phrases,
        options.allow_repeats,
    )


def deliver(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Merge a later delivery into a store, score it, and refresh campaign metrics and voice tables."""
    inputs, store = _create_inputs_and_store(spark, options)
    updates = inputs.table(options.table, schemas.RAW_REVIEWS)
    return {
        "applied": deliveries.take_in_delivery(
            store, updates, options.name, options.run_date, inputs
        )
    }


def index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sort and index a copy of the stored reviews, so that filters and searches read little of them."""
    listing.build_listing(Store(spark, options.store))


def erase(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Erase customers from a store, and list the earlier versions that must be removed to finish that."""
    inputs, store = _create_inputs_and_store(spark, options)
    requests = inputs.table(options.table, schemas.ERASURE_REQUESTS)
    return erasure.erase_customers(
        store, requests, runs.recorded_run_date(store) or date.today(), inputs
    )._asdict()


def validate(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Split raw reviews into accepted and quarantined rows, and count the violations."""
    inputs = Inputs(spark, options.input)
    return intake.validate(
        Store(spark, options.store), inputs.raw_reviews, inputs.campaigns
    )


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the feed's new messages to a store, as typed raw reviews or as rejects."""
    intake.ingest_feed(
        Store(spark, options.store), Inputs(spark, options.input).review_feed
    )


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a stored table current from a streaming input."""
    inputs, store = _create_inputs_and_store(spark, options)
    start_job(
        options.job, inputs, store, options.run_date, options.interval
    ).awaitTermination()


def export(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Publish stored tables as CSV or JSON."""
    store = Store(spark, options.store)
    folder = options.output
    match options.kind:
        case "reviews":
            edition = exports.write_reviews_csv(store.read("cleaned_reviews"), folder)
        case "reviews-json":
            edition = exports.write_reviews_json(store.read("cleaned_reviews"), folder)
        case "filtered":
            edition = exports.write_filtered_reviews_csv(
                store.read("cleaned_reviews"), _filters(options), folder
            )
        case "campaigns":
            edition = exports.write_campaigns_csv(store.read("campaigns"), folder)
        case "voice":
            edition = exports.write_voice_csv(store, folder)
        case "tables" | "archive":
            edition = exports.write_tables_csv(
                store, folder, gzip=options.kind == "archive"
            )
        case _:
            edition = exports.write_dashboard_bundle(store, folder)
    return {"edition": edition.path, "sections": list(edition.sections)}


def show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a panel of the dashboard from a store."""
    products = Inputs(spark, options.input).products if options.input else None
    view = options.term, options.page, options.focal, products, options.cursor
    panels = Panels(Store(spark, options.store), _filters(options), *view)
    panel = getattr(panels, options.panel)()
    panel.show(options.rows, truncate=False if "cursor" in panel.columns else 60)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one query from the raw tables, and show its first rows or write all of them as Parquet."""
    result = discover_queries()[options.name](spark, options.input)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _create_inputs_and_store(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Inputs, Store]:
    return Inputs(spark, options.input, fill_gaps=options.starter_pack), Store(
        spark, options.store
    )


def _filters(options: argparse.Namespace) -> Filters:
    return Filters(
        **{field.name: getattr(options, field.name) for field in fields(Filters)}
    )


def _add_filter_arguments(parser: argparse.ArgumentParser) -> None:
    for field in fields(Filters):
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=int if field.name == "rating" else str,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="earshot", description="Review and campaign analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "input": {"required": True, "help": "folder of input tables and word lists"},
        "store": {"required": True, "help": "folder of stored tables"},
        "run-date": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "given to undated reviews",
        },
        "starter-pack": {
            "action": "store_true",
            "help": "use the built-in list for any word list that is missing",
        },
    }

    def add(command, *common: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for name in common:
            sub.add_argument(f"--{name}", **shared[name])
        return sub

    sub = add(run, "input", "store", "run-date", "starter-pack")
    sub.set_defaults(run_date=None)
    sub.add_argument(
        "--stages", nargs="+", choices=runs.FULL_RUN, default=runs.FULL_RUN
    )
    sub.add_argument(
        "--etl",
        dest="stages",
        action="store_const",
        const=runs.ETL_RUN,
        help="skip text work",
    )
    sub.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    sub.add_argument(
        "--set-phrases",
        action="store_true",
        help="score the phrases of set_phrases as a whole",
    )
    sub.add_argument(
        "--allow-repeats",
        action="store_true",
        help="go on if an aspect keyword or stop word is repeated",
    )

    sub = add(deliver, "input", "store", "run-date", "starter-pack")
    sub.add_argument(
        "name", help="identifies the delivery, so that it is applied only once"
    )
    sub.add_argument(
        "--table", default="review_updates", help="the input table that holds it"
    )

    sub = add(erase, "input", "store", "starter-pack")
    sub.add_argument(
        "--table",
        default="erasure_requests",
        help="the input table with a customer_name per request",
    )

    add(index, "store")
    add(validate, "input", "store")
    add(ingest, "input", "store")

    sub = add(stream, "input", "store", "run-date", "starter-pack")
    sub.add_argument("job", choices=JOBS)
    sub.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )

    sub = add(export, "store")
    sub.add_argument("kind", choices=EXPORTS)
    sub.add_argument(
        "--output", required=True, help="folder that receives a new edition"
    )
    _add_filter_arguments(sub)

    sub = add(show, "store")
    sub.add_argument("panel", choices=PANEL_NAMES)
    sub.add_argument("--term", default="", help="text to search for")
    sub.add_argument("--page", type=int, default=0)
    sub.add_argument(
        "--cursor",
        default="",
        help="of the row at which next_reviews or previous_reviews starts",
    )
    sub.add_argument(
        "--focal",
        default="",
        help="part of the names of the products that the monthly chart follows",
    )
    sub.add_argument(
        "--input",
        help="folder with the catalogue, whose brands the product chart leaves out",
    )
    sub.add_argument("--rows", type=int, default=100, help="how many rows to print")
    _add_filter_arguments(sub)

    sub = add(query, "input")
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "queries:\n" + "\n".join(
        f"  {name:28}{function.__doc__}"
        for name, function in discover_queries().items()
    )
    sub.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    sub.add_argument("--output", help="a new folder for the result")
    return parser
