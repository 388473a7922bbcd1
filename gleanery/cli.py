"""Command-line interface. Each job is a subcommand whose arguments are derived from its function signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gleanery.plans.companies import queries as company_queries
from gleanery.plans.companies.crawl import crawl_directory
from gleanery.plans.companies.directory import Export, export_directory
from gleanery.plans.documents import queries as document_queries
from gleanery.plans.documents.commands import (
    CommandResult,
    Conditions,
    aggregate_documents,
    find_documents,
)
from gleanery.plans.documents.inserts import insert_documents, insert_payload
from gleanery.plans.documents.merges import merge_aggregate
from gleanery.plans.movies import queries as movie_queries
from gleanery.plans.movies.crawl import load_crawled_documents, load_crawled_movies
from gleanery.plans.movies.exports import (
    compact_movies,
    export_movies_csv,
    export_movies_json,
)
from gleanery.plans.prices import queries as price_queries
from gleanery.plans.prices.jobs import (
    clean_price_rows,
    collect_price_rows,
    merge_price_history,
    run_price_history_etl,
)
from gleanery.plans.quotes import queries as quote_queries
from gleanery.plans.quotes.history import load_quote_history
from gleanery.plans.quotes.live_market import refresh_live_market, refresh_on_schedule
from gleanery.plans.quotes.monitoring import audit_market_runs
from gleanery.plans.quotes.staged_files import (
    append_staged_files,
    gather_quote_files,
    upsert_staged_files,
)
from gleanery.plans.quotes.timeline import store_quote_versions
from gleanery.plans.quotes.trading_days import store_daily_bars
from gleanery.plans.runs import queries as run_queries
from gleanery.plans.runs.table import (
    delete_failed_runs,
    delete_run,
    record_successful_runs,
)
from gleanery.plans.web import queries as web_queries
from gleanery.plans.web.fetching import (
    capture_market_pages,
    crawl_movie_lists,
    fetch_frontier,
)
from gleanery.plans.web.links import store_frontier
from gleanery.session import build_session
from gleanery.sources.hourly import compact_hours
from gleanery.sources.http import Client
from gleanery.streaming import queries as stream_queries
from gleanery.streaming.alerts import raise_price_alerts
from gleanery.streaming.bars import maintain_hourly_bars
from gleanery.streaming.market_hours import pass_market_hours
from gleanery.streaming.market_pages import archive_quotes, poll_live_market
from gleanery.streaming.sessions import track_polling_sessions

_QUERY_MODULES = (
    quote_queries,
    price_queries,
    web_queries,
    movie_queries,
    company_queries,
    document_queries,
    run_queries,
    stream_queries,
)
QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame | None:
    """Run a predefined query on a data folder, and show the result or write it to a new Parquet folder."""
    if name not in QUERIES:
        raise ValueError(f"unknown query {name!r}; see query --help")
    result = QUERIES[name](spark, data_dir)
    return result.write.parquet(output_path) if output_path else result


JOBS = (
    query,
    capture_market_pages,
    refresh_live_market,
    refresh_on_schedule,
    load_quote_history,
    audit_market_runs,
    gather_quote_files,
    upsert_staged_files,
    append_staged_files,
    store_daily_bars,
    store_quote_versions,
    run_price_history_etl,
    collect_price_rows,
    clean_price_rows,
    merge_price_history,
    crawl_movie_lists,
    store_frontier,
    fetch_frontier,
    load_crawled_movies,
    load_crawled_documents,
    compact_movies,
    export_movies_csv,
    export_movies_json,
    crawl_directory,
    export_directory,
    insert_payload,
    insert_documents,
    find_documents,
    aggregate_documents,
    merge_aggregate,
    record_successful_runs,
    delete_run,
    delete_failed_runs,
    poll_live_market,
    archive_quotes,
    pass_market_hours,
    maintain_hourly_bars,
    raise_price_alerts,
    track_polling_sessions,
    compact_hours,
)


class _AddCondition(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        field, comparison, raw_value = values
        try:
            value = json.loads(raw_value)
        except ValueError:
            raise argparse.ArgumentError(
                self, f"not a JSON value: {raw_value}"
            ) from None
        setattr(
            namespace,
            self.dest,
            [*getattr(namespace, self.dest), (field, comparison, value)],
        )


# argparse settings by parameter annotation. Arguments of any other type are passed as strings.
_ARGUMENT_TYPES = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    list[str]: {"nargs": "+"},
    Conditions: {
        "action": _AddCondition,
        "nargs": 3,
        "metavar": ("FIELD", "COMPARISON", "VALUE"),
        "help": "repeat it for several conditions; the value is JSON, such as 1 or '\"Drama\"'",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Parameters with defaults become options; the rest are positional."""
    parser = argparse.ArgumentParser(
        prog="gleanery", description="Spark jobs over captured web pages."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=job)
        _add_job_arguments(subparser, job)
    return parser


def _format_query_list() -> str:
    return "queries:\n" + "\n".join(
        f"  {name:26} {inspect.getdoc(function)}" for name, function in QUERIES.items()
    )


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        settings = _ARGUMENT_TYPES.get(parameter.annotation, {})
        if parameter.annotation is Client:
            subparser.add_argument(
                "--user-agent",
                action="append",
                required=True,
                help="repeat it to rotate several",
            )
            subparser.add_argument(
                "--pause-seconds",
                type=float,
                default=1.0,
                help="before each request (default: 1)",
            )
        elif parameter.default is not parameter.empty:
            settings = {"help": "default: %(default)s", **settings}
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=parameter.default, **settings
            )
        elif parameter.annotation is not SparkSession:
            subparser.add_argument(name, **settings)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected subcommand and print its result, or await termination of a streaming query."""
    args = vars(build_parser().parse_args(argv))
    if "user_agent" in args:
        args["client"] = Client(
            args.pop("user_agent"), pause_seconds=args.pop("pause_seconds")
        )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gleanery").setLevel(logging.INFO)

    result = args.pop("run")(spark or build_session(), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, CommandResult | Export):
        result.rows.show(truncate=80)
    elif isinstance(result, DataFrame):
        result.show(truncate=80)
    elif result is not None:
        print(result)
