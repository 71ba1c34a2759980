"""Command-line interface: ``python -m ledgerlake <job> <raw data directory> [options]``."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from ledgerlake.plans import (
    filings,
    fundamentals,
    ingest,
    learning,
    market,
    pages,
    prices,
    quality,
    ratios,
    refresh,
    screener,
    sectors,
    statements,
    streams,
    work_list,
)
from ledgerlake.session import build_session

JOB_MODULES = (
    refresh,
    sectors,
    work_list,
    statements,
    ratios,
    prices,
    screener,
    pages,
    ingest,
    filings,
    fundamentals,
    market,
    quality,
    learning,
    streams,
)


def _yes_or_no(text: str) -> bool:
    return bool(("no", "yes").index(text))


def _limit(text: str) -> int | None:
    return None if text == "none" else int(text)


# Job parameters exposed on the command line, mapped to (parse function, help text).
ARGUMENTS = {
    "data_dir": (str, "folder of the raw tables"),
    "output": (str, "warehouse folder to store tables in"),
    "source": (str, "folder to copy, or catalog:<name>"),
    "responses": (str, "folder of fetched response files"),
    "lake": (str, "folder of the lake"),
    "run_id": (str, "name of this refresh; give it again to resume"),
    "stop_after": (str, "last load to run: statements, ratios, prices or screener"),
    "schema": (str, "catalog schema to publish the tables in"),
    "sector": (str, "the only sector to work on"),
    "sectors": (lambda text: text.split(","), "sectors to load, separated by commas"),
    "all_others": (
        _yes_or_no,
        "yes to load all companies outside these sectors instead",
    ),
    "keep_stored": (
        _yes_or_no,
        "yes to keep other companies, merged documents and merged pages",
    ),
    "junk_labels": (_limit, "odd period labels above which a page is junk, or none"),
    "max_columns": (_limit, "most fields that get a column; by default all do"),
    "refreshable": (_yes_or_no, "yes to prepare for screener_refresh now"),
    "view": (str, "name of an ordered view"),
    "page_size": (int, "rows on a page"),
    "after": (json.loads, "sort values to continue after, as a JSON list"),
    "as_of": (datetime.date.fromisoformat, "last day of prices, as yyyy-MM-dd"),
    "since": (
        datetime.date.fromisoformat,
        "first screener run to merge, as yyyy-MM-dd",
    ),
    "peers": (int, "peers per company"),
    "clusters": (int, "number of clusters"),
    "factors": (int, "number of factors"),
    "bands": (int, "number of bands of past growth"),
}


def discover_jobs() -> dict[str, Callable]:
    """Return the job modules' public functions that take ``spark`` first, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def build_parser(
    jobs: Mapping[str, Callable], argument_specs: Mapping[str, tuple[Callable, str]]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job signature."""
    parser = argparse.ArgumentParser(
        prog="ledgerlake", description="Run a job or report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--save", help="new folder for the result; without it rows are shown"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in argument_specs:
                parse, help_text = argument_specs[parameter.name]
                is_required = parameter.default is parameter.empty
                flag = (
                    parameter.name
                    if is_required
                    else "--" + parameter.name.replace("_", "-")
                )
                command.add_argument(
                    flag, type=parse, help=help_text, default=argparse.SUPPRESS
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the warehouse jobs."""
    run_command(build_parser(discover_jobs(), ARGUMENTS), argv)


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Run the job selected on the command line, and save or show its result."""
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    save_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)
    result = job(build_session(), **arguments)
    if result is None:
        return
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()
