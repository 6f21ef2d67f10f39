"""Command-line interface for running the lakehouse pipeline, repairs and individual jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from carestrata.feeds import FEEDS, Feed
from carestrata.jobs import JOBS
from carestrata.operators.constraints import ConstraintViolation
from carestrata.plans import repairs, run, side_tables
from carestrata.plans.dataset import Dataset
from carestrata.plans.keyed_tables import KEY_BUCKETS
from carestrata.session import build_session
from carestrata.sources.extracts import read_extract
from carestrata.sources.inline import create_inline_table
from carestrata.sources.lakehouse import LAYERS, Lakehouse
from carestrata.sources.landing import LandingZone
from carestrata.sources.storage import Location
from carestrata.streaming.replay import create_landing_zone_from_archive

log = logging.getLogger(__name__)

DEFAULT_STEPS = ("setup", *LAYERS)
# Exit code for a write rejected because of a constraint violation.
EXIT_REFUSED = 3


class _UsageError(Exception):
    """Raised when command-line options are missing, invalid or incompatible."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. If no SparkSession is given, one is created lazily."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    options.session = lambda: spark or build_session(options.master)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carestrata").setLevel(logging.INFO)
    try:
        options.command(options)
    except _UsageError as error:
        parser.error(str(error))
    except ConstraintViolation as violation:
        log.error("refused, and the stored table is as it was: %s", violation)
        return EXIT_REFUSED
    return 0


def build_lakehouse_arguments(lakehouse: Lakehouse) -> list[str]:
    """Return the command-line arguments for the lakehouse's layer roots and database prefix."""
    root_args = [
        f"--{name}-root={layer.root.path}"
        for name, layer in zip(LAYERS, lakehouse.layers, strict=True)
    ]
    return [*root_args, f"--prefix={lakehouse.bronze.database.removesuffix('bronze')}"]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carestrata", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of the environment"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=inspect.getdoc(handler))
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)

    job_parser = _add_lakehouse_arguments(
        _add_lakehouse_arguments(add_command("job", _run_job)), "into-"
    )
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument(
        "--data",
        help="a lakehouse root or a folder of Parquet extracts, in place of the layers' roots",
    )
    job_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    job_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )

    run_parser = _add_feed_arguments(
        _add_lakehouse_arguments(add_command("run", _run_steps))
    )
    run_parser.add_argument("--landing", help="holds one folder of CSV files per feed")
    run_parser.add_argument(
        "--archive",
        help="holds landing_files.parquet, whose files are loaded as of their arrival",
    )
    run_parser.add_argument(
        "--steps", nargs="+", choices=[*DEFAULT_STEPS, "streams", "side-tables"]
    )
    run_parser.add_argument(
        "--stable-keys",
        action="store_true",
        help="keep surrogate keys across refreshes",
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse to write silver if bronze has unreadable cells",
    )
    run_parser.add_argument(
        "--buckets",
        type=int,
        default=KEY_BUCKETS,
        help="hash ranges per year in new streamed tables",
    )

    _add_feed_arguments(
        _add_lakehouse_arguments(add_command("promote", _promote))
    ).add_argument("--column", required=True)
    _add_feed_arguments(
        _add_lakehouse_arguments(add_command("withdraw", _withdraw))
    ).add_argument("--files", nargs="+", required=True)
    _add_lakehouse_arguments(add_command("superseded", _list_superseded))
    return parser


def _add_lakehouse_arguments(
    parser: argparse.ArgumentParser, option_prefix: str = ""
) -> argparse.ArgumentParser:
    group = parser.add_argument_group(
        "the lakehouse that a job stores its tables in"
        if option_prefix
        else "the lakehouse"
    )
    group.add_argument(
        f"--{option_prefix}root", help="holds the folders bronze, silver and gold"
    )
    for layer in LAYERS:
        group.add_argument(
            f"--{option_prefix}{layer}-root", help=f"a separate root for {layer}"
        )
    group.add_argument(
        f"--{option_prefix}prefix",
        default="",
        help="goes in front of the database names",
    )
    return parser


def _add_feed_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--feeds", nargs="+", default=[], choices=[feed.name for feed in FEEDS]
    )
    parser.add_argument(
        "--feed-config",
        nargs="+",
        default=[],
        metavar="FILE",
        help="JSON settings of further feeds",
    )
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in JOBS.items():
        print(f"{name:34} {inspect.getdoc(job)}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a single job."""
    job = JOBS[options.name]
    parameters = _parse_job_parameters(job, options.set)
    if any(_resolve_layer_roots(options, "into_")):
        if "target" not in inspect.signature(job).parameters:
            raise _UsageError(f"{options.name} stores no lasting table; use --output")
        parameters["target"] = _build_lakehouse(options, "into_")
    source = options.data or _build_lakehouse(options)
    result = job(options.session(), source, **parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _run_steps(options: argparse.Namespace) -> None:
    """Run the pipeline steps that process landing files through the lakehouse layers."""
    custom_feeds_only = options.feed_config and not options.feeds
    steps = options.steps or [
        step for step in DEFAULT_STEPS if step != "gold" or not custom_feeds_only
    ]
    if "bronze" in steps and bool(options.landing) == bool(options.archive):
        raise _UsageError("the bronze step needs either --landing or --archive")
    lakehouse = _build_lakehouse(options)
    feeds = [
        replace(feed, strict=True) if options.strict else feed
        for feed in _resolve_feeds(options) or FEEDS
    ]
    if "setup" in steps:
        run.set_up_lakehouse(lakehouse, feeds)
    if "bronze" in steps:
        run.load_bronze(lakehouse, _resolve_landing_zone(options, feeds), feeds)
    if "silver" in steps:
        run.build_silver(lakehouse, feeds, stable_keys=options.stable_keys)
    if "gold" in steps:
        run.build_gold(lakehouse)
        run.build_dashboard(lakehouse)
    if "streams" in steps:
        run.update_streaming_tables(lakehouse, options.buckets)
    if "side-tables" in steps:
        side_tables.publish(Dataset(lakehouse.spark, lakehouse), lakehouse)


def _promote(options: argparse.Namespace) -> None:
    """Promote a rescued field to a bronze column and backfill existing rows."""
    repairs.promote_column(
        _build_lakehouse(options), _resolve_single_feed(options), options.column
    )


def _withdraw(options: argparse.Namespace) -> None:
    """Remove the given source files' records from silver."""
    files = create_inline_table(
        options.session(), zip(options.files), "file_name string"
    )
    repairs.withdraw_files(
        _build_lakehouse(options), _resolve_single_feed(options), files
    )


def _list_superseded(options: argparse.Namespace) -> None:
    """List directories that are no longer referenced by any table."""
    for folder in _build_lakehouse(options).superseded():
        print(folder.path)


def _parse_job_parameters(job: Callable, assignments: Sequence[str]) -> dict:
    """Parse PARAMETER=VALUE assignments, casting each value to the type of the parameter's default.

    Timestamps are ISO 8601 and default to UTC if no offset is given. Lists are comma-separated.
    """
    declared_params = inspect.signature(job).parameters.items()
    defaults = {
        name: p.default
        for name, p in declared_params
        if p.default is not p.empty and name != "target"
    }
    parameters = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise _UsageError(
                f"{job.__name__} has no parameter {name}; it has {sorted(defaults)}"
            )
        try:
            parameters[name] = _parse_parameter_value(defaults[name], text)
        except ValueError as error:
            raise _UsageError(f"{name}: {error}") from error
    return parameters


def _parse_parameter_value(default: object, text: str) -> object:
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(text)
        return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    return (
        [part for part in text.split(",") if part]
        if default is None
        else type(default)(text)
    )


def _resolve_layer_roots(
    options: argparse.Namespace, option_prefix: str
) -> list[str | None]:
    root = getattr(options, f"{option_prefix}root")
    return [
        getattr(options, f"{option_prefix}{layer}_root") or (root and f"{root}/{layer}")
        for layer in LAYERS
    ]


def _build_lakehouse(options: argparse.Namespace, option_prefix: str = "") -> Lakehouse:
    if not all(_resolve_layer_roots(options, option_prefix)):
        raise _UsageError("give the lakehouse's root, or a root for each layer")
    return Lakehouse.at(
        options.session(),
        *_resolve_layer_roots(options, option_prefix),
        prefix=getattr(options, f"{option_prefix}prefix"),
    )


def _resolve_feeds(options: argparse.Namespace) -> list[Feed]:
    feed_configs = (
        json.loads(Location(options.session(), path).read_text())
        for path in options.feed_config
    )
    return [
        *(feed for feed in FEEDS if feed.name in options.feeds),
        *map(Feed.from_config, feed_configs),
    ]


def _resolve_single_feed(options: argparse.Namespace) -> Feed:
    feeds = _resolve_feeds(options)
    if len(feeds) != 1:
        raise _UsageError("name exactly one feed, by --feeds or --feed-config")
    return feeds[0]


def _resolve_landing_zone(
    options: argparse.Namespace, feeds: Sequence[Feed]
) -> LandingZone:
    if options.landing:
        return LandingZone(Location(options.session(), options.landing))
    files = read_extract(options.session(), options.archive, "landing_files")
    return create_landing_zone_from_archive(
        files.filter(files["feed"].isin([feed.folder or feed.name for feed in feeds])),
        dated=True,
    )
