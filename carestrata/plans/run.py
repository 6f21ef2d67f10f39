"""The periodic pipeline run: set up the layers, ingest landed files, rebuild silver and publish gold.

Steps run sequentially and are idempotent, so an interrupted run can simply be restarted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from carestrata.feeds import FEEDS, MEDICARE, PROVIDER, READMISSION, Feed
from carestrata.plans import gold, silver
from carestrata.plans.incremental import MergedSilver
from carestrata.plans.keyed_tables import KEY_BUCKETS
from carestrata.plans.silver import YEAR
from carestrata.sources.lakehouse import Lakehouse
from carestrata.sources.landing import LandingZone
from carestrata.sources.tables import AppendTable
from carestrata.streaming.alerts import ExcessAlerts
from carestrata.streaming.current import ConditionTotals, start_merging
from carestrata.streaming.ingest import BronzeLoader, declare_bronze_table
from carestrata.streaming.monitor import LoadMonitor


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable]) -> list:
    """Run independent jobs concurrently, so small feeds can use the cores that a large feed leaves idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def set_up_lakehouse(lake: Lakehouse, feeds: Sequence[Feed] = FEEDS) -> None:
    """Create the databases and declare the silver tables if they don't exist."""
    lake.create()
    for feed in feeds:
        silver.declare_table(lake.silver, feed)


def declare_history_table(lake: Lakehouse, feed: Feed) -> AppendTable:
    return declare_bronze_table(lake.bronze, feed.name, _columns(feed))


def load_bronze(
    lake: Lakehouse, zone: LandingZone, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Append the files that have landed since the last load to the bronze tables."""
    loaders = [
        BronzeLoader(lake.bronze, zone, feed.name, _columns(feed), feed.folder)
        for feed in feeds
    ]
    run_concurrently(lake.spark, [loader.run for loader in loaders])


def build_silver(
    lake: Lakehouse, feeds: Sequence[Feed] = FEEDS, *, stable_keys: bool = False
) -> None:
    """Rebuild the silver tables from the full bronze history."""

    def rebuild(feed: Feed) -> None:
        history = declare_history_table(lake, feed).read()
        silver.rebuild(lake.silver, feed, history, stable_keys=stable_keys)

    run_concurrently(lake.spark, [partial(rebuild, feed) for feed in feeds])


def build_gold(lake: Lakehouse) -> DataFrame:
    """Overwrite the county and fact tables, and return the fact table."""
    readmissions, providers, medicare = (
        silver.declare_table(lake.silver, feed).read()
        for feed in (READMISSION, PROVIDER, MEDICARE)
    )
    counties = gold.county_table(gold.county_years(medicare), providers, readmissions)
    counties = lake.gold.replace("county_year", counties, YEAR)
    return lake.gold.replace(
        "readmission_fact",
        gold.readmission_fact(readmissions, providers, counties),
        YEAR,
    )


def build_dashboard(lake: Lakehouse, fact: DataFrame | None = None) -> None:
    """Overwrite the dashboard's scorecard and cube tables. Passing an up-to-date `fact` table avoids a join."""
    readmissions, providers = (
        silver.declare_table(lake.silver, feed).read()
        for feed in (READMISSION, PROVIDER)
    )
    lake.gold.replace(
        "hospital_scorecard", gold.build_hospital_scorecard(readmissions), YEAR
    )
    lake.gold.replace(
        "dashboard_cube",
        gold.build_dashboard_cube(
            fact or gold.build_hospital_results(readmissions, providers)
        ),
    )


def update_streaming_tables(lake: Lakehouse, buckets: int = KEY_BUCKETS) -> None:
    """Update the streaming tables with any unprocessed bronze batches.

    Alerts use the current silver provider table, so build that first. `buckets` applies only to new tables.
    Rows from withdrawn files are excluded from every stream except the load monitor's.
    """
    streams = {feed: declare_history_table(lake, feed).stream() for feed in FEEDS}
    active_rows = {
        feed: silver.exclude_withdrawn_files(lake.silver, feed, stream)
        for feed, stream in streams.items()
    }
    alerts = ExcessAlerts(
        lake.gold, silver.declare_table(lake.silver, PROVIDER).read(), buckets=buckets
    )
    queries = [
        LoadMonitor(lake.gold, streams).start(),
        alerts.start(active_rows[READMISSION]),
        ConditionTotals(lake, buckets).start(active_rows[READMISSION]),
        *(
            start_merging(active_rows[feed], MergedSilver(lake.silver, feed, buckets))
            for feed in (PROVIDER, MEDICARE)
        ),
    ]
    run_concurrently(lake.spark, [query.awaitTermination for query in queries])


def run_all(
    lake: Lakehouse, zone: LandingZone, *, stable_keys: bool = False
) -> DataFrame:
    """Process all feeds from the landing zone to the gold county and fact tables, and return the fact table."""
    set_up_lakehouse(lake)
    load_bronze(lake, zone)
    build_silver(lake, stable_keys=stable_keys)
    return build_gold(lake)


def _columns(feed: Feed) -> Sequence[str]:
    return feed.delivered_columns or feed.sources
