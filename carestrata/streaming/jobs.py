"""Jobs that run the streams over a data folder, from empty scratch layers to the final tables.

Archived files are landed again; bronze tables are replayed in three deliveries, with the stream stopped and
resumed between them.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.feeds import FEEDS, MEDICARE, PROVIDER, READMISSION, Feed
from carestrata.plans.dataset import Dataset, Source, union_feeds
from carestrata.plans.incremental import MergedSilver
from carestrata.plans.run import run_concurrently
from carestrata.sources.lakehouse import Lakehouse
from carestrata.sources.scratch import materialize
from carestrata.sources.tables import AppendTable
from carestrata.streaming.alerts import ExcessAlerts
from carestrata.streaming.current import ConditionTotals, start_merging
from carestrata.streaming.ingest import BronzeLoader
from carestrata.streaming.monitor import LoadMonitor
from carestrata.streaming.replay import (
    NUM_BATCHES,
    Replay,
    create_landing_zone_from_archive,
)

SECOND_WAVE = datetime(2026, 4, 1, tzinfo=UTC)


class PlannedStop(Exception):
    """Breaks off a load on purpose."""


def bronze_readmission(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Load the archived readmission files into bronze, then run again, which adds nothing."""
    return _load_twice(spark, data_dir, READMISSION)


def bronze_provider(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Load the archived provider files into bronze, then run again, which adds nothing."""
    return _load_twice(spark, data_dir, PROVIDER)


def bronze_medicare(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Load the archived spending files into bronze, then run again, which adds nothing."""
    return _load_twice(spark, data_dir, MEDICARE)


def bronze_restart_after_stop(
    spark: SparkSession, data_dir: Source, second_wave: datetime = SECOND_WAVE
) -> DataFrame:
    """Rehearse a recovery: break off all loads, resume them, land later files, and count each file's rows."""
    archive = Dataset(spark, data_dir).archive
    files = archive.withColumn(
        "wave", F.when(F.col("arrived_at") < second_wave, 1).otherwise(2)
    )
    zone = create_landing_zone_from_archive(files.filter("wave = 1"))
    layer = Lakehouse.scratch(spark).bronze
    loaders = {
        feed: BronzeLoader(layer, zone, feed.name, feed.sources) for feed in FEEDS
    }

    def counts(total: str, rescued: str) -> DataFrame:
        rows = union_feeds(
            lambda feed: loaders[feed]
            .table.read()
            .select("source_data", "rescued_data")
        )
        per_file = rows.groupBy(F.col("source_data").alias("file_name"))
        return per_file.agg(
            F.count("*").alias(total), F.count("rescued_data").alias(rescued)
        )

    run_concurrently(
        spark, [partial(_break_off_and_resume, loader) for loader in loaders.values()]
    )
    after_restart = materialize(counts("rows_after_restart", "rescued_after_restart"))
    zone.unpack(files.filter("wave = 2"))
    for _ in range(2):
        run_concurrently(spark, [loader.run for loader in loaders.values()])
    return (
        files.join(after_restart, "file_name", "left")
        .join(counts("rows_at_end", "rescued_rows"), "file_name", "left")
        .select(
            "file_name",
            "feed",
            "wave",
            "rows_after_restart",
            "rows_at_end",
            "rescued_rows",
        )
        .fillna(0)
    )


def stream_silver_provider(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Keep silver providers current from bronze rows that arrive in any order."""
    replay = Replay(Dataset(spark, data_dir).bronze(PROVIDER))
    providers = MergedSilver(Lakehouse.scratch(spark).silver, PROVIDER)
    for delivery in range(NUM_BATCHES):
        replay.deliver(delivery)
        start_merging(replay.stream, providers).awaitTermination()
    return providers.read("rows_seen")


def stream_condition_totals(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Keep totals per year and condition current, taking back the figures that corrections replace."""
    replay = Replay(Dataset(spark, data_dir).bronze(READMISSION))
    totals = ConditionTotals(Lakehouse.scratch(spark))
    for delivery in range(NUM_BATCHES):
        replay.deliver(delivery)
        totals.start(replay.stream).awaitTermination()
    return totals.read()


def stream_load_monitor(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Watch all three bronze streams by load day: volume, rescued rows and rows without an identifier."""
    data = Dataset(spark, data_dir)
    replays = run_concurrently(
        spark, [partial(Replay, data.bronze(feed)) for feed in FEEDS]
    )
    streams = {feed: replay.stream for feed, replay in zip(FEEDS, replays, strict=True)}
    monitor = LoadMonitor(Lakehouse.scratch(spark).gold, streams)
    for delivery in range(NUM_BATCHES):
        for replay in replays:
            replay.deliver(delivery)
        monitor.start().awaitTermination()
    return monitor.table.read()


def stream_excess_alerts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Raise one alert for each high excess ratio that a rural hospital reports."""
    data = Dataset(spark, data_dir)
    replay = Replay(data.bronze(READMISSION))
    alerts = ExcessAlerts(Lakehouse.scratch(spark).gold, data.providers)
    for delivery in range(NUM_BATCHES):
        replay.deliver(delivery)
        alerts.start(replay.stream).awaitTermination()
    return alerts.read()


def _load_twice(spark: SparkSession, data_dir: Source, feed: Feed) -> DataFrame:
    zone = create_landing_zone_from_archive(
        Dataset(spark, data_dir).archive.filter(F.col("feed") == feed.name)
    )
    loader = BronzeLoader(
        Lakehouse.scratch(spark).bronze, zone, feed.name, feed.sources
    )
    loader.run()
    return (
        loader.run()
        .drop(AppendTable.BATCH_COLUMN)
        .withColumn("is_rescued", F.isnotnull("rescued_data"))
    )


def _break_off_and_resume(loader: BronzeLoader) -> None:
    """Stop after one file, at the most delicate moment: it is stored, but the stream hasn't recorded that yet."""

    def stop(batch_id: int) -> None:
        raise PlannedStop(f"{loader.feed} load stopped in batch {batch_id}")

    try:
        loader.start(files_per_batch=1, after_batch=stop).awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
    loader.run()
