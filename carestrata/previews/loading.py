"""Jobs that preview ingestion and table writes by loading archived files into scratch layers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.feeds import MEDICARE, PROVIDER, READMISSION, Feed
from carestrata.functions.delimited import first_line, header_names, split_fields
from carestrata.plans import run, silver
from carestrata.plans.dataset import Dataset, Source, union_feeds
from carestrata.sources.lakehouse import Lakehouse
from carestrata.sources.landing import LandingZone
from carestrata.sources.scratch import materialize
from carestrata.sources.tables import AppendTable
from carestrata.streaming.ingest import (
    BronzeLoader,
    declare_bronze_table,
    import_history,
)
from carestrata.streaming.jobs import SECOND_WAVE
from carestrata.streaming.replay import create_landing_zone_from_archive


def normalize_headers(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List each raw header name in the archived files with its normalized column name and frequency."""
    line = first_line(F.col("content"))
    name_pairs = F.arrays_zip(
        split_fields(line).alias("header"), header_names(line).alias("column_name")
    )
    headers_df = Dataset(spark, data_dir).archive.select("feed", F.inline(name_pairs))
    return headers_df.groupBy("feed", "header", "column_name").agg(
        F.count("*").alias("times_sent")
    )


def ingest_csv_strings(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Read the archived provider files as string columns without touching any table."""
    return _dry_run(Dataset(spark, data_dir), PROVIDER).select(
        *PROVIDER.sources, "source_data"
    )


def ingest_rescued_rows(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the archived readmission rows that would be loaded with rescued data."""
    df = _dry_run(Dataset(spark, data_dir), READMISSION)
    return df.dropna(subset="rescued_data").select(
        "source_data", "facility_id", "measure_name", "rescued_data"
    )


def ingest_schema_drift(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Load the archived spending files and return the log comparing each header with the fixed schema."""
    loader = _create_loader(
        _land_feed_archive(Dataset(spark, data_dir), MEDICARE), MEDICARE
    )
    loader.run()
    return loader.file_log.read().drop(
        "load_timestamp", "file_path", AppendTable.BATCH_COLUMN
    )


def ingest_lineage(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Backfill the archived provider files and count bronze rows by file, feed and load timestamp."""
    bronze = _create_loader(
        _land_feed_archive(Dataset(spark, data_dir), PROVIDER, dated=True), PROVIDER
    ).run()
    return bronze.groupBy("source_data", "source_code", "load_timestamp").agg(
        F.count("*").alias("raw_rows")
    )


def ingest_incremental(
    spark: SparkSession, data_dir: Source, second_wave: datetime = SECOND_WAVE
) -> DataFrame:
    """Load the archived readmission files in two incremental runs and count rows by file and batch."""
    files_df = Dataset(spark, data_dir).archive.filter(
        F.col("feed") == READMISSION.name
    )
    is_before_cutoff = F.col("arrived_at") < second_wave
    loader = _create_loader(
        create_landing_zone_from_archive(files_df.filter(is_before_cutoff)), READMISSION
    )
    loader.run()
    loader.zone.unpack(files_df.filter(~is_before_cutoff))
    return (
        loader.run()
        .groupBy("source_data", AppendTable.BATCH_COLUMN)
        .agg(F.count("*").alias("raw_rows"))
    )


def ingest_rerun_idempotent(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count bronze rows per spending file after an initial load and after a rerun on the same directory."""
    loader = _create_loader(
        _land_feed_archive(Dataset(spark, data_dir), MEDICARE), MEDICARE
    )
    initial_df = materialize(
        loader.run().groupBy("source_data").agg(F.count("*").alias("rows_after_load"))
    )
    rerun_df = (
        loader.run().groupBy("source_data").agg(F.count("*").alias("rows_after_rerun"))
    )
    return initial_df.join(rerun_df, "source_data", "full")


def table_declared_schema(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Load all archived files and list each declared bronze column with its non-null count."""
    lake = Lakehouse.scratch(spark)
    run.set_up_lakehouse(lake)
    run.load_bronze(
        lake, create_landing_zone_from_archive(Dataset(spark, data_dir).archive)
    )
    return union_feeds(
        lambda feed: declare_bronze_table(
            lake.bronze, feed.name, feed.sources
        ).describe(),
        label="table_name",
    )


def table_full_refresh(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Append the archived provider files to the bronze history and return the fully refreshed silver table."""
    lake = Lakehouse.scratch(spark)
    data = Dataset(spark, data_dir)
    loader = BronzeLoader(
        lake.bronze,
        _land_feed_archive(data, PROVIDER, dated=True),
        PROVIDER.name,
        PROVIDER.sources,
    )
    import_history(loader.table, data.bronze(PROVIDER))
    run.build_silver(lake, [PROVIDER])
    loader.run()
    run.build_silver(lake, [PROVIDER])
    return (
        silver.declare_table(lake.silver, PROVIDER)
        .read()
        .select(PROVIDER.hash_column, *PROVIDER.types)
    )


def _land_feed_archive(
    data: Dataset, feed: Feed, *, dated: bool = False
) -> LandingZone:
    return create_landing_zone_from_archive(
        data.archive.filter(F.col("feed") == feed.name), dated=dated
    )


def _create_loader(zone: LandingZone, feed: Feed) -> BronzeLoader:
    return BronzeLoader(
        Lakehouse.scratch(zone.root.spark).bronze, zone, feed.name, feed.sources
    )


def _dry_run(data: Dataset, feed: Feed) -> DataFrame:
    return _land_feed_archive(data, feed).read(feed.name, feed.sources)
