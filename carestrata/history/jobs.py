"""Jobs that process the load history of the feeds in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.feeds import MEDICARE, PROVIDER, READMISSION
from carestrata.history import corrections, providers, spillover
from carestrata.plans import repairs, run, silver
from carestrata.plans.dataset import Dataset, Source
from carestrata.plans.incremental import MergedSilver
from carestrata.sources.inline import create_inline_table
from carestrata.sources.lakehouse import Lakehouse
from carestrata.sources.scratch import materialize, stage_for_shuffle
from carestrata.streaming.ingest import BronzeLoader, import_history
from carestrata.streaming.replay import create_landing_zone_from_archive

LATE_FROM = datetime(2020, 1, 1, tzinfo=UTC)
LATE_UNTIL = datetime(2023, 1, 1, tzinfo=UTC)
FIRST_BUILD = datetime(2021, 1, 1, tzinfo=UTC)
DEFAULT_AS_OF = datetime(2022, 1, 1, tzinfo=UTC)
FAULTY_FROM = datetime(2023, 1, 1, tzinfo=UTC)
FAULTY_UNTIL = datetime(2023, 4, 1, tzinfo=UTC)


def silver_refresh_after_delivery(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Ingest the archived readmission files into the bronze history, rebuild silver and report the changes."""
    lake = Lakehouse.scratch(spark)
    data = Dataset(spark, data_dir)
    landing_zone = create_landing_zone_from_archive(
        data.archive.filter(F.col("feed") == READMISSION.name), dated=True
    )
    loader = BronzeLoader(
        lake.bronze, landing_zone, READMISSION.name, READMISSION.sources
    )
    import_history(loader.table, data.bronze(READMISSION))
    before = silver.rebuild(lake.silver, READMISSION, loader.table.read())
    after = silver.rebuild(lake.silver, READMISSION, loader.run())
    return corrections.with_change_columns(before, after, READMISSION).select(
        READMISSION.hash_column,
        *READMISSION.key,
        "number_of_discharges",
        "number_of_readmissions",
        "excess_readmission_ratio",
        F.col("previous.excess_readmission_ratio").alias("previous_ratio"),
        "change_type",
    )


def silver_readmission_upsert(
    spark: SparkSession,
    data_dir: Source,
    late_from: datetime = LATE_FROM,
    late_until: datetime = LATE_UNTIL,
) -> DataFrame:
    """Upsert three batches into silver readmissions. The batch for the middle years arrives late and is replayed."""
    bronze = Dataset(spark, data_dir).bronze(READMISSION)
    loaded_at = F.col("load_timestamp")
    batch_filters = {
        1: loaded_at < late_from,
        2: loaded_at >= late_until,
        3: (loaded_at >= late_from) & (loaded_at < late_until),
    }
    silver_table = MergedSilver(Lakehouse.scratch(spark).silver, READMISSION)
    for batch_id in (1, 2, 3, 3):
        silver_table.merge(bronze.filter(batch_filters[batch_id]), batch_id)
    return silver_table.read("inserted_batch", "winning_batch")


def rescued_column_backfill(
    spark: SparkSession,
    data_dir: Source,
    column: str = "peer_group",
    target: Lakehouse | None = None,
) -> DataFrame:
    """Promote a rescued readmission field to a bronze column, backfill it and load the archived files."""
    lake = target or Lakehouse.scratch(spark)
    data = Dataset(spark, data_dir)
    feed = READMISSION
    import_history(run.declare_history_table(lake, feed), data.bronze(feed))
    repairs.promote_column(lake, feed, column)
    run.load_bronze(
        lake,
        create_landing_zone_from_archive(
            data.archive.filter(F.col("feed") == feed.name)
        ),
        [feed],
    )
    output_columns = dict.fromkeys(
        ["facility_id", "measure_name", "start_date", "end_date", column, "source_data"]
    )
    return (
        run.declare_history_table(lake, feed)
        .read()
        .select(*output_columns, F.isnotnull("rescued_data").alias("is_rescued"))
    )


def withdraw_bad_deliveries(
    spark: SparkSession,
    data_dir: Source,
    files: Sequence[str] | None = None,
    loaded_from: datetime = FAULTY_FROM,
    loaded_until: datetime = FAULTY_UNTIL,
    target: Lakehouse | None = None,
) -> DataFrame:
    """Roll back readmission files from silver and report the impact. Defaults to all files loaded in the time range."""
    lake = target or Lakehouse.scratch(spark)
    feed = READMISSION
    loaded_at = F.col("load_timestamp")
    table = run.declare_history_table(lake, feed)
    import_history(table, Dataset(spark, data_dir).bronze(feed))
    before = stage_for_shuffle(
        silver.get_current_rows(
            silver.exclude_withdrawn_files(lake.silver, feed, table.read()),
            feed,
            packed=True,
        )
    )
    silver.write_table(lake.silver, feed, before)
    if files is None:
        bad_files = (
            table.read()
            .filter((loaded_at >= loaded_from) & (loaded_at < loaded_until))
            .select("source_data")
        )
    else:
        bad_files = create_inline_table(spark, zip(files), "source_data string")
    return corrections.classify_withdrawal_outcomes(
        before, repairs.withdraw_files(lake, feed, bad_files, before)
    )


def stable_provider_keys(
    spark: SparkSession, data_dir: Source, first_build: datetime = FIRST_BUILD
) -> DataFrame:
    """Build silver providers as of `first_build`, then rebuild in full to show that surrogate keys are stable."""
    bronze = Dataset(spark, data_dir).bronze(PROVIDER)
    layer = Lakehouse.scratch(spark).silver
    initial = silver.rebuild(
        layer,
        PROVIDER,
        bronze.filter(F.col("load_timestamp") < first_build),
        stable_keys=True,
    )
    rebuilt = silver.rebuild(layer, PROVIDER, bronze, stable_keys=True)
    initial_keys = initial.select(
        PROVIDER.hash_column, F.col("provider_sk").alias("first_sk")
    )
    return rebuilt.join(initial_keys, PROVIDER.hash_column, "left").select(
        PROVIDER.hash_column,
        "provider_number",
        F.isnull("first_sk").alias("is_new"),
        "first_sk",
        "provider_sk",
    )


def silver_medicare_as_of(
    spark: SparkSession, data_dir: Source, moment: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of the spending table, flagging rows that have since been restated."""
    return corrections.compare_spending_snapshots(
        Dataset(spark, data_dir).bronze(MEDICARE), moment
    )


def readmission_restatements(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return every correction that a later load made to a published ratio or count."""
    return corrections.find_restatements(Dataset(spark, data_dir).bronze(READMISSION))


def result_arrival_lags(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Report the lag in months from period end to first load, with cumulative completeness per year."""
    return corrections.compute_arrival_lags(
        Dataset(spark, data_dir).bronze(READMISSION)
    )


def provider_history(
    spark: SparkSession, data_dir: Source, target: Lakehouse | None = None
) -> DataFrame:
    """Write the provider history as an SCD Type 2 table: one row per version, with its validity period."""
    versions = providers.build_version_history(
        Dataset(spark, data_dir).bronze(PROVIDER)
    )
    return (target or Lakehouse.scratch(spark)).silver.replace(
        "provider_history", versions
    )


def readmission_provider_as_of(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Join each result to the provider attributes known as of the end of its reporting period."""
    data = Dataset(spark, data_dir)
    return providers.join_attributes_as_of(
        data.readmissions,
        materialize(providers.build_version_history(data.bronze(PROVIDER))),
    )


def hospital_closures(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Summarize hospital closures and beds lost by year and rural status."""
    return providers.summarize_closures(
        _load_closed_hospitals(Dataset(spark, data_dir))
    )


def closure_spillover(
    spark: SparkSession, data_dir: Source, years: int = 2
) -> DataFrame:
    """Estimate changes in county readmissions and ER visits after a hospital closure, relative to counties without one."""
    data = Dataset(spark, data_dir)
    return spillover.estimate_closure_effects(
        _load_closed_hospitals(data), data.county_years, data.providers, years
    )


def stale_providers(
    spark: SparkSession, data_dir: Source, tolerated_days: int = 730
) -> DataFrame:
    """Find providers still marked active that have not appeared in an extract within `tolerated_days`."""
    return providers.find_stale_providers(
        Dataset(spark, data_dir).bronze(PROVIDER), tolerated_days
    )


def provider_identity_groups(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Group provider numbers that belong to the same site across number and name changes."""
    return providers.resolve_identity_groups(Dataset(spark, data_dir).bronze(PROVIDER))


def _load_closed_hospitals(data: Dataset) -> DataFrame:
    return providers.find_closed_hospitals(
        materialize(providers.build_version_history(data.bronze(PROVIDER))),
        data.providers,
    )
