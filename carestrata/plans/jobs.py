"""Jobs that build the silver and gold tables from a data directory, in a `target` lakehouse or in scratch layers."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.analytics import key_questions
from carestrata.feeds import FEEDS, MEDICARE, PROVIDER, READMISSION, Feed
from carestrata.feeds.provider import CASE_NORMALIZED_PROVIDER
from carestrata.operators.columns import with_audit_columns
from carestrata.plans import dimensions, gold, run, side_tables, silver
from carestrata.plans.dataset import Dataset, Source, union_feeds
from carestrata.plans.silver import YEAR
from carestrata.sources.lakehouse import Lakehouse, Layer
from carestrata.sources.scratch import materialize
from carestrata.streaming.ingest import import_history
from carestrata.streaming.replay import create_landing_zone_from_archive

FIRST_PUBLICATION = datetime(2025, 7, 1, tzinfo=UTC)


def setup_layers_and_tables(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Set up the layers, populate silver and rerun the setup; return each stored column with its completeness."""
    lake = Lakehouse.scratch(spark)
    dataset = Dataset(spark, data_dir)
    run.set_up_lakehouse(lake)
    run.run_concurrently(
        spark,
        [
            partial(silver.rebuild, lake.silver, feed, dataset.bronze(feed))
            for feed in FEEDS
        ],
    )
    run.set_up_lakehouse(lake)
    return union_feeds(
        lambda feed: silver.declare_table(lake.silver, feed).describe(),
        label="table_name",
    )


def landing_to_gold_run(
    spark: SparkSession, data_dir: Source, target: Lakehouse | None = None
) -> DataFrame:
    """Backfill empty layers from archived files using their arrival dates, and return the stored fact table."""
    zone = create_landing_zone_from_archive(
        Dataset(spark, data_dir).archive, dated=True
    )
    return run.run_all(target or Lakehouse.scratch(spark), zone)


def silver_readmission(
    spark: SparkSession, data_dir: Source, target: Lakehouse | None = None
) -> DataFrame:
    """Rebuild silver readmissions: the latest typed row per hospital, condition and period."""
    return _rebuild_silver(spark, data_dir, READMISSION, target)


def silver_provider(
    spark: SparkSession, data_dir: Source, target: Lakehouse | None = None
) -> DataFrame:
    """Rebuild silver providers: the latest typed row per provider number."""
    return _rebuild_silver(spark, data_dir, PROVIDER, target)


def silver_medicare(
    spark: SparkSession, data_dir: Source, target: Lakehouse | None = None
) -> DataFrame:
    """Rebuild silver spending: the latest typed row per year, geography name and age level."""
    return _rebuild_silver(spark, data_dir, MEDICARE, target)


def normalize_provider_case(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the current providers with codes in upper case and names in proper case."""
    return silver.get_current_rows(
        Dataset(spark, data_dir).bronze(PROVIDER), CASE_NORMALIZED_PROVIDER
    ).drop(*PROVIDER.lineage)


def configured_orders_feed(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the latest order per customer and status, using a feed defined entirely in a config file."""
    orders = Dataset(spark, data_dir).extract("orders")
    config = json.loads(
        resources.files("carestrata.feeds").joinpath("orders.json").read_text()
    )
    feed = Feed.from_config(config, orders.schema)
    return with_audit_columns(
        silver.get_current_rows(orders, feed), f"bronze.{feed.name}"
    )


def condition_dimension(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return every measure name in the bronze history, with its condition code and name."""
    return dimensions.build_condition_dimension(
        Dataset(spark, data_dir).bronze(READMISSION)
    )


def geography_dimension(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return every state and county code in the bronze history, with its latest complete name."""
    return dimensions.build_geography_dimension(
        Dataset(spark, data_dir).bronze(MEDICARE)
    )


def gold_readmission_fact(
    spark: SparkSession, data_dir: Source, target: Lakehouse | None = None
) -> DataFrame:
    """Write the fact table: each result with its provider's rural status and its county's Medicaid share."""
    return _get_gold_layer(spark, target).replace(
        "readmission_fact", Dataset(spark, data_dir, stored_gold=False).fact, YEAR
    )


def gold_county_year(
    spark: SparkSession, data_dir: Source, target: Lakehouse | None = None
) -> DataFrame:
    """Write the county table: population, spending, rural status and mean hospital ratio per county and year."""
    return _get_gold_layer(spark, target).replace(
        "county_year", Dataset(spark, data_dir, stored_gold=False).county_table, YEAR
    )


def gold_hospital_scorecard(
    spark: SparkSession, data_dir: Source, target: Lakehouse | None = None
) -> DataFrame:
    """Write the scorecard: each hospital's overall and per-condition ratios by year."""
    scorecard = Dataset(spark, data_dir, stored_gold=False).scorecard
    return _get_gold_layer(spark, target).replace("hospital_scorecard", scorecard, YEAR)


def gold_dashboard_cube(
    spark: SparkSession, data_dir: Source, target: Lakehouse | None = None
) -> DataFrame:
    """Write the dashboard cube: every subtotal over year, state, rural status and condition."""
    cube = gold.build_dashboard_cube(
        Dataset(spark, data_dir, stored_gold=False).results
    )
    return _get_gold_layer(spark, target).replace("dashboard_cube", cube)


def key_questions_report(
    spark: SparkSession, data_dir: Source, target: Lakehouse | None = None
) -> DataFrame:
    """Build the yearly key questions report from the stored gold tables.

    The pipeline runs first if `target` is given or a required gold table is missing.
    """
    dataset = Dataset(spark, data_dir)
    lake, tables = dataset.lake, (
        "readmission_fact",
        "county_year",
        "hospital_scorecard",
    )
    if target or not all(map(lake.gold.has, tables)):
        lake = target or Lakehouse.scattered(spark)
        run.set_up_lakehouse(lake)
        tasks = [
            partial(
                import_history,
                run.declare_history_table(lake, feed),
                dataset.standing(feed),
            )
            for feed in FEEDS
        ]
        run.run_concurrently(spark, tasks)
        run.build_silver(lake)
        run.build_dashboard(lake, run.build_gold(lake))
    reopened = Lakehouse.at(spark, *(layer.root.path for layer in lake.layers))
    return key_questions.build_yearly_summary(*map(reopened.gold.read, tables))


def publish_side_tables(
    spark: SparkSession,
    data_dir: Source,
    first_until: datetime = FIRST_PUBLICATION,
    target: Lakehouse | None = None,
) -> DataFrame:
    """Publish the side tables up to `first_until`, then in full; return each table's name and both row counts."""
    lake = target or Lakehouse.scratch(spark)
    state = side_tables.publish(
        Dataset(spark, data_dir, loaded_before=first_until), lake
    )
    first_counts = materialize(side_tables.count_side_table_rows(lake, "first_rows"))
    side_tables.publish(Dataset(spark, data_dir), lake, state)
    return first_counts.join(
        side_tables.count_side_table_rows(lake, "final_rows"),
        ["table_name", "stored_as"],
    )


def configured_feed_run(
    spark: SparkSession, data_dir: Source, target: Lakehouse | None = None
) -> DataFrame:
    """Run a config-defined feed through the CLI, rerun it in strict mode, and return its silver rows."""
    # Import locally to avoid a circular import: the CLI imports all jobs, including this module's.
    from carestrata import cli

    lake = target or Lakehouse.scratch(spark)
    archive = Dataset(spark, data_dir).extracts_folder
    with resources.as_file(
        resources.files("carestrata.feeds") / "certification.json"
    ) as config_path:
        feed = Feed.from_config(json.loads(config_path.read_text()))
        args = [
            "run",
            "--archive",
            archive,
            "--feed-config",
            config_path.as_uri(),
            *cli.build_lakehouse_arguments(lake),
        ]
        cli.main(args, spark)
        is_rejected = cli.main([*args, "--strict"], spark) == cli.EXIT_REFUSED
    silver_rows = lake.silver.read(feed.name).drop(
        feed.surrogate_column, "load_timestamp"
    )
    return silver_rows.withColumn("strict_refused", F.lit(is_rejected))


def _rebuild_silver(
    spark: SparkSession, data_dir: Source, feed: Feed, target: Lakehouse | None
) -> DataFrame:
    return silver.rebuild(
        (target or Lakehouse.scratch(spark)).silver,
        feed,
        Dataset(spark, data_dir).standing(feed),
    )


def _get_gold_layer(spark: SparkSession, target: Lakehouse | None) -> Layer:
    return (target or Lakehouse.scratch(spark)).gold
