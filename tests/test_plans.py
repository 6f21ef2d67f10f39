"""Physical plan properties that affect performance on large or skewed tables."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carestrata.feeds import FEEDS, MEDICARE, PROVIDER, READMISSION
from carestrata.history.corrections import get_rows_as_of
from carestrata.jobs import JOBS
from carestrata.operators import similarity
from carestrata.operators.joins import lookup_join
from carestrata.operators.ranking import compute_distribution
from carestrata.plans import silver
from carestrata.plans.dataset import Dataset
from carestrata.sources.extracts import read_extract
from carestrata.sources.scratch import stored
from tests.made_up import at
from tests.support import get_executed_plan, settings

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_silver_partially_deduplicates_before_single_shuffle(spark, sample_dir, feed):
    plan = get_executed_plan(
        silver.get_current_rows(
            read_extract(spark, sample_dir, f"raw_{feed.name}"), feed
        )
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "rescued_data" not in before_shuffle
    assert "Python" not in plan and "Join" not in after_shuffle


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_silver_uses_one_shuffle_at_every_scale_factor(spark, sample_dir, scale):
    dataset = Dataset(spark, str(Path(sample_dir).with_name(scale)))
    plans = (
        dataset.silver(feed)._jdf.queryExecution().executedPlan().toString()
        for feed in FEEDS
    )
    assert [plan.count("Exchange") for plan in plans] == [1, 1, 1]


def test_as_of_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_executed_plan(
        get_rows_as_of(
            read_extract(spark, sample_dir, "raw_medicare"), MEDICARE, at(2020)
        )
    )
    assert re.search(r"PushedFilters: \[[^]]*LessThan\(load_timestamp", plan)


def test_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_executed_plan(JOBS["condition_dimension"](spark, sample_dir))
    scanned_columns = re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    assert [name for name in READMISSION.sources if name in scanned_columns] == [
        "measure_name"
    ]


def test_top_hospitals_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(JOBS["gold_top_hospitals"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit \[performance_year.* 20, Partial", plan)


def test_filters_are_pushed_down_to_stored_tables(spark, lake, sample_dir):
    for feed in (READMISSION, PROVIDER):
        JOBS[f"silver_{feed.name}"](spark, sample_dir, target=lake)
    plan = (
        Dataset(spark, lake)
        .results.filter("facility_id = '1'")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(facility_id,1)" in plan and "EqualTo(provider_number,1)" in plan

    JOBS["gold_readmission_fact"](spark, sample_dir, target=lake)
    catalog_dfs = [
        spark.table(f"{lake.silver.database}.readmission"),
        spark.table(f"{lake.gold.database}.readmission_fact"),
    ]
    for df in (
        *catalog_dfs,
        Dataset(spark, lake).readmissions,
        JOBS["gold_rural_vs_urban"](spark, lake),
    ):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plan = get_executed_plan(df.filter("performance_year = 2020"))
        assert (
            re.search(r"PartitionFilters: \[[^]]*performance_year#\d+ = 2020", plan)
            and "Join" not in plan
        )


def test_signature_shuffles_exclude_name_columns(spark, monkeypatch):
    plans = []

    def capture_plan_and_store(df):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return stored(df)

    monkeypatch.setattr(similarity, "stored", capture_plan_and_store)
    names_df = spark.range(30).selectExpr(
        "concat('GENERAL HOSPITAL OF THE COUNTY, CAMPUS ', id) AS name"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        capture_plan_and_store(
            similarity.edit_distance_join(
                names_df, names_df, [], "name", crowded_above=5
            )
        )
    signature_exchanges = re.findall(r"Exchange\nInput.*signature.*", "".join(plans))
    assert signature_exchanges and not re.search(
        "name#|_text#|blanked#", "".join(signature_exchanges)
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_skew_join_splits_hot_key_between_two_aggregations(spark, hot_key):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id % 5000) AS key", "id"
    )
    lookup_df = spark.range(9000).groupBy(F.expr("id % 5000 AS key")).count()
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed_df, lookup_df, ["key"]).groupBy("key").sum("id", "count")
        )


def test_ranking_distributes_large_group_across_partitions(spark):
    df = spark.range(0, 50_000, 1, 8).selectExpr(
        "'all' AS group", "exp(id / 100) AS value"
    )
    with settings(spark, LARGE_DATA_CONF):
        ranked_df = compute_distribution(df, ["group"], "value", {"n": F.lit(1)})
        partition_stats = (
            ranked_df.groupBy(F.spark_partition_id())
            .agg(F.count("n_through"), F.max("n_through"))
            .collect()
        )
    assert (
        max(row[1] for row in partition_stats) < 5000
        and max(row[2] for row in partition_stats) == 50_000
    )
