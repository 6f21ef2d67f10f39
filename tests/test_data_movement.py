"""Tests for shuffle volume and task input size. All rows and files are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from carestrata.feeds import PROVIDER, READMISSION
from carestrata.history import corrections
from carestrata.jobs import JOBS
from carestrata.plans import gold, run, silver
from carestrata.plans.dataset import Dataset
from carestrata.plans.incremental import MergedSilver
from carestrata.quality import keys, quarantine
from carestrata.sources.landing import LandingZone
from carestrata.sources.storage import Location
from carestrata.sources.tables import read_version
from carestrata.streaming.current import ConditionTotals
from carestrata.streaming.ingest import BronzeLoader
from tests.made_up import at, bronze, write_tables
from tests.support import (
    assert_same_rows,
    expected,
    collect_records,
    settings,
    get_shuffle_stats,
    collect_sorted_tuples,
)

# This column only appears in shuffles of full readmission rows.
FULL_ROW_MARKER_COLUMN = "predicted_readmission_rate"


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Yield a function that counts shuffled rows containing a given column across all Parquet writes so far.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    shuffle_stats = []
    original_write = DataFrameWriter.parquet

    def write_and_record_shuffles(writer, *args, **kwargs):
        shuffle_stats.extend(get_shuffle_stats(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_shuffles)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda column: sum(
            count for schema, count in shuffle_stats if column in schema
        )


def results(facility_ids, readmissions: int = 1, load_year: int = 2021) -> list[dict]:
    base_row = {
        "measure_name": "READM-30-HF-HRRP",
        "start_date": "07/01/2017",
        "end_date": "06/30/2020",
        "state": "ZA",
    }
    base_row |= {
        "number_of_readmissions": str(readmissions),
        "source_data": f"{load_year}.csv",
        "load_timestamp": at(load_year),
    }
    return [
        base_row | {"facility_id": str(facility_id)} for facility_id in facility_ids
    ]


def test_totals_shuffle_each_streamed_row_once(spark, lake, shuffled):
    totals = ConditionTotals(lake)
    totals.update(bronze(spark, READMISSION, *results(range(300))), 0)
    totals.update(bronze(spark, READMISSION, *results(range(290, 590), 2, 2022)), 1)
    assert collect_sorted_tuples(totals.read()) == [
        (2020, "Heart Failure", 590, 0, 890, 0)
    ]
    assert 610 <= shuffled(FULL_ROW_MARKER_COLUMN) < 620


def write_readmission_data(spark, output_dir, rows: list[dict]) -> str:
    return write_tables(
        output_dir,
        {"raw_readmission": collect_records(bronze(spark, READMISSION, *rows))},
    )


def test_publishing_twice_shuffles_history_once(spark, tmp_path, shuffled):
    input_dir = write_readmission_data(
        spark, tmp_path, results(range(400)) + results(range(395, 405), 2, 2026)
    )
    counts_df = JOBS["publish_side_tables"](spark, input_dir).filter(
        "table_name = 'readmission_strict'"
    )
    assert collect_sorted_tuples(counts_df.select("first_rows", "final_rows")) == [
        (400, 405)
    ]
    assert 415 <= shuffled(FULL_ROW_MARKER_COLUMN) < 425


def test_incremental_validation_matches_full_load(spark, lake, messy_dir):
    dataset = Dataset(spark, messy_dir)
    validated_rows = quarantine.ValidatedRows()
    history_df = dataset.bronze(READMISSION)
    validated_rows.add(history_df.filter("source_data = 'a.csv'"))
    outcomes_df = quarantine.load_with_quarantine(
        lake.silver, history_df.filter("source_data != 'a.csv'"), validated_rows
    )
    assert_same_rows(
        collect_records(outcomes_df),
        collect_records(expected(messy_dir, "strict_load_quarantine")),
    )
    assert_same_rows(
        collect_records(
            silver.cast_to_silver_types(validated_rows.lenient_winners(), READMISSION)
        ),
        collect_records(dataset.readmissions),
    )


def test_large_bronze_file_is_split_across_tasks(spark, lake):
    padding_expr = "array_join(transform(sequence(1, 16), part -> sha2(concat(id, '/', part), 512)), '')"
    df = spark.range(0, 40_000, 1, 1).crossJoin(
        F.broadcast(bronze(spark, PROVIDER, {}))
    )
    table = run.declare_history_table(lake, PROVIDER)
    table.append(df.withColumn("prvdr_num", F.expr(padding_expr)), 0)
    with settings(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        history_df = table.read()
        partition_sizes = [
            count
            for _, count in history_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert (
            history_df.sparkSession is spark
            and spark.conf.get("spark.sql.files.openCostInBytes") == "128m"
        )
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 25_000


def test_merge_above_broadcast_limit_does_not_shuffle_unaffected_rows(
    spark, lake, shuffled, monkeypatch
):
    monkeypatch.setattr("carestrata.plans.incremental.BROADCAST_BYTES", 4096)
    merged = MergedSilver(lake.silver, READMISSION)
    merged.merge(bronze(spark, READMISSION, *results(range(300), 1, 2023)), 1)
    merged.merge(
        bronze(
            spark,
            READMISSION,
            *results(range(290, 590), 2, 2022),
            *results([0], 3, 2024),
        ),
        2,
    )
    batch_groups = merged.table.read().groupBy(
        "inserted_batch", "winning_batch", "rows_seen", "number_of_readmissions"
    )
    assert collect_sorted_tuples(batch_groups.count()) == [
        (1, 1, 1, 1, 289),
        (1, 1, 2, 1, 10),
        (1, 2, 2, 3, 1),
        (2, 2, 1, 2, 290),
    ]
    assert 612 <= shuffled(FULL_ROW_MARKER_COLUMN) < 625


def test_skewed_key_is_deduplicated_before_shuffle(spark, lake, shuffled):
    merged = MergedSilver(lake.silver, READMISSION)
    merged.merge(
        bronze(spark, READMISSION, *results([1] * 12_000), *results([1, 2], 7, 2022)), 1
    )
    current_df = merged.table.read().select(
        "facility_id", "number_of_readmissions", "rows_seen"
    )
    assert collect_sorted_tuples(current_df) == [("1", 7, 12_001), ("2", 7, 1)]
    assert shuffled(FULL_ROW_MARKER_COLUMN) < 1000


def test_merge_writes_without_extra_sort(spark, lake, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_record_plan(writer, *args, **kwargs):
        df = writer._df
        scratch_table = f"{lake.silver.database}.twin_{len(plans)}"
        if "in_key_year" in df.columns:
            df.limit(0).write.partitionBy("in_key_year", "in_key_bucket").saveAsTable(
                scratch_table
            )
            plans.append(
                df.sparkSession.sql(
                    f"EXPLAIN INSERT INTO {scratch_table} TABLE {{rows}}", rows=df
                )
                .first()
                .plan
            )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_plan)
    merged = MergedSilver(lake.silver, READMISSION, buckets=16)
    merged.merge(bronze(spark, READMISSION, *results(range(300))), 1)
    merged.merge(bronze(spark, READMISSION, *results(range(290, 590), 2, 2022)), 2)
    assert [("WriteFiles" in plan, "Sort [in_key_year" in plan) for plan in plans] == [
        (True, False)
    ] * 2
    assert collect_sorted_tuples(
        merged.read().groupBy("number_of_readmissions").count()
    ) == [(1, 290), (2, 300)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_merge_shuffles_hashes_as_binary(spark, lake, shuffled):
    history_df = bronze(spark, READMISSION, *results([1, 2]), *results([2, 3], 2, 2022))
    merged = MergedSilver(lake.silver, READMISSION)
    hash_column = READMISSION.hash_column
    for year in (2021, 2022):
        merged.merge(history_df.filter(f"source_data = '{year}.csv'"), year)
    assert collect_sorted_tuples(
        merged.read().select(hash_column)
    ) == collect_sorted_tuples(history_df.select(READMISSION.key_hash).distinct())
    assert (shuffled(f"{hash_column}:binary"), shuffled(f"{hash_column}:string")) == (
        5,
        0,
    )


def named(spark, *facility_names: str | None):
    rows = (
        row | {"facility_name": name}
        for row, name in zip(
            results(range(len(facility_names))), facility_names, strict=True
        )
    )
    return bronze(spark, READMISSION, *rows)


def test_merge_stores_unchanged_raw_text_once_and_uses_it_as_tiebreaker(spark, lake):
    merged = MergedSilver(
        lake.silver, replace(READMISSION, case_rules={"facility_name": "upper"})
    )
    merged.merge(named(spark, "B", "B", "B", "b", "N/A", "", None), 1)
    raw_names_df = merged.table.read().select(
        "facility_id", F.col("delivered.facility_name").alias("name")
    )
    assert [name for _, name in collect_sorted_tuples(raw_names_df)] == [
        None,
        None,
        None,
        "b",
        "N/A",
        "",
        None,
    ]

    merged.merge(named(spark, "A", "B", "C", "C", "C", None, ""), 2)
    current_rows = collect_sorted_tuples(
        merged.read("winning_batch").select(
            "facility_id", "facility_name", "winning_batch"
        )
    )
    assert [row[1:] for row in current_rows] == [
        ("B", 1),
        ("B", 1),
        ("C", 2),
        ("B", 1),
        (None, 1),
        (None, 1),
        (None, 2),
    ]


def test_merge_handles_rows_stored_with_full_raw_text(spark, lake):
    merged = MergedSilver(lake.silver, READMISSION)
    merged.merge(named(spark, "B", "B", "B"), 1)
    full_raw_struct = F.col("delivered").withField(
        "facility_name", F.col("facility_name")
    )
    merged.table.replace_partitions(
        merged.table.read().withColumn("delivered", full_raw_struct), None
    )
    merged.merge(named(spark, "A", "B", "C"), 2)
    current_df = merged.read("winning_batch").select(
        "facility_id", "facility_name", "winning_batch"
    )
    assert collect_sorted_tuples(current_df) == [
        ("0", "B", 1),
        ("1", "B", 1),
        ("2", "C", 2),
    ]


def test_refresh_sorts_and_shuffles_hashes_as_binary(spark, lake, shuffled):
    history_df = bronze(spark, READMISSION, *results([1, 2]), *results([2, 3], 2, 2022))
    before_df = silver.rebuild(
        lake.silver, READMISSION, history_df.filter("source_data = '2021.csv'")
    )
    after_df = silver.rebuild(lake.silver, READMISSION, history_df)
    changes_df = lake.gold.replace(
        "changes", corrections.with_change_columns(before_df, after_df, READMISSION)
    )
    hash_column = READMISSION.hash_column
    change_types_df = changes_df.select("facility_id", "change_type")
    assert collect_sorted_tuples(change_types_df) == [
        ("1", "unchanged"),
        ("2", "updated"),
        ("3", "inserted"),
    ]
    assert collect_sorted_tuples(
        changes_df.select(hash_column)
    ) == collect_sorted_tuples(history_df.select(READMISSION.key_hash).distinct())
    assert shuffled(f"{hash_column}:binary") and not shuffled(f"{hash_column}:string")


def test_fact_table_shuffles_readmissions_once(spark, messy_dir, shuffled):
    fact_rows = collect_records(JOBS["gold_readmission_fact"](spark, messy_dir))
    assert_same_rows(
        fact_rows, collect_records(expected(messy_dir, "gold_readmission_fact"))
    )
    assert shuffled("condition_name") == len(fact_rows)


def test_cube_does_not_shuffle_facility_ids_per_grouping_set(spark):
    df = spark.range(0, 24_000, 1, 4).selectExpr(
        "IF(id < 12000, 'network', string(id % 3000)) AS facility_id",
        "int(2000 + id DIV 3000) AS performance_year",
        "IF(id % 2 = 0, 'ZA', NULL) AS state_code",
        "'rural' AS area_type",
        "'Pneumonia' AS condition_name",
        "true AS is_excess",
        "2 AS number_of_discharges",
        "1 AS number_of_readmissions",
        "1.5D AS ratio",
    )
    cube_df = gold.build_dashboard_cube(df)
    expected_df = df.cube(*gold.CUBE_DIMENSIONS).agg(
        F.grouping_id().alias("rolled_up"),
        F.count("*").alias("measure_count"),
        F.count_distinct("facility_id").alias("facility_count"),
    )
    assert_same_rows(collect_records(cube_df), collect_records(expected_df))
    assert (
        12_000
        < sum(
            count
            for schema, count in get_shuffle_stats(cube_df)
            if "facility_id" in schema
        )
        < 12_100
    )


def test_small_files_are_packed_into_fewer_tasks(spark, lake, tmp_path):
    file_count = 40 * spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    (tmp_path / "visits").mkdir()
    for i in range(file_count):
        (tmp_path / f"visits/{i}.csv").write_text(f"id\n{i}\n")
    loader = BronzeLoader(
        lake.bronze, LandingZone(Location(spark, str(tmp_path))), "visits", ["id"]
    )
    query = loader.start()
    query.awaitTermination()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(str(query.runId))
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        <= file_count / 4
    )
    assert collect_sorted_tuples(loader.table.read().select("id")) == sorted(
        (str(i),) for i in range(file_count)
    )


def test_withdrawal_shuffles_only_affected_keys(spark, lake, tmp_path, shuffled):
    input_dir = write_readmission_data(
        spark, tmp_path, results(range(400)) + results(range(395, 403), 2, 2023)
    )
    outcomes_df = JOBS["withdraw_bad_deliveries"](spark, input_dir, target=lake)
    assert collect_sorted_tuples(outcomes_df.groupBy("outcome").count()) == [
        ("kept", 395),
        ("removed", 3),
        ("restored", 5),
    ]
    assert 408 < shuffled(FULL_ROW_MARKER_COLUMN) < 430

    first_version_df = read_version(lake.silver.root / "readmission/version-000000001")
    repaired_df = lake.silver.read("readmission")
    rebuilt_df = silver.get_current_rows(
        bronze(spark, READMISSION, *results(range(400))), READMISSION
    )
    expected_df = rebuilt_df.join(
        first_version_df.select(READMISSION.hash_column, "readmission_sk"),
        READMISSION.hash_column,
    )
    assert_same_rows(
        collect_records(repaired_df),
        collect_records(expected_df.drop("source_data", "load_timestamp")),
    )


def test_conflict_check_shuffles_full_rows_only_for_ties(spark, lake, shuffled):
    history_df = bronze(
        spark,
        READMISSION,
        *results(range(400)),
        *results([1, 2], 2),
        *results([2], 3, 2022),
    )
    conflicts_df = lake.gold.replace(
        "conflicts", keys.find_tied_conflicts(history_df, READMISSION)
    )
    assert collect_sorted_tuples(conflicts_df.drop("bk_hash", "load_timestamp")) == [
        (2, 2, 1, "number_of_readmissions")
    ]
    assert 0 < shuffled(FULL_ROW_MARKER_COLUMN) < 20
