"""Test streaming queries over a live bronze table with corrections, late-arriving rows and injected failures."""

from __future__ import annotations

from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from carestrata.feeds import MEDICARE, PROVIDER, READMISSION
from carestrata.plans import silver
from carestrata.plans.dataset import Dataset
from carestrata.plans.incremental import MergedSilver
from carestrata.sources.storage import Location
from carestrata.sources.tables import PartitionedTable, SnapshotTable
from carestrata.streaming import monitor as monitor_module
from carestrata.streaming.alerts import ExcessAlerts
from carestrata.streaming.current import ConditionTotals, start_merging
from carestrata.streaming.ingest import declare_bronze_table
from carestrata.streaming.monitor import LoadMonitor
from carestrata.streaming.triggers import start_available_now
from tests.made_up import at, bronze
from tests.support import assert_same_rows, collect_records, collect_sorted_tuples

BASE_READMISSION_ROW = {
    "facility_id": "1",
    "measure_name": "READM-30-HF-HRRP",
    "end_date": "06/30/2020",
}


@pytest.fixture
def deliver(spark, lake):
    """Provide a function that appends rows to a feed's bronze table and returns the table as a stream."""
    batch_ids = iter(range(100))

    def append(feed, *rows):
        table = declare_bronze_table(lake.bronze, feed.name, feed.sources)
        table.append(bronze(spark, feed, *rows), next(batch_ids))
        return table.stream()

    return append


def stop(*arguments):
    raise OSError("power cut")


def run_with_injected_failure(monkeypatch, target, method_name, start_query):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(target, method_name, stop)
        start_query().awaitTermination()


def test_corrections_retract_previous_totals(lake, deliver):
    totals = ConditionTotals(lake)

    def ingest_and_get_totals(*rows):
        totals.start(deliver(READMISSION, *rows)).awaitTermination()
        return collect_sorted_tuples(
            totals.read().select("performance_year", "readmissions")
        )

    other_year_row = BASE_READMISSION_ROW | {
        "end_date": "06/30/2021",
        "number_of_readmissions": "1",
    }
    assert ingest_and_get_totals(
        BASE_READMISSION_ROW | {"number_of_readmissions": "10"}, other_year_row
    ) == [(2020, 10), (2021, 1)]
    assert ingest_and_get_totals(
        BASE_READMISSION_ROW
        | {"number_of_readmissions": "7", "load_timestamp": at(2025)}
    ) == [(2020, 7), (2021, 1)]
    assert ingest_and_get_totals(
        BASE_READMISSION_ROW
        | {"number_of_readmissions": "99", "load_timestamp": at(2016)}
    ) == [(2020, 7), (2021, 1)]
    assert ingest_and_get_totals(
        BASE_READMISSION_ROW | {"end_date": "20200630", "load_timestamp": at(2026)}
    ) == [(2021, 1)]


def test_totals_recover_from_failure_between_writes(lake, deliver, monkeypatch):
    stream = deliver(
        READMISSION, BASE_READMISSION_ROW | {"number_of_readmissions": "10"}
    )
    totals = ConditionTotals(lake)
    run_with_injected_failure(
        monkeypatch, SnapshotTable, "replace", lambda: totals.start(stream)
    )
    totals.start(stream).awaitTermination()
    assert collect_sorted_tuples(totals.read()) == [
        (2020, "Heart Failure", 1, 0, 10, 0)
    ]


@pytest.mark.parametrize("step", ["_draft", "_point_at"])
def test_retried_merge_counts_rows_exactly_once(
    spark, lake, deliver, monkeypatch, step
):
    stream = deliver(PROVIDER, {"prvdr_num": "1"}, {"prvdr_num": "1"})
    merged = MergedSilver(lake.silver, PROVIDER)
    run_with_injected_failure(
        monkeypatch, PartitionedTable, step, lambda: start_merging(stream, merged)
    )
    assert spark.table(merged.table.name).isEmpty()
    start_merging(stream, merged).awaitTermination()
    start_merging(deliver(PROVIDER, {"prvdr_num": "1"}), merged).awaitTermination()
    assert collect_sorted_tuples(
        merged.table.read().select("provider_number", "rows_seen")
    ) == [("1", 3)]


def test_stream_ignores_uncommitted_writes(lake, deliver, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Location, "rename_to", stop)
        deliver(PROVIDER, {"prvdr_num": "written, but not published"})
    merged = MergedSilver(lake.silver, PROVIDER)
    start_merging(deliver(PROVIDER, {"prvdr_num": "1"}), merged).awaitTermination()
    assert collect_sorted_tuples(merged.read().select("provider_number")) == [("1",)]


def test_merge_rewrites_only_affected_year_partitions(spark, lake):
    merged = MergedSilver(lake.silver, READMISSION)
    merged.merge(
        bronze(
            spark,
            READMISSION,
            BASE_READMISSION_ROW,
            BASE_READMISSION_ROW | {"end_date": "06/30/2021"},
        ),
        1,
    )
    merged.merge(
        bronze(
            spark,
            READMISSION,
            BASE_READMISSION_ROW | {"start_date": "06/30/2020", "end_date": None},
        ),
        2,
    )
    assert (
        [year for year, _ in merged.table.partitions_of(2)],
        merged.read().count(),
    ) == ([2020], 2)


def make_two_year_readmissions_df(
    spark, readmissions: int, load_year: int, facility: str = "1"
):
    overrides = {
        "facility_id": facility,
        "number_of_readmissions": str(readmissions),
        "load_timestamp": at(load_year),
    }
    return bronze(
        spark,
        READMISSION,
        *(
            BASE_READMISSION_ROW | overrides | {"end_date": f"06/30/{year}"}
            for year in (2020, 2021)
        ),
    )


def test_merge_is_atomic_when_any_catalog_call_fails(spark, lake, monkeypatch):
    merged = MergedSilver(lake.silver, READMISSION)
    original_sql = SparkSession.sql
    merged.merge(make_two_year_readmissions_df(spark, 0, 2000), 0)
    for batch_id in count(1):
        allowed_calls = iter(range(batch_id - 1))

        def failing_sql(session, statement, allowed_calls=allowed_calls):
            return (
                stop()
                if next(allowed_calls, None) is None
                else original_sql(session, statement)
            )

        with monkeypatch.context() as patch:
            patch.setattr(SparkSession, "sql", failing_sql)
            try:
                merged.merge(
                    make_two_year_readmissions_df(spark, batch_id, 2000 + batch_id),
                    batch_id,
                )
                break
            except OSError:
                pass
        assert (
            collect_sorted_tuples(merged.read().select("number_of_readmissions"))
            == [(batch_id,)] * 2
        )
        catalog_rows = collect_sorted_tuples(
            spark.table(merged.table.name).select("number_of_readmissions")
        )
        assert catalog_rows in ([(batch_id - 1,)] * 2, [(batch_id,)] * 2)
        merged.merge(
            make_two_year_readmissions_df(spark, batch_id, 2000 + batch_id), batch_id
        )
    assert batch_id > 3


@pytest.mark.parametrize("step", ["_draft", "_point_at"])
def test_failed_batch_can_be_replayed_out_of_order(spark, lake, monkeypatch, step):
    totals = ConditionTotals(lake)
    batches = {
        1: make_two_year_readmissions_df(spark, 1, 2021),
        2: make_two_year_readmissions_df(spark, 20, 2022),
        3: make_two_year_readmissions_df(spark, 300, 2023, facility="2"),
    }
    totals.update(batches[1], 1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(PartitionedTable, step, stop)
        totals.update(batches[2], 2)
    for batch_id in (3, 2):
        totals.update(batches[batch_id], batch_id)
    latest_df = spark.table(totals.winners.table.name).select(
        "facility_id", "number_of_readmissions", "rows_seen"
    )
    assert collect_sorted_tuples(latest_df) == [("1", 20, 2)] * 2 + [("2", 300, 1)] * 2
    assert collect_sorted_tuples(totals.read()) == [
        (year, "Heart Failure", 2, 0, 320, 0) for year in (2020, 2021)
    ]


@pytest.mark.parametrize("kind", ["merged silver", "totals", "alerts"])
def test_restart_with_new_checkpoint_is_rejected(spark, lake, deliver, kind):
    if kind == "merged silver":
        merged = MergedSilver(lake.silver, READMISSION)
        start_query = partial(start_merging, merged=merged)
        table = merged.table
    elif kind == "totals":
        totals = ConditionTotals(lake)
        start_query = totals.start
        table = totals.winners.table
    else:
        alerts = ExcessAlerts(
            lake.gold, silver.get_current_rows(bronze(spark, PROVIDER), PROVIDER)
        )
        start_query, table = alerts.start, alerts.table
    start_query(deliver(READMISSION, BASE_READMISSION_ROW)).awaitTermination()
    table.progress_folder.rename_to(table.root / "_mislaid")
    with pytest.raises(StreamingQueryException, match="from another stream"):
        start_query(
            deliver(READMISSION, BASE_READMISSION_ROW | {"facility_id": "2"})
        ).awaitTermination()


def test_single_row_batch_reads_few_rows_and_writes_one_partition(
    spark, lake, deliver, monkeypatch
):
    high_ratio_rows = [
        BASE_READMISSION_ROW
        | {"facility_id": str(number), "excess_readmission_ratio": "1.5"}
        for number in range(640)
    ]
    raw_providers_df = bronze(
        spark,
        PROVIDER,
        *(
            {"prvdr_num": str(number), "cbsa_urbn_rrl_ind": "R"}
            for number in range(640)
        ),
    )
    providers = MergedSilver(lake.silver, PROVIDER, buckets=16)
    totals = ConditionTotals(lake, buckets=16)
    providers.merge(raw_providers_df, 0)
    alerts = ExcessAlerts(lake.gold, providers.read(), buckets=16)

    def ingest_and_run_streams(*rows):
        stream = deliver(READMISSION, *rows)
        for consumer in (totals, alerts):
            consumer.start(stream).awaitTermination()

    def read_spy(table, partitions=None, original_read=PartitionedTable.read):
        read_row_counts.append(original_read(table, partitions).count())
        return original_read(table, partitions)

    ingest_and_run_streams(*high_ratio_rows)
    read_row_counts = []
    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "read", read_spy)
        ingest_and_run_streams(
            high_ratio_rows[0]
            | {
                "excess_readmission_ratio": "2",
                "number_of_readmissions": "5",
                "load_timestamp": at(2025),
            }
        )
        providers.merge(raw_providers_df.limit(1), 1)
    assert 0 < max(read_row_counts) < 64
    assert [
        len(table.partitions_of(1))
        for table in (providers.table, totals.winners.table, alerts.table)
    ] == [1, 1, 1]
    assert collect_sorted_tuples(totals.read()) == [
        (2020, "Heart Failure", 640, 640, 5, 0)
    ]
    assert (providers.read().count(), alerts.read().count()) == (640, 641)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_out_of_order_merges_match_full_rebuild(
    spark, lake, messy_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("carestrata.plans.incremental.BROADCAST_BYTES", broadcast_bytes)
    dataset = Dataset(spark, messy_dir)
    merged = MergedSilver(lake.silver, MEDICARE)
    for batch_id, batch_df in zip(
        (3, 1, 2), dataset.bronze(MEDICARE).randomSplit([1.0] * 3, seed=1), strict=True
    ):
        merged.merge(batch_df, batch_id)
    assert_same_rows(collect_records(merged.read()), collect_records(dataset.medicare))


def test_each_high_ratio_raises_one_alert(spark, lake, deliver, monkeypatch):
    rural = {"prvdr_num": "1", "cbsa_urbn_rrl_ind": "002"}
    urban = {"prvdr_num": "2", "cbsa_urbn_rrl_ind": "U"}
    providers_df = bronze(spark, PROVIDER, rural, urban)
    alerts = ExcessAlerts(lake.gold, silver.get_current_rows(providers_df, PROVIDER))

    def ingest_ratios(*ratios):
        rows = (
            BASE_READMISSION_ROW | {"facility_id": i, "excess_readmission_ratio": ratio}
            for ratio in ratios
            for i in "12"
        )
        return deliver(READMISSION, *rows)

    stream = ingest_ratios("1.1", "1.10", "1.0999", "inf", "NaN")
    run_with_injected_failure(
        monkeypatch, PartitionedTable, "_add_partitions", lambda: alerts.start(stream)
    )
    alerts.start(ingest_ratios(" 1.1", "1.25", "0.9")).awaitTermination()
    alerts_df = alerts.table.read().select("facility_id", "excess_readmission_ratio")
    assert collect_sorted_tuples(alerts_df) == [("1", pytest.approx(1.1)), ("1", 1.25)]


def test_alerts_are_appended_until_partition_needs_compaction(
    spark, lake, deliver, monkeypatch
):
    monkeypatch.setattr("carestrata.plans.keyed_tables.MOST_FOLDERS", 2)
    providers_df = bronze(spark, PROVIDER, {"prvdr_num": "1", "cbsa_urbn_rrl_ind": "R"})
    alerts = ExcessAlerts(lake.gold, silver.get_current_rows(providers_df, PROVIDER))
    for batch_id, expected_folder_count in enumerate([1, 2, 1]):
        alerts.start(
            deliver(
                READMISSION,
                BASE_READMISSION_ROW | {"excess_readmission_ratio": str(2 + batch_id)},
            )
        ).awaitTermination()
        assert alerts.table.folder_counts().total() == expected_folder_count
        assert collect_sorted_tuples(
            spark.table(alerts.table.name).select("raised_batch")
        ) == [(n,) for n in range(batch_id + 1)]


def test_monitor_counts_late_rows_and_recovers_from_failure(lake, deliver, monkeypatch):
    stream = deliver(
        PROVIDER,
        {"prvdr_num": "N", "rescued_data": "x"},
        {"prvdr_num": "", "load_timestamp": at(2025)},
    )
    monitor = LoadMonitor(lake.gold, {PROVIDER: stream})
    metric_columns = [
        "raw_rows",
        "rescued_rows",
        "unidentified_rows",
        "needs_attention",
    ]
    monitor.start().awaitTermination()
    assert collect_sorted_tuples(monitor.table.read().select(*metric_columns)) == [
        (1, 0, 0, False),
        (1, 1, 1, True),
    ]
    deliver(PROVIDER, *[{"prvdr_num": "1"}] * 19)
    run_with_injected_failure(monkeypatch, SnapshotTable, "_point_at", monitor.start)
    monitor.start().awaitTermination()
    assert collect_sorted_tuples(monitor.table.read().select(*metric_columns)) == [
        (1, 0, 0, False),
        (20, 1, 1, False),
    ]


def test_monitor_does_not_modify_caller_session(spark, lake, deliver, monkeypatch):
    conf_key = "spark.sql.shuffle.partitions"
    observed_values = []

    def start_spy(stream, *arguments, **options):
        observed_values.extend(
            session.conf.get(conf_key) for session in (spark, stream.sparkSession)
        )
        return start_available_now(stream, *arguments, **options)

    monkeypatch.setattr(monitor_module, "start_available_now", start_spy)
    LoadMonitor(lake.gold, {PROVIDER: deliver(PROVIDER, {})}).start().awaitTermination()
    assert observed_values == ["8", "4"] and SparkSession.active() is spark
