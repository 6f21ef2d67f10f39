"""Test that file withdrawals propagate to the streaming tables. All rows and files are synthetic."""

from __future__ import annotations

import pytest

from carestrata.feeds import MEDICARE, PROVIDER, READMISSION
from carestrata.plans import repairs, run, silver
from carestrata.plans.dataset import Dataset
from carestrata.plans.incremental import MergedSilver
from carestrata.sources.inline import create_inline_table
from carestrata.sources.tables import PartitionedTable
from carestrata.streaming.current import ConditionTotals
from tests.made_up import at, bronze
from tests.support import assert_same_rows, collect_records, collect_sorted_tuples


def result(
    facility_id: str,
    source_file: str,
    load_year: int,
    readmissions: int,
    ratio: float = 1.0,
    year: int = 2020,
) -> dict:
    return {
        "facility_id": facility_id,
        "measure_name": "READM-30-HF-HRRP",
        "end_date": f"06/30/{year}",
        "number_of_readmissions": str(readmissions),
        "excess_readmission_ratio": str(ratio),
        "source_data": source_file,
        "load_timestamp": at(load_year),
    }


def named(spark, *file_names: str):
    return create_inline_table(spark, zip(file_names), "file_name string")


def test_withdrawal_propagates_to_merged_rows_totals_and_alerts(spark, lake):
    provider_rows = (
        {"prvdr_num": number, "cbsa_urbn_rrl_ind": "R"} for number in "123"
    )
    silver.rebuild(lake.silver, PROVIDER, bronze(spark, PROVIDER, *provider_rows))
    history_table = run.declare_history_table(lake, READMISSION)

    def ingest_and_run_streams(*rows):
        history_table.append(
            bronze(spark, READMISSION, *rows), len(history_table.batches())
        )
        run.update_streaming_tables(lake)

    def collect_streaming_tables() -> list[list[tuple]]:
        columns_by_table = {
            f"{lake.silver.database}.readmission_merged": (
                "facility_id",
                "source_file",
            ),
            f"{lake.gold.database}.condition_totals": (
                "performance_year",
                "readmissions",
            ),
            f"{lake.gold.database}.excess_alerts": (
                "facility_id",
                "excess_readmission_ratio",
            ),
        }
        return [
            collect_sorted_tuples(spark.table(name).select(*columns))
            for name, columns in columns_by_table.items()
        ]

    good_rows = [result("1", "good", 2021, 1, 1.25), result("2", "good", 2021, 20, 1.5)]
    bad_rows = [
        result("1", "bad", 2022, 300, 2),
        result("2", "bad", 2022, 20, 1.5),
        result("3", "bad", 2022, 5, 3, 2021),
    ]
    ingest_and_run_streams(*good_rows, *bad_rows)
    assert collect_streaming_tables()[1:] == [
        [(2020, 320), (2021, 5)],
        [("1", 1.25), ("1", 2), ("2", 1.5), ("3", 3)],
    ]

    repairs.withdraw_files(lake, READMISSION, named(spark, "bad", "bad and late"))
    assert collect_streaming_tables() == [
        [("1", "good"), ("2", "good")],
        [(2020, 21)],
        [("1", 1.25), ("2", 1.5)],
    ]

    ingest_and_run_streams(
        result("2", "bad and late", 2023, 999, 4), result("1", "mended", 2023, 7, 2)
    )
    assert collect_streaming_tables() == [
        [("1", "mended"), ("2", "good")],
        [(2020, 27)],
        [("1", 1.25), ("1", 2), ("2", 1.5)],
    ]


def test_interrupted_withdrawal_completes_on_retry(spark, lake, monkeypatch):
    def inject_failure(*args):
        raise OSError("power cut")

    totals = ConditionTotals(lake)
    good_rows = [result("1", "good", 2021, 1), result("1", "good", 2021, 4, year=2019)]
    totals.update(
        bronze(spark, READMISSION, *good_rows, result("1", "bad", 2022, 20)), 0
    )
    withdrawn_files_df = named(spark, "bad")
    remaining_df = bronze(spark, READMISSION, *good_rows)
    input_files_before = set(totals.winners.read().inputFiles())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(PartitionedTable, "_point_at", inject_failure)
        totals.withdraw(withdrawn_files_df, remaining_df)
    totals.withdraw(withdrawn_files_df, remaining_df)
    latest_df = spark.table(totals.winners.table.name).select(
        "number_of_readmissions", "winning_batch", "rows_seen"
    )
    assert collect_sorted_tuples(latest_df) == [(1, None, 2), (4, 0, 1)]
    assert collect_sorted_tuples(
        totals.read().select("performance_year", "readmissions")
    ) == [(2019, 4), (2020, 1)]
    assert len(input_files_before & set(totals.winners.read().inputFiles())) == 1


def test_withdrawal_from_merged_silver_matches_full_rebuild(spark, lake, messy_dir):
    history_df = Dataset(spark, messy_dir).bronze(MEDICARE)
    merged = MergedSilver(lake.silver, MEDICARE)
    merged.merge(history_df, 0)
    withdrawn_files = [
        file
        for (file,) in collect_sorted_tuples(
            merged.read().select("source_file").distinct()
        )
    ][::2]
    remaining_df = history_df.filter(~history_df.source_data.isin(withdrawn_files))
    merged.withdraw(named(spark, *withdrawn_files), remaining_df)
    rebuilt_rows = collect_records(
        silver.get_current_rows(remaining_df, MEDICARE).drop(*MEDICARE.lineage)
    )
    assert withdrawn_files and rebuilt_rows
    assert_same_rows(collect_records(merged.read()), rebuilt_rows)
