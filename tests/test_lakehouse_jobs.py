"""Tests for jobs and commands that persist tables to the user's lakehouse. All rows and files are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from carestrata import cli
from carestrata.feeds import READMISSION
from carestrata.jobs import JOBS
from carestrata.plans import repairs, run
from carestrata.plans.dataset import Dataset
from carestrata.plans.incremental import MergedSilver
from carestrata.sources.lakehouse import LAYERS, Lakehouse
from carestrata.sources.tables import AppendTable
from carestrata.streaming.current import start_merging
from carestrata.streaming.ingest import import_history
from tests.made_up import at, bronze, write_tables
from tests.support import (
    assert_same_rows,
    expected,
    collect_records,
    collect_sorted_tuples,
)

BASE_READMISSION_ROW = {
    "facility_id": "1",
    "measure_name": "READM-30-HF-HRRP",
    "start_date": "07/01/2017",
    "end_date": "06/30/2020",
}


def command(lake: Lakehouse, name: str, *options: str) -> int:
    return cli.main([name, *cli.build_lakehouse_arguments(lake), *options], lake.spark)


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_side_tables_are_replaced_under_stable_names(spark, lake, request, folder):
    data_dir = request.getfixturevalue(folder)
    published = collect_records(
        JOBS["publish_side_tables"](spark, data_dir, first_until=at(2021), target=lake)
    )
    outcomes = collect_records(expected(data_dir, "strict_load_quarantine"))
    quarantined_rows = [row for row in outcomes if row["outcome"] == "quarantined"]
    tables = {row["table_name"]: spark.table(row["stored_as"]) for row in published}
    assert [row["final_rows"] for row in published] == [
        table.count() for table in tables.values()
    ]
    initial_counts = {row["table_name"]: row["first_rows"] for row in published}
    assert initial_counts["readmission_quarantine"] == sum(
        row["load_timestamp"] < at(2021) for row in quarantined_rows
    )

    assert_same_rows(
        collect_records(tables.pop("provider_history")),
        collect_records(expected(data_dir, "provider_history")),
    )
    loaded_keys = sorted(
        (row["readmission_bk_hash"],) for row in outcomes if row["outcome"] == "loaded"
    )
    assert (
        collect_sorted_tuples(
            tables.pop("readmission_strict").select("readmission_bk_hash")
        )
        == loaded_keys
    )
    assert collect_sorted_tuples(
        tables.pop("readmission_quarantine").select("faults")
    ) == sorted((row["faults"],) for row in quarantined_rows)
    rows_with_state = [
        row
        for row in collect_records(expected(data_dir, "clean_readmission"))
        if row["state_code"] is not None
    ]
    summaries_df = tables.pop("facility_summaries").select("state_code", "load_year")
    assert collect_sorted_tuples(summaries_df) == sorted(
        {(row["state_code"], row["load_timestamp"].year) for row in rows_with_state}
    )
    assert [(table.count(), table.columns[1:]) for table in tables.values()] == [
        (1, ["model_error", "baseline_error"])
    ] * 3
    assert not lake.silver.has("readmission")


def test_quarantine_preserves_raw_values_and_error_codes(spark, lake, tmp_path):
    rows = [
        BASE_READMISSION_ROW | {"number_of_discharges": "10"},
        BASE_READMISSION_ROW
        | {"number_of_discharges": "1,234", "load_timestamp": at(2025)},
    ]
    data_dir = write_tables(
        tmp_path,
        {"raw_readmission": collect_records(bronze(spark, READMISSION, *rows))},
    )
    JOBS["strict_load_quarantine"](spark, data_dir, target=lake)
    assert collect_sorted_tuples(
        lake.silver.read("readmission_quarantine").select(
            "number_of_discharges", "faults"
        )
    ) == [("1,234", "bad_number")]
    assert collect_sorted_tuples(
        lake.silver.read("readmission_strict").select("number_of_discharges")
    ) == [(10,)]


def test_key_questions_report_reads_persisted_gold_with_separate_layer_roots(
    spark, messy_dir, tmp_path
):
    roots = {layer: tmp_path / f"the {layer} store" for layer in LAYERS}
    job_args = ["job", "key_questions_report", "--output"]
    target_args = [f"--into-{layer}-root={root}" for layer, root in roots.items()]
    cli.main(
        [
            *job_args,
            f"{tmp_path}/first",
            "--data",
            messy_dir,
            *target_args,
            "--into-prefix",
            "asked_",
        ],
        spark,
    )
    initial_files = [sorted(root.rglob("*.parquet")) for root in roots.values()]
    cli.main(
        [
            *job_args,
            f"{tmp_path}/again",
            *(f"--{layer}-root={root}" for layer, root in roots.items()),
        ],
        spark,
    )
    assert all(initial_files) and initial_files == [
        sorted(root.rglob("*.parquet")) for root in roots.values()
    ]
    expected_rows = collect_records(expected(messy_dir, "key_questions_report"))
    assert_same_rows(
        collect_records(spark.read.parquet(f"{tmp_path}/again")), expected_rows, 1e-7
    )
    report_df = JOBS["key_questions_report"](
        spark, Lakehouse.at(spark, *map(str, roots.values()))
    )
    assert all("gold%20store" in path for path in report_df.inputFiles())


@pytest.mark.parametrize(
    ("superseded_beds", "refused"), [("N/A", False), ("12.0", True)]
)
def test_configured_feed_runs_from_cli(spark, lake, tmp_path, superseded_beds, refused):
    header = "PRVDR_NUM,CRTFCTN_DT,CRTFD_BED_CNT\n"
    contents = {
        "z.csv": f"1f,2020-03-04,500\n1F,20200304,{superseded_beds}\nn,3/4/2020,1\n",
        "a.csv": "1F,03/04/2020,9\n1f,2020/03/04,10\n2020-03-04,N,2\nN,2020-03-04,3\n",
    }
    files = [
        {
            "file_name": name,
            "feed": "provider",
            "arrived_at": at(2026, month),
            "content": header + lines,
        }
        for month, (name, lines) in enumerate(contents.items(), start=1)
    ]
    actual_df = JOBS["configured_feed_run"](
        spark, write_tables(tmp_path, {"landing_files": files}), target=lake
    )
    certification_date = date(2020, 3, 4)
    run_metadata = ("certification", "bronze.certification", refused)
    expected_rows = [
        (None, certification_date, 3),
        ("1F", certification_date, 10),
        ("2020-03-04", None, 2),
        ("N", None, 1),
    ]
    assert collect_sorted_tuples(actual_df.drop("certification_bk_hash")) == [
        (*row, *run_metadata) for row in expected_rows
    ]
    assert spark.table(f"{lake.bronze.database}.certification").count() == 7
    assert len(lake.superseded()) == (0 if refused else 1)


def test_promoted_column_is_backfilled_and_ingested_from_new_files(
    spark, lake, tmp_path, monkeypatch
):
    rescued_values = [
        '{"Peer Group": " 2"}',
        '{"peer_group": "3", "beds": 7}',
        '{"PEER-GROUP": null}',
        '{"other": "x"}',
        "a,b",
    ]
    table = run.declare_history_table(lake, READMISSION)
    merged_silver = MergedSilver(lake.silver, READMISSION)
    rows = (
        {"facility_id": str(i), "rescued_data": content}
        for i, content in enumerate(rescued_values)
    )
    import_history(table, bronze(spark, READMISSION, *rows))
    start_merging(table.stream(), merged_silver).awaitTermination()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(AppendTable, "rewrite", None)
        repairs.promote_column(lake, READMISSION, "peer_group")

    (tmp_path / "readmission").mkdir()
    (tmp_path / "readmission/new.csv").write_text(
        "Facility ID,Peer Group,Other\n5,4,y\n"
    )
    for _ in range(2):
        command(lake, "promote", "--feeds", "readmission", "--column", "peer_group")
        command(
            lake,
            "run",
            "--feeds",
            "readmission",
            "--steps",
            "bronze",
            "--landing",
            str(tmp_path),
        )
        for bronze_df in (
            spark.table(table.name),
            Dataset(spark, lake).bronze(READMISSION),
        ):
            assert collect_sorted_tuples(
                bronze_df.select(
                    "facility_id", "peer_group", "rescued_data", "source_data"
                )
            ) == [
                ("0", " 2", None, "a.csv"),
                ("1", "3", '{"beds":7}', "a.csv"),
                ("2", None, None, "a.csv"),
                ("3", None, '{"other": "x"}', "a.csv"),
                ("4", None, "a,b", "a.csv"),
                ("5", "4", '{"other":"y"}', "new.csv"),
            ]
    start_merging(
        run.declare_history_table(lake, READMISSION).stream(), merged_silver
    ).awaitTermination()
    assert (
        collect_sorted_tuples(merged_silver.table.read().select("rows_seen"))
        == [(1,)] * 6
    )


def test_withdrawn_files_are_excluded_from_silver_but_retained_in_bronze(spark, lake):
    deliveries = [
        ("1", "a.csv", 2021),
        ("1", "b.csv", 2022),
        ("1", "c.csv", 2023),
        ("2", "c.csv", 2023),
        ("3", "a.csv", 2021),
    ]
    rows = (
        BASE_READMISSION_ROW
        | {
            "facility_id": facility_id,
            "source_data": file_name,
            "load_timestamp": at(year),
            "footnote": file_name,
        }
        for facility_id, file_name, year in deliveries
    )
    table = run.declare_history_table(lake, READMISSION)
    import_history(table, bronze(spark, READMISSION, *rows))

    def run_and_read_silver(name: str, *options: str) -> dict:
        command(lake, name, "--feeds", "readmission", *options)
        silver_df = lake.silver.read("readmission")
        assert silver_df.schema == READMISSION.silver_schema
        return dict(silver_df.select("facility_id", "footnote").collect())

    assert run_and_read_silver("run", "--steps", "silver") == {
        "1": "c.csv",
        "2": "c.csv",
        "3": "a.csv",
    }
    assert run_and_read_silver("withdraw", "--files", "c.csv", "unknown.csv") == {
        "1": "b.csv",
        "3": "a.csv",
    }
    assert run_and_read_silver("withdraw", "--files", "b.csv") == {
        "1": "a.csv",
        "3": "a.csv",
    }
    assert run_and_read_silver("run", "--steps", "silver") == {
        "1": "a.csv",
        "3": "a.csv",
    }
    assert table.read().count() == len(deliveries)


def test_withdrawing_no_files_keeps_all_rows(spark, messy_dir):
    outcome_counts_df = (
        JOBS["withdraw_bad_deliveries"](spark, messy_dir, files=[])
        .groupBy("outcome")
        .count()
    )
    assert collect_sorted_tuples(outcome_counts_df) == [
        ("kept", len(expected(messy_dir, "silver_readmission")))
    ]


def test_import_history_is_idempotent_and_rejects_different_history(spark, lake):
    table = run.declare_history_table(lake, READMISSION)
    for _ in range(2):
        import_history(table, bronze(spark, READMISSION, BASE_READMISSION_ROW))
    with pytest.raises(ValueError, match="another history"):
        import_history(
            table,
            bronze(spark, READMISSION, BASE_READMISSION_ROW, BASE_READMISSION_ROW),
        )
    assert table.read().count() == 1
