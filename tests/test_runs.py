"""Check end-to-end pipeline runs against each layer's SQL applied in sequence."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from carestrata import cli, sql_definitions
from carestrata.feeds import FEEDS
from carestrata.jobs import JOBS
from carestrata.plans import run
from carestrata.plans.dataset import Dataset
from carestrata.streaming.replay import create_landing_zone_from_archive
from tests.support import (
    assert_same_rows,
    expected,
    connect_duckdb,
    collect_records,
    collect_sorted_tuples,
)


def get_result_after_ingestion(
    data_dir: str, query_name: str, *, with_history: bool
) -> list[dict]:
    """Return a query's result after loading the archived files into bronze, timestamped by arrival time."""
    connection = connect_duckdb(data_dir)
    for feed in FEEDS:
        connection.register("loaded", expected(data_dir, f"bronze_{feed.name}"))
        connection.sql(
            f"""CREATE TABLE all_{feed.name} AS
                SELECT * FROM raw_{feed.name} WHERE {with_history}
                UNION ALL
                SELECT loaded.* EXCLUDE (is_rescued), arrived_at
                FROM loaded JOIN landing_files ON file_name = source_data;
                CREATE OR REPLACE VIEW raw_{feed.name} AS SELECT * FROM all_{feed.name}"""
        )
    return collect_records(
        connection.sql(sql_definitions.build_statement(query_name)).to_arrow_table()
    )


def test_pipeline_run_is_idempotent(spark, lake, messy_dir):
    landing_zone = create_landing_zone_from_archive(
        Dataset(spark, messy_dir).archive, dated=True
    )

    def run_and_collect():
        fact_rows = collect_sorted_tuples(
            run.run_all(lake, landing_zone, stable_keys=True)
        )
        keys_df = spark.table(f"{lake.silver.database}.provider").select(
            "provider_sk", "provider_bk_hash"
        )
        return (
            fact_rows,
            collect_sorted_tuples(keys_df),
            [
                spark.table(f"{lake.bronze.database}.{feed.name}").count()
                for feed in FEEDS
            ],
        )

    assert run_and_collect() == run_and_collect()


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_silver_has_declared_schema_and_unique_surrogate_keys(spark, sample_dir, feed):
    silver_df = JOBS[f"silver_{feed.name}"](spark, sample_dir)
    assert silver_df.schema == feed.silver_schema
    assert (
        silver_df.select(feed.surrogate_column).dropna().distinct().count()
        == silver_df.count()
    )


@pytest.fixture
def landing(sample_dir, tmp_path) -> str:
    for file in pq.read_table(f"{sample_dir}/landing_files.parquet").to_pylist():
        (tmp_path / "landing" / file["feed"]).mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / file["feed"] / file["file_name"]).write_bytes(
            file["content"].encode()
        )
    return str(tmp_path / "landing")


def test_streaming_tables_match_batch_rebuild(spark, landing, tmp_path, capsys):
    lake_args = ["--root", str(tmp_path / "lake"), "--prefix", "streamed_"]
    cli.main(
        [
            "run",
            *lake_args,
            "--landing",
            landing,
            "--steps",
            "bronze",
            "silver",
            "streams",
        ]
    )
    for feed in FEEDS:
        merged_df, rebuilt_df = (
            spark.table(f"streamed_silver.{feed.name}{suffix}")
            for suffix in ("_merged", "")
        )
        assert_same_rows(
            collect_records(merged_df),
            collect_records(rebuilt_df.select(feed.hash_column, *feed.types)),
        )
    for table in ("load_monitor", "excess_alerts", "condition_totals"):
        assert not spark.table(f"streamed_gold.{table}").isEmpty()
    cli.main(["run", *lake_args, "--steps", "silver", "--feeds", "provider"])
    cli.main(["superseded", *lake_args])
    assert (
        capsys.readouterr().out
        == f"file:{tmp_path}/lake/silver/provider/version-000000001\n"
    )


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


@pytest.mark.parametrize(
    "arguments",
    ["run --landing x", "run --root x", "job stale_providers --data x --set days=1"],
)
def test_cli_rejects_incomplete_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
