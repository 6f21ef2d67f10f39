"""Tests for ingesting synthetic files from an on-disk landing zone."""

from __future__ import annotations

import gzip
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from carestrata.sources.lakehouse import Layer
from carestrata.sources.landing import LandingZone
from carestrata.sources.storage import Location
from carestrata.sources.tables import AppendTable
from carestrata.streaming.ingest import BronzeLoader
from tests.support import get_executed_plan, settings, collect_sorted_tuples


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "visits").mkdir()
    return tmp_path / "visits"


@pytest.fixture
def zone(spark, folder) -> LandingZone:
    return LandingZone(Location(spark, str(folder.parent)))


@pytest.fixture
def loader(lake, zone) -> BronzeLoader:
    return BronzeLoader(lake.bronze, zone, "visits", ["id", "name"])


def test_maps_fields_by_name_and_rescues_schema_mismatches(folder, loader):
    messy_csv = '﻿\r\n ID ,Name\r\n010, p \r\n \t\n2,"q, ""r""",extra\n3\n4,""\n5,a\rb\n ID ,Name'
    (folder / "a 100%+.csv").write_bytes(messy_csv.encode())
    (folder / "b.csv").write_text("NAME,Peer Group,id\ns,,6\nt,x,7\n")
    (folder / "c.csv.gz").write_bytes(gzip.compress(b"id\n8\n"))
    assert collect_sorted_tuples(
        loader.run().select("id", "name", "rescued_data", "source_data", "source_code")
    ) == [
        (" ID ", "Name", None, "a 100%+.csv", "visits"),
        ("010", " p ", None, "a 100%+.csv", "visits"),
        ("2", 'q, "r"', '2,"q, ""r""",extra', "a 100%+.csv", "visits"),
        ("3", None, "3", "a 100%+.csv", "visits"),
        ("4", None, None, "a 100%+.csv", "visits"),
        ("5", "a\rb", None, "a 100%+.csv", "visits"),
        ("6", "s", None, "b.csv", "visits"),
        ("7", "t", '{"peer_group":"x"}', "b.csv", "visits"),
        ("8", None, None, "c.csv.gz", "visits"),
    ]


def test_rejected_files_are_logged_and_load_no_rows(folder, loader, caplog):
    (folder / "twice.csv").write_text("id,name,ID\n1,a,1\n2,b,2\n")
    (folder / "header.csv").write_text("name,id\n")
    assert loader.run().isEmpty()
    assert collect_sorted_tuples(
        loader.file_log.read().select("file_name", "status", "data_lines")
    ) == [
        ("header.csv", "reordered", 0),
        ("twice.csv", "rejected", 2),
    ]
    assert "twice.csv" in caplog.text


def test_blank_files_are_logged_as_empty(folder, loader):
    for name, content in {
        "zero.csv": b"",
        "blank.csv": b" \r\n\n",
        "mark.csv": b"\xef\xbb\xbf",
    }.items():
        (folder / name).write_bytes(content)
    assert loader.run().isEmpty()
    (folder / "full.csv").write_text("id,name\n1,a\n")
    assert loader.run().count() == 1
    assert collect_sorted_tuples(
        loader.file_log.read().select("file_name", "status", "data_lines")
    ) == [
        ("blank.csv", "empty", 0),
        ("full.csv", "same", 1),
        ("mark.csv", "empty", 0),
        ("zero.csv", "empty", 0),
    ]


def test_copied_layer_without_checkpoint_ingests_each_new_file_once(
    spark, lake, folder, loader, tmp_path_factory
):
    (folder / "a.csv").write_text("id,name\n1,a\n")
    loader.run()
    new_root = tmp_path_factory.mktemp("moved")
    shutil.copytree(
        lake.bronze.root.path.removeprefix("file:"),
        new_root / "bronze",
        ignore=lambda *_: ["_progress"],
    )
    shutil.copytree(folder, new_root / "new landing/visits")
    (new_root / "new landing/visits/b.csv").write_text("id,name\n2,b\n")
    layer = Layer(f"{lake.bronze.database}_copy", Location(spark, f"{new_root}/bronze"))
    new_loader = BronzeLoader(
        layer, LandingZone(Location(spark, f"{new_root}/new landing")), "visits"
    )
    for _ in range(2):
        assert collect_sorted_tuples(new_loader.run().select("id", "source_data")) == [
            ("1", "a.csv"),
            ("2", "b.csv"),
        ]


def test_unpack_fails_fast_on_filesystem_unsupported_by_arrow(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Location, "uri", "unknownfs://store/landing")
    with pytest.raises(OSError, match="can't reach unknownfs://store/landing"):
        LandingZone(Location(spark, str(tmp_path)), escaped_names=True).unpack(
            spark.range(0)
        )


def test_reruns_ingest_only_new_files_regardless_of_modification_time(folder, loader):
    (folder / "a.csv").write_text("id,name\n1,a\n1,a\n")
    assert [loader.run().count(), loader.run().count()] == [2, 2]
    (folder / "2001").mkdir()
    (folder / "2001/a.csv").write_text("id,name\n1,a\n")
    os.utime(folder / "2001/a.csv", (1e9, 1e9))
    assert [loader.run().count(), loader.run().count()] == [3, 3]


def test_schema_is_inferred_once_from_initial_headers(lake, folder, zone):
    with pytest.raises(ValueError, match="landed headers"):
        BronzeLoader(lake.bronze, zone, "visits")
    (folder / "a.csv").write_text("Visit ID,Name\n1,a\n")
    BronzeLoader(lake.bronze, zone, "visits").run()
    (folder / "b.csv").write_text("ward,visit_id\nw,2\n")
    for columns in ([], ["ward"]):
        new_loader = BronzeLoader(lake.bronze, zone, "visits", columns)
        assert new_loader.columns == ["visit_id", "name"]
    df = new_loader.run().select("visit_id", "name", "rescued_data")
    assert collect_sorted_tuples(df) == [("1", "a", None), ("2", None, '{"ward":"w"}')]


def test_rejects_columns_that_collide_with_lineage_columns(lake, zone):
    with pytest.raises(ValueError, match="differ"):
        BronzeLoader(lake.bronze, zone, "visits", ["id", "source_data"])


@pytest.mark.parametrize(
    ("owner", "step"), [(Location, "rename_to"), (AppendTable, "_add_partitions")]
)
@pytest.mark.parametrize("calls_before_stop", [0, 1, 2])
def test_load_recovers_from_failure_at_any_step(
    folder, loader, monkeypatch, owner, step, calls_before_stop
):
    for i in range(2):
        (folder / f"{i}.csv").write_text(f"id,name\n{i},a\n{i},b\n")
    original = getattr(owner, step)
    remaining_calls = iter(range(calls_before_stop))

    def inject_failure(*args):
        if next(remaining_calls, None) is None:
            raise OSError("power cut")
        return original(*args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(owner, step, inject_failure)
        loader.run(files_per_batch=1)
    assert loader.table.read().count() == (2 if calls_before_stop else 0)
    assert collect_sorted_tuples(loader.run().select("id", "name")) == [
        ("0", "a"),
        ("0", "b"),
        ("1", "a"),
        ("1", "b"),
    ]
    assert collect_sorted_tuples(loader.file_log.read().select("file_name")) == [
        ("0.csv",),
        ("1.csv",),
    ]


def test_large_file_is_split_into_partitions_without_shuffle(
    spark, folder, zone, loader
):
    (folder / "large.csv").write_text(
        "\n" * 5000 + "name,id\n" + "".join(f"n{i},{i}\n" for i in range(3000))
    )
    expected_rows = sorted((str(i), f"n{i}") for i in range(3000))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2048",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        df = zone.read("visits", ["id", "name"])
        assert df.rdd.getNumPartitions() > 10
        assert "Exchange hashpartitioning" not in get_executed_plan(df)
        assert (
            collect_sorted_tuples(df.select("id", "name"))
            == collect_sorted_tuples(loader.run().select("id", "name"))
            == expected_rows
        )


def test_layouts_above_size_threshold_are_joined_without_broadcast(
    spark, folder, zone, monkeypatch
):
    (folder / "a.csv").write_text("name,id\na,1\n")
    monkeypatch.setattr("carestrata.sources.landing.BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df = zone.read("visits", ["id", "name"]).select("id", "name")
        assert "Broadcast" not in get_executed_plan(df)
        assert collect_sorted_tuples(df) == [("1", "a")]
