from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from carestrata.operators.constraints import ConstraintViolation
from carestrata.sources import scratch
from carestrata.sources.lakehouse import Lakehouse, Layer
from carestrata.sources.storage import Location
from carestrata.sources.tables import AppendTable, PartitionedTable, SnapshotTable
from tests.support import collect_sorted_tuples


def declare(layer: Layer, kind, **constraints):
    return layer.declare(
        kind, "things", StructType.fromDDL("name string, number int"), **constraints
    )


def make_sample_df(spark, values: str):
    return spark.sql(
        f"SELECT string(col1) AS name, int(col2) AS number FROM VALUES {values}"
    )


def make_failing_df(spark):
    return spark.range(0, 9, 1, 3).selectExpr(
        "IF(id = 8, raise_error('disk full'), 'x') AS name", "int(id) AS number"
    )


def with_new_database(layer: Layer) -> Layer:
    return Layer(f"{layer.database}_again", layer.root)


def test_snapshot_replace_resolves_columns_by_name_and_allows_self_reference(
    spark, lake
):
    table = declare(lake.silver, SnapshotTable)
    assert table.read().isEmpty()
    first_snapshot_df = table.replace(
        make_sample_df(spark, "('a', 1)").selectExpr("0 AS other", "number", "name")
    )
    table.replace(table.read().selectExpr("name", "number + 1 AS number"))
    assert collect_sorted_tuples(first_snapshot_df) == [("a", 1)]
    redeclared_table = declare(with_new_database(lake.silver), SnapshotTable)
    assert (
        collect_sorted_tuples(spark.table(table.name))
        == collect_sorted_tuples(redeclared_table.read())
        == [("a", 2)]
    )
    assert [
        collect_sorted_tuples(spark.read.parquet(folder.path))
        for folder in lake.superseded()
    ] == [[("a", 1)]]


def test_layer_reads_tables_without_catalog(spark, lake):
    with pytest.raises(FileNotFoundError):
        lake.gold.read("things")
    for values in ("('a', 1)", "('b', 2)"):
        lake.gold.replace("things", make_sample_df(spark, values))
    assert collect_sorted_tuples(with_new_database(lake.gold).read("things")) == [
        ("b", 2)
    ]


def test_rejected_and_failed_writes_leave_snapshot_unchanged(spark, lake):
    table = declare(lake.silver, SnapshotTable, required=("name",), unique=("number",))
    table.replace(make_sample_df(spark, "('a', 1)"))
    invalid_dfs_by_error = {
        "hold nulls": make_sample_df(spark, "('b', 2), (NULL, 3)"),
        "must be unique": make_sample_df(spark, "('b', 2), ('c', 2)"),
        "declares": spark.sql("SELECT 'b' AS name, 2.5 AS number"),
    }
    for error_pattern, invalid_df in invalid_dfs_by_error.items():
        with pytest.raises(ConstraintViolation, match=error_pattern):
            table.replace(invalid_df)
    with pytest.raises(Exception, match="disk full"):
        table.replace(make_failing_df(spark))
    assert collect_sorted_tuples(table.declare().read()) == [("a", 1)]


def test_redeclaring_table_with_different_types_is_rejected(lake):
    declare(lake.gold, SnapshotTable)
    with pytest.raises(ConstraintViolation, match="the catalog has"):
        lake.gold.declare(
            SnapshotTable, "things", StructType.fromDDL("name string, number bigint")
        )


def test_append_is_idempotent_and_atomic(spark, lake):
    table = declare(lake.bronze, AppendTable)
    for _ in range(2):
        table.append(make_sample_df(spark, "('a', 1)"), 0)
    with pytest.raises(Exception, match="disk full"):
        table.append(make_failing_df(spark), 1)
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.read.parquet(table.root.path))
        == [("a", 1, 0)]
    )
    table.append(make_sample_df(spark, "('b', 2)"), 1)
    redeclared_table = declare(with_new_database(lake.bronze), AppendTable)
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(redeclared_table.read())
        == [("a", 1, 0), ("b", 2, 1)]
    )


def test_batch_overwrites_only_affected_partitions(spark, lake):
    table = declare(
        lake.silver,
        PartitionedTable,
        required=("name", "number"),
        partition_by=("number",),
    )
    table.replace_partitions(make_sample_df(spark, "('a', 1), ('b', 2)"), 7)
    table.replace_partitions(make_sample_df(spark, "('c', 2), ('d', 3)"), 5)
    with pytest.raises(ConstraintViolation):
        table.replace_partitions(make_sample_df(spark, "('e', 1), (NULL, 2)"), 6)
    redeclared_table = declare(
        with_new_database(lake.silver), PartitionedTable, partition_by=("number",)
    )
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(redeclared_table.read())
        == [("a", 1), ("c", 2), ("d", 3)]
    )
    assert (
        collect_sorted_tuples(spark.table(table.name))
        == collect_sorted_tuples(spark.table(redeclared_table.name))
        == collect_sorted_tuples(table.read())
    )
    assert (table.partitions_of(5), table.has_batch(7), table.has_batch(6)) == (
        [(2,), (3,)],
        True,
        False,
    )
    assert [
        collect_sorted_tuples(spark.read.parquet(folder.path))
        for folder in lake.superseded()
    ] == [[("b", 2)]]


def test_partitioned_snapshot_preserves_schema_with_nulls_or_empty_input(spark, lake):
    for values, condition in (
        ("('a', 1), (NULL, 2)", "true"),
        ("(NULL, 3)", "true"),
        ("('b', 4)", "false"),
    ):
        input_df = make_sample_df(spark, values).filter(condition)
        for stored_df in (
            lake.gold.replace("things", input_df, "name"),
            lake.gold.read("things"),
        ):
            assert stored_df.dtypes == input_df.dtypes and collect_sorted_tuples(
                stored_df
            ) == collect_sorted_tuples(input_df)


def test_layers_use_separate_root_paths(spark, tmp_path):
    roots = [tmp_path / name for name in ("b", "it's silver", "g")]
    lake = Lakehouse.at(spark, *(f"{root}/" for root in roots), prefix="separate_")
    lake.create()
    assert collect_sorted_tuples(
        lake.silver.replace("things", make_sample_df(spark, "('a', 1)"))
    ) == [("a", 1)]
    assert spark.catalog.getDatabase("separate_gold").locationUri == f"file:{roots[2]}"
    assert [bool(list(root.rglob("*.parquet"))) for root in roots] == [
        False,
        True,
        False,
    ]


def test_reusing_database_with_different_root_is_rejected(spark, lake, tmp_path):
    lake.create()
    with pytest.raises(ValueError, match="use a prefix"):
        declare(
            Layer(lake.silver.database, Location(spark, str(tmp_path))), SnapshotTable
        )


def test_invalid_sql_identifiers_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="not a valid"):
        Lakehouse.under(spark, str(tmp_path), prefix="a; DROP ").create()


def test_rename_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    (folder / "a").write_text("é")
    with pytest.raises(FileExistsError):
        (folder / "a").write_text("other")
    assert (folder / "a").read_text() == "é"


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_folder(spark).path.startswith(
        Location(spark, scratch.get_checkpoint_folder(spark)).path
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
