"""Parquet tables in the Spark catalog with atomic, validated writes.

Every write is staged in a hidden folder, validated there, committed with a single rename and then
registered in the catalog. The folders are the source of truth: redeclaring a table syncs the catalog with them,
which recovers from a failure between the last two steps and makes the table available to a new session. Each
table supports one writer at a time, and data is never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carestrata.operators.columns import select_columns
from carestrata.operators.constraints import (
    ConstraintViolation,
    require_not_null,
    require_unique,
)
from carestrata.sources.splits import (
    PARQUET_OPTIONS,
    with_concurrent_writers,
    read_in_small_splits,
)
from carestrata.sources.storage import Location, to_sql_literal

# Sidecar data committed atomically with a write, or a function that derives it from the written rows.
Companion = DataFrame | Callable[[DataFrame], DataFrame]

# By default a file stream ignores files that are a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_REQUIRED_PROPERTY = "required_columns"
_VERSION_PREFIX = "version-"
_SCHEMA_FILE = "_schema.json"
_PARTITIONS_FILE = "_partitions.json"
_COMPANION = "_companion"
_REWRITES = "_rewrites"


def stream_parquet(folder: Location, schema: StructType) -> DataFrame:
    """Stream all Parquet files that arrive in a folder or its subfolders."""

    def read_stream(spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True, **NO_FILE_AGE_LIMIT_OPTIONS
        )
        return reader.parquet(folder.path)

    return read_in_small_splits(folder.spark, read_stream)


def find_latest_version(root: Location) -> Location | None:
    """Return the latest version folder of the table at `root`, or None if it has never been written."""
    versions = root.names(_VERSION_PREFIX)
    return root / versions[-1] if versions else None


def read_version(version: Location) -> DataFrame:
    """Read one version of a snapshot table."""
    schema = StructType.fromJson(json.loads((version / _SCHEMA_FILE).read_text()))
    return select_columns(
        version.spark.read.schema(schema).parquet(version.path), schema.names
    )


def read_folders(
    root: Location, folders: Iterable[str], schema: StructType
) -> DataFrame:
    """Read the given folders under `root`, returning an empty DataFrame if there are none."""
    paths = [f"{root.path}/{folder}" for folder in folders]

    def read(spark: SparkSession) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths)

    return read_in_small_splits(root.spark, read) if paths else read(root.spark)


def get_batch_folders(root: Location) -> dict[str, str]:
    """Map each partition of the append table at `root` to its current folder."""
    pattern = f"{AppendTable.BATCH_COLUMN}=*"
    folders = [*root.matching(pattern), *root.matching(f"{_REWRITES}/*/{pattern}")]
    return {folder.rpartition("/")[2]: folder for folder in folders}


def list_superseded_folders(root: Location) -> list[Location]:
    """List the version or partition folders that the table at `root` no longer references."""
    current_folders = _list_current_folders(root)
    if not current_folders:
        return [root / version for version in root.names(_VERSION_PREFIX)[:-1]]
    all_folders = root.matching(
        f"{_VERSION_PREFIX}*" + "/*=*" * current_folders[0].count("/")
    )
    return [root / folder for folder in sorted(set(all_folders) - set(current_folders))]


@dataclass(frozen=True)
class Table:
    """A table definition: name, location, schema, and not-null and unique constraints."""

    name: str
    root: Location
    schema: StructType
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def progress_folder(self) -> Location:
        """Checkpoint location of the stream that writes to this table."""
        return self.root / "_progress"

    def read(self) -> DataFrame:
        return select_columns(self.spark.read.table(self.name), self.schema.names)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a write with this batch ID would be skipped as already committed."""
        return False

    def describe(self) -> DataFrame:
        """Return one row per column with its catalog definition and its total and non-null row counts."""
        table_df = self.read()
        required_columns = (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('{_REQUIRED_PROPERTY}')")
            .first()
            .value
        )
        column_stats = [
            F.struct(
                F.lit(position).alias("column_position"),
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                F.lit(name in required_columns.split(",")).alias("is_required"),
                F.count("*").alias("table_rows"),
                F.count(name).alias("filled_rows"),
            )
            for position, (name, dtype) in enumerate(table_df.dtypes, start=1)
        ]
        return table_df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    def _create(
        self, name: str, location: Location, partition_clause: str = ""
    ) -> None:
        location.make_folder()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({_format_columns_ddl(self.schema)}) USING parquet {partition_clause} "
            f"LOCATION {location.sql} TBLPROPERTIES ('{_REQUIRED_PROPERTY}' = '{','.join(self.required)}')"
        )

    def _conformed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        df = select_columns(df, [*self.schema.names, *extra_columns])
        self._check_types(df, "the write")
        return df

    def _draft(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        companion: Companion | None = None,
    ) -> Location:
        """Stage and validate `df` in a hidden folder. `companion` is written inside it, so one rename commits both."""
        staging_dir = self.root / f"_drafts/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).options(**PARQUET_OPTIONS).parquet(
            staging_dir.path
        )
        null_check_columns = [
            name for name in self.required if df.schema[name].nullable
        ]
        if null_check_columns or self.unique:
            staged_df = self.spark.read.schema(self.schema).parquet(staging_dir.path)
            require_not_null(staged_df, null_check_columns)
            for name in self.unique:
                require_unique(staged_df, name)
        if callable(companion):
            companion = companion(
                self.spark.read.schema(self.schema).parquet(staging_dir.path)
            )
        if companion is not None:
            companion.write.parquet((staging_dir / _COMPANION).path)
        return staging_dir

    def _check_types(self, df: DataFrame, origin: str) -> None:
        expected_dtypes = [
            (field.name, field.dataType.simpleString()) for field in self.schema
        ]
        if mismatched := [
            column for column in expected_dtypes if column not in df.dtypes
        ]:
            raise ConstraintViolation(
                f"{self.name} declares {mismatched}, but {origin} has {df.dtypes}"
            )

    def _add_partitions(self, name: str, folders: Mapping[str, str]) -> None:
        if folders:
            locations = {
                spec: to_sql_literal(f"{self.root.path}/{folder}")
                for spec, folder in folders.items()
            }
            clauses = (
                f"PARTITION ({spec}) LOCATION {location}"
                for spec, location in locations.items()
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")


class AppendTable(Table):
    """An append-only table with one partition per batch, which makes appends idempotent.

    Declaring it with new columns adds them to the schema; existing rows read as null in those columns.
    """

    BATCH_COLUMN = "load_batch"

    def declare(self) -> Self:
        self._create(
            self.name, self.root, f"PARTITIONED BY ({self.BATCH_COLUMN} bigint)"
        )
        catalog_df = self.spark.read.table(self.name)
        if new_fields := [
            field for field in self.schema if field.name not in catalog_df.columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_format_columns_ddl(new_fields)})"
            )
            catalog_df = self.spark.read.table(self.name)
        self._check_types(catalog_df, "the catalog")
        folders = get_batch_folders(self.root)
        self._add_partitions(self.name, folders)
        for spec, folder in folders.items():
            if folder != spec:
                self.spark.sql(
                    f"ALTER TABLE {self.name} PARTITION ({spec}) SET LOCATION {(self.root / folder).sql}"
                )
        return self

    def read(self) -> DataFrame:
        df = read_in_small_splits(self.spark, lambda spark: spark.read.table(self.name))
        return select_columns(df, [*self.schema.names, self.BATCH_COLUMN])

    def batches(self) -> list[int]:
        return sorted(
            int(name.partition("=")[2])
            for name in self.root.names(f"{self.BATCH_COLUMN}=")
        )

    def has_batch(self, batch_id: int) -> bool:
        return (self.root / self._partition(batch_id)).exists()

    def append(
        self, df: DataFrame, batch_id: int, companion: DataFrame | None = None
    ) -> None:
        """Append `df` unless this batch is already committed."""
        if not self.has_batch(batch_id):
            self._draft(self._conformed(df), companion=companion).rename_to(
                self.root / self._partition(batch_id)
            )
        self.register(batch_id)

    def adopt_companion(self, source: AppendTable, batch_id: int) -> None:
        """Move the companion data of a `source` batch into this table under the same batch ID."""
        partition = self._partition(batch_id)
        if not self.has_batch(batch_id):
            (source.root / f"{partition}/{_COMPANION}").rename_to(self.root / partition)
        self.register(batch_id)

    def register(self, batch_id: int) -> None:
        self._add_partitions(
            self.name, {self._partition(batch_id): self._partition(batch_id)}
        )

    def has_rewrite(self, reason: str) -> bool:
        return bool(self.root.matching(f"{_REWRITES}/*-{reason}"))

    def rewrite(self, batches_df: DataFrame, reason: str) -> None:
        """Replace whole batches with the rows in `batches_df`, which must include the batch column.

        The original files stay in place, so streaming readers of the table see no duplicates.
        """
        rewrites_dir = self.root / _REWRITES
        rewrites_dir.make_folder()
        staging_dir = self._draft(
            self._conformed(batches_df, self.BATCH_COLUMN), [self.BATCH_COLUMN]
        )
        staging_dir.rename_to(
            rewrites_dir / f"{len(rewrites_dir.names()):09d}-{reason}"
        )
        self.declare()

    def stream(self) -> DataFrame:
        return stream_parquet(self.root, self.schema)

    def _partition(self, batch_id: int) -> str:
        return f"{self.BATCH_COLUMN}={batch_id}"


class _VersionedTable(Table):
    """A table that writes each version to a numbered folder, so a write can read the data it replaces."""

    def _version_number(self) -> int:
        return max(
            (int(name.split("-")[1]) for name in self.root.names(_VERSION_PREFIX)),
            default=0,
        )

    def _next_version(self, suffix: str = "") -> Location:
        return self.root / f"{_VERSION_PREFIX}{self._version_number() + 1:09d}{suffix}"


class SnapshotTable(_VersionedTable):
    """A table whose entire contents are overwritten atomically.

    The catalog stores only the version's location, and Spark discovers the partitions under it. A single statement
    therefore swaps all partitions, and partition pruning still works.
    """

    def declare(self) -> Self:
        latest_version = find_latest_version(self.root)
        self._create(self.name, latest_version or self.root / "empty")
        if latest_version:
            self._point_at(latest_version)
        self._check_types(self.spark.read.table(self.name), "the catalog")
        return self

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows. A failed write leaves the old contents intact."""
        staging_dir = self._draft(self._conformed(df), self.partition_by)
        version = self._next_version()
        (staging_dir / _SCHEMA_FILE).write_text(self.schema.json())
        staging_dir.rename_to(version)
        self._point_at(version)
        return self.read()

    def _point_at(self, version: Location) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {version.sql}")


class PartitionedTable(_VersionedTable):
    """A table with integer partition columns, where a batch overwrites only the partitions it contains.

    Each version has a manifest of all current partition folders, so a single rename commits the batch. The table is
    exposed in the catalog as a view, which a single statement repoints to each new version.
    """

    def declare(self) -> Self:
        if self.spark.catalog.tableExists(self.name):
            self._check_types(self.spark.read.table(self.name), "the catalog")
        self._point_at(self._version_number())
        return self

    def read(self, partitions: Collection[tuple[int, ...]] | None = None) -> DataFrame:
        """Read committed rows, bypassing the catalog. If `partitions` is given, others are pruned before listing."""
        folders = _list_current_folders(self.root)
        selected = (
            folder
            for folder in folders
            if partitions is None or _parse_partition_values(folder) in partitions
        )
        return read_folders(self.root, selected, self.schema)

    def folder_counts(self) -> Counter[tuple[int, ...]]:
        """Return the number of folders in each partition."""
        return Counter(map(_parse_partition_values, _list_current_folders(self.root)))

    def companion(self, schema: StructType) -> DataFrame | None:
        """Return the companion data committed with the latest batch, or None if there is none."""
        version = find_latest_version(self.root)
        return (
            read_folders(version, [_COMPANION], schema)
            if version and (version / _COMPANION).exists()
            else None
        )

    def has_batch(self, batch_id: int) -> bool:
        return bool(self.root.matching(f"{_VERSION_PREFIX}*-batch-{batch_id}"))

    def partitions_of(self, batch_id: int) -> list[tuple[int, ...]]:
        """Return the partitions written by a batch."""
        return sorted(
            map(
                _parse_partition_values,
                self.root.matching(
                    f"{_VERSION_PREFIX}*-batch-{batch_id}/{self._pattern}"
                ),
            )
        )

    def replace_partitions(
        self,
        df: DataFrame,
        batch_id: int | None,
        companion: Companion | None = None,
        extended: Collection[tuple[int, ...]] = (),
        cleared: Collection[tuple[int, ...]] = (),
    ) -> None:
        """Overwrite the partitions present in `df`, except those in `extended`, which are appended to.

        Partitions in `cleared` are truncated even if `df` has no rows for them. `batch_id` is None for a repair.
        """
        # Partition by copies of the columns so that the files retain every column and can be read on their own.
        copies = {f"in_{name}": F.col(name) for name in self.partition_by}
        staging_dir = self._draft(
            with_concurrent_writers(self._conformed(df).withColumns(copies)),
            list(copies),
            companion,
        )
        version = self._next_version(
            "-repair" if batch_id is None else f"-batch-{batch_id}"
        )
        written = [
            f"{version.path.rpartition('/')[2]}/{folder}"
            for folder in staging_dir.matching(self._pattern)
        ]
        replaced = (
            set(map(_parse_partition_values, written))
            .difference(extended)
            .union(cleared)
        )
        retained = [
            folder
            for folder in _list_current_folders(self.root)
            if _parse_partition_values(folder) not in replaced
        ]
        (staging_dir / _PARTITIONS_FILE).write_text(json.dumps(retained + written))
        staging_dir.rename_to(version)
        self._point_at(self._version_number())

    @property
    def _pattern(self) -> str:
        return "/".join(["*=*"] * len(self.partition_by))

    def _catalog_partition(self, folder: str) -> str:
        values = map("{}={}".format, self.partition_by, _parse_partition_values(folder))
        return ", ".join([*values, f"_version={int(folder.split('-')[1])}"])

    def _point_at(self, version_number: int) -> None:
        """Register a backing table for the latest version, repoint the view to it and drop older backing tables."""
        database, name = self.name.split(".")
        backing_table = f"{self.name}__v{version_number}"
        versioned_table = replace(
            self, schema=StructType([*self.schema, *StructType.fromDDL("_version int")])
        )
        versioned_table._create(
            backing_table,
            self.root,
            f"PARTITIONED BY ({', '.join(self.partition_by)}, _version)",
        )
        self._add_partitions(
            backing_table,
            {
                self._catalog_partition(folder): folder
                for folder in _list_current_folders(self.root)
            },
        )
        columns = ", ".join(f"`{column}`" for column in self.schema.names)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {columns} FROM {backing_table}"
        )
        for table in self.spark.sql(
            f"SHOW TABLES IN {database} LIKE '{name}__v*'"
        ).collect():
            if not table.tableName.endswith(f"__v{version_number}"):
                self.spark.sql(f"DROP TABLE {database}.{table.tableName}")


def _list_current_folders(root: Location) -> list[str]:
    version = find_latest_version(root)
    has_manifest = version is not None and (version / _PARTITIONS_FILE).exists()
    return json.loads((version / _PARTITIONS_FILE).read_text()) if has_manifest else []


def _parse_partition_values(folder: str) -> tuple[int, ...]:
    return tuple(int(name.partition("=")[2]) for name in folder.split("/")[1:])


def _format_columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in fields
    )
