"""Exactly-once ingestion of landed CSV files into an append-only bronze table."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from carestrata.sources.lakehouse import Layer
from carestrata.sources.landing import CsvBatch, LandingZone, infer_columns
from carestrata.sources.storage import Location
from carestrata.sources.tables import AppendTable, read_folders
from carestrata.streaming.triggers import get_ingested_files, start_available_now

FILES_PER_BATCH = 50_000

_ADDED_COLUMNS = "rescued_data string, source_data string, source_code string, load_timestamp timestamp"
_FILE_LOG_COLUMNS = (
    "file_name string, status string, header_names string, missing_columns string, unknown_columns string, "
    "data_lines bigint, load_timestamp timestamp, file_path string"
)
# Batch IDs for regular loads start at 0.
_HISTORY_BATCH = -1


def read_stored_schema(table_root: Location) -> StructType | None:
    """Return a bronze table's stored schema, including columns added later, or None before the first load."""
    schema_files = table_root.matching("_schema*.json")
    return (
        StructType.fromJson(json.loads((table_root / schema_files[-1]).read_text()))
        if schema_files
        else None
    )


def delivered_columns(schema: StructType) -> list[str]:
    return schema.names[: schema.names.index("rescued_data")]


def save_schema(table_root: Location, columns: Sequence[str]) -> StructType:
    """Save a bronze table's schema. A later schema must have more columns to supersede it."""
    source_fields = [StructField(name, StringType()) for name in columns]
    schema = StructType([*source_fields, *StructType.fromDDL(_ADDED_COLUMNS)])
    if not source_fields or len({*schema.names, AppendTable.BATCH_COLUMN}) <= len(
        schema
    ):
        raise ValueError(
            f"a feed needs columns that differ from each other and from {_ADDED_COLUMNS}: {columns}"
        )
    (table_root / f"_schema_{len(columns):05d}.json").write_text(schema.json())
    return schema


def declare_bronze_table(
    layer: Layer, feed: str, columns: Sequence[str] = ()
) -> AppendTable:
    """Declare a feed's bronze table. `columns` is used only if no schema has been stored yet."""
    root = layer.root / feed
    return layer.declare(
        AppendTable, feed, read_stored_schema(root) or save_schema(root, columns)
    )


def import_history(table: AppendTable, rows: DataFrame) -> None:
    """Backfill bronze rows loaded elsewhere. Reimporting the same rows is a no-op; different rows raise ValueError."""
    if table.has_batch(_HISTORY_BATCH):
        checksum = F.sum(
            F.xxhash64(
                *(name for name in rows.columns if name in table.schema.names)
            ).cast("decimal(28)")
        )
        imported_df = read_folders(
            table.root, [f"{table.BATCH_COLUMN}={_HISTORY_BATCH}"], table.schema
        )
        if imported_df.agg(checksum).first() != rows.agg(checksum).first():
            raise ValueError(f"{table.name} has already taken over another history")
    table.append(rows, _HISTORY_BATCH)


class BronzeLoader:
    """Loads one feed's landing folder into `table` and records per-file audit details in `file_log`.

    The file log, not the checkpoint, determines whether a file is new. A lost or rolled-back checkpoint therefore
    causes the folder to be read again, but no rows are lost or duplicated.

    If `columns` is omitted, the first load infers them from the headers of the files landed so far. `folder` is the
    landing zone subfolder and defaults to the feed name.
    """

    def __init__(
        self,
        layer: Layer,
        zone: LandingZone,
        feed: str,
        columns: Sequence[str] = (),
        folder: str = "",
    ):
        self.zone = zone
        self.feed = feed
        self.folder = folder or feed
        if not columns and not read_stored_schema(layer.root / feed):
            columns = infer_columns(zone.lines(self.folder))
        self.table = declare_bronze_table(layer, feed, columns)
        self.file_log = layer.declare(
            AppendTable, f"{feed}_files", StructType.fromDDL(_FILE_LOG_COLUMNS)
        )

    @property
    def columns(self) -> list[str]:
        return delivered_columns(self.table.schema)

    def start(
        self,
        files_per_batch: int = FILES_PER_BATCH,
        after_batch: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Start ingesting new files. `after_batch` is called with the ID of each processed batch."""

        def write_batch(lines_df: DataFrame, batch_id: int) -> None:
            self._store(lines_df)
            if after_batch:
                after_batch(batch_id)

        return start_available_now(
            self.zone.stream_lines(self.folder, files_per_batch),
            self.table,
            write_batch,
        )

    def run(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Ingest all new files, wait for completion and return the full bronze table."""
        self.start(files_per_batch).awaitTermination()
        return self.table.read()

    def _store(self, lines_df: DataFrame) -> None:
        """Commit a batch's rows and log entries atomically, then move the entries into the file log."""
        last_batch_id = max(self.table.batches(), default=_HISTORY_BATCH)
        loaded_files_df = None
        if last_batch_id > _HISTORY_BATCH:
            self.table.register(last_batch_id)
            self.file_log.adopt_companion(self.table, last_batch_id)
            # Legacy log entries have a file name but no path.
            loaded_files_df = self.file_log.read().select(
                F.coalesce("file_path", "file_name").alias("file_path")
            )
        batch = CsvBatch(
            self.zone,
            self.folder,
            lines_df,
            self.columns,
            get_ingested_files(self.table),
            loaded_files_df,
        )
        if batch.file_count:
            bronze_df = batch.rows().withColumn("source_code", F.lit(self.feed))
            self.table.append(
                bronze_df,
                last_batch_id + 1,
                companion=batch.files.select(self.file_log.schema.names),
            )
            self.file_log.adopt_companion(self.table, last_batch_id + 1)
