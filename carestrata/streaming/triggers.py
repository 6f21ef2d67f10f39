"""Helpers to run streams with the available-now trigger and read the checkpoints stored with their tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carestrata.sources.tables import Table


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint doesn't match the one used to populate its table."""


def start_available_now(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes all unprocessed input to `table` and then stops.

    On restart, Spark replays the uncommitted batch with the same ID and rows, so `write_batch`
    must be idempotent.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", table.progress_folder.path).start()


def start_with_checkpoint_validation(
    stream_df: DataFrame, table: Table, write_batch: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Run `start_available_now` with checkpoint validation, for writers that deduplicate by batch ID.

    A lost or rolled-back checkpoint reuses old batch IDs for new rows. Each batch's offset log entry is therefore
    saved with the table, and an ID reused with a different entry raises an error instead of silently skipping rows.
    """

    def validate_and_write(batch_df: DataFrame, batch_id: int) -> None:
        offsets = (table.progress_folder / f"offsets/{batch_id}").read_text()
        saved_offsets_file = table.root / f"_batches/{batch_id}"
        if not saved_offsets_file.exists() and not table.has_batch(batch_id):
            saved_offsets_file.write_text(offsets)
        elif (
            not saved_offsets_file.exists() or saved_offsets_file.read_text() != offsets
        ):
            hint = f"restore {table.progress_folder.path}, or fill a new table"
            raise CheckpointMismatchError(
                f"{table.name} got its batch {batch_id} from another stream; {hint}"
            )
        write_batch(batch_df, batch_id)

    return start_available_now(stream_df, table, validate_and_write)


def get_ingested_files(table: Table) -> DataFrame:
    """Return the path (`address`) of every file in the checkpoint's source log, including empty files."""
    source_log_df = table.spark.read.schema("path string").json(
        (table.progress_folder / "sources/0").path
    )
    return source_log_df.dropna().toDF("address")
