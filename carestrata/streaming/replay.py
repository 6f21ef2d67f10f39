"""Replay of stored data through the streams, for backfills and restart testing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.sources.landing import LandingZone
from carestrata.sources.scratch import new_scratch_folder
from carestrata.sources.splits import PARQUET_OPTIONS
from carestrata.sources.tables import stream_parquet

NUM_BATCHES = 3


def create_landing_zone_from_archive(
    archive_df: DataFrame, *, dated: bool = False
) -> LandingZone:
    """Create a landing zone from archived files. If `dated`, rows are timestamped with their file's arrival time."""
    zone = LandingZone(
        new_scratch_folder(archive_df.sparkSession),
        escaped_names=True,
        arrivals=archive_df if dated else None,
    )
    zone.unpack(archive_df)
    return zone


class Replay:
    """Replays a table as a `stream`, split into batches by row hash rather than load order."""

    def __init__(self, rows: DataFrame, num_batches: int = NUM_BATCHES):
        scratch_dir = new_scratch_folder(rows.sparkSession)
        self._waiting = scratch_dir / "waiting"
        self._arrived = scratch_dir / "arrived"
        batched_df = rows.withColumn(
            "delivery", F.pmod(F.xxhash64("*"), F.lit(num_batches))
        )
        batched_df.write.partitionBy("delivery").options(**PARQUET_OPTIONS).parquet(
            self._waiting.path
        )
        self._arrived.make_folder()
        self.stream = stream_parquet(self._arrived, rows.schema)

    def deliver(self, batch_index: int) -> None:
        """Move a batch into the stream's source folder. `batch_index` is zero-based."""
        batch_dir = self._waiting / f"delivery={batch_index}"
        if batch_dir.exists():
            batch_dir.rename_to(self._arrived / str(batch_index))
