"""Helpers for running this package's Arrow functions on executors in size-bounded batches."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import carestrata
from carestrata.sources.scratch import new_scratch_folder

SLICE_BYTES = 2 << 20
# A task holds several off-heap copies of its batch, in the executor and in its Python worker.
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this library so executors can import it even if it is only installed on the driver."""
    context = spark.sparkContext
    root = Path(carestrata.__file__).parent
    if context in _contexts_with_package or not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in root.rglob("*.py"):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    zip_path = new_scratch_folder(spark) / f"carestrata-{uuid.uuid4().hex}.zip"
    zip_path.write_bytes(buffer.getvalue())
    context.addPyFile(zip_path.uri)
    _contexts_with_package.add(context)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice's `text` column holds at most `slice_bytes` plus one whole text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
        )
        for start, count in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, count)


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship the package and apply `mapInArrow`. Sets the session's Arrow batch limit to BATCH_BYTES if unset."""
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df.mapInArrow(
        lambda batches: function(_release_memory_between_batches(batches)), schema
    )


def map_texts(
    df: DataFrame,
    function: Callable[[pa.Array], dict],
    result_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the non-null binary `text` column with `function`'s `result_schema` columns, one value per text."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            passthrough = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            yield pa.record_batch(passthrough | function(batch["text"]))

    return map_partitions(
        df, process_batches, f"{schema_to_ddl(df.drop('text'))}, {result_schema}"
    )


def schema_to_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def _release_memory_between_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Release unused Arrow memory to the OS between batches, so long-lived workers don't stay at peak usage."""
    for batch in batches:
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        yield batch
