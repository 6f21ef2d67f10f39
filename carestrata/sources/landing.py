"""Read CSV files from landing folders, mapping fields to a fixed schema by each file's header.

Spark's CSV source maps fields by position, so a reordered header would silently swap values. Instead, files
are read as text, split across tasks as usual, and each line is joined to its file's column layout.
Multiline records are not supported: quoted fields can't contain line breaks.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carestrata.functions.delimited import (
    validate_header,
    header_names,
    is_valid_header,
    name_array,
    split_fields,
)
from carestrata.operators.joins import BROADCAST_BYTES
from carestrata.operators.latest import first_per_key
from carestrata.sources.scratch import materialize
from carestrata.sources.splits import read_in_small_splits
from carestrata.sources.storage import Location
from carestrata.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS

log = logging.getLogger(__name__)

MAX_INFERRED_COLUMNS = 10_000
# Most incoming files are only a few kilobytes, so pack many into each task to amortize task overhead.
FILES_PER_TASK = 256


@dataclass(frozen=True)
class LandingZone:
    """A folder with one subfolder of incoming files per feed.

    `escaped_names` indicates that file names are percent-encoded. `arrivals` (file_name, arrived_at)
    provides arrival timestamps for backfilled files, whose rows would otherwise all get the load time.
    """

    root: Location
    escaped_names: bool = False
    arrivals: DataFrame | None = None

    def lines(self, feed: str) -> DataFrame:
        """Read the non-blank lines of the feed's current files."""
        return self._lines(self.root.spark.read, feed)

    def read(self, feed: str, columns: Sequence[str]) -> DataFrame:
        """Return the rows that a full load of the feed would produce, without touching any table."""
        return CsvBatch(self, feed, materialize(self.lines(feed)), columns).rows()

    def stream_lines(self, feed: str, files_per_batch: int) -> DataFrame:
        """Stream the non-blank lines of the feed's files. Each micro-batch contains whole files."""

        def read_stream(spark: SparkSession) -> DataFrame:
            return self._lines(
                spark.readStream.options(
                    maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
                ),
                feed,
            )

        return read_in_small_splits(self.root.spark, read_stream, FILES_PER_TASK)

    def unpack(self, archive_df: DataFrame) -> None:
        """Write archived files (feed, file_name, content) to the zone from the executors, skipping existing files."""
        if not self.escaped_names:
            raise ValueError(
                "archived names can be any text, so they need a zone with escaped names"
            )
        root_uri = self._arrow_uri()

        def write_partition(files: Iterator[Row]) -> None:
            def escape_name(name: str) -> str:
                # Spark would skip a name like "_x" or ".x" as hidden, and try to decompress "x.gz".
                return re.sub(
                    r"^[._]|\.(?!csv$)",
                    lambda match: f"%{ord(match[0]):02X}",
                    quote(name, safe=""),
                )

            fs, root = FileSystem.from_uri(root_uri)
            for file in files:
                folder = f"{root}/{escape_name(file.feed)}"
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                target_path = f"{folder}/{escape_name(file.file_name)}"
                if fs.get_file_info(target_path).is_file:
                    continue
                fs.create_dir(folder)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(file.content.encode())
                fs.move(temp_path, target_path)

        archive_df.select("feed", "file_name", "content").foreachPartition(
            write_partition
        )

    def identify(self, feed: str, file_uri: Column) -> list[Column]:
        """Derive `file_path` and `file_name`. The path is relative to the feed folder, so it survives moving the zone."""
        path = _percent_decode(
            F.regexp_replace(
                file_uri,
                rf"^[^:/]+:(//[^/]*)?(/[^/]+){{{(self.root / feed).depth}}}/",
                "",
            )
        )
        name = F.substring_index(path, "/", -1)
        return [
            path.alias("file_path"),
            (_percent_decode(name) if self.escaped_names else name).alias("file_name"),
        ]

    def _arrow_uri(self) -> str:
        """Return the zone's URI for PyArrow, which can write exact file names but has no Hadoop credentials."""
        self.root.make_folder()
        uri = re.sub(r"^s3[an]:", "s3:", self.root.uri)
        try:
            fs, root = FileSystem.from_uri(uri)
            if fs.get_file_info(root).type != FileType.Directory:
                raise FileNotFoundError(root)
        except (ArrowException, OSError) as error:
            hint = (
                "give it credentials through the environment, or choose another folder"
            )
            raise OSError(
                f"archived files are landed by PyArrow, which can't reach {uri}; {hint}"
            ) from error
        return uri

    def _lines(self, reader, feed: str) -> DataFrame:
        folder = self.root / feed
        folder.make_folder()
        lines_df = reader.text(
            folder.path, lineSep="\n", recursiveFileLookup=True
        ).select(
            F.col("_metadata.file_path").alias("address"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.expr(
                r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
            ).alias("line"),
        )
        return lines_df.filter(F.col("line").rlike(r"\S"))


class CsvBatch:
    """A batch of complete CSV files from one feed, supplied as text lines and parsed into `columns`.

    Files listed in `file_uris_df` that have no lines get the status `empty`. Files whose `file_path`
    is in `loaded_files_df` are skipped.

    `lines_df` is scanned twice, for headers and for data rows, and line IDs depend on scan position.
    Its partitioning must therefore be deterministic, as in a micro-batch or a materialized DataFrame.
    """

    def __init__(
        self,
        zone: LandingZone,
        feed: str,
        lines_df: DataFrame,
        columns: Sequence[str],
        file_uris_df: DataFrame | None = None,
        loaded_files_df: DataFrame | None = None,
    ):
        self._columns = columns
        self._lines = _with_line_ids(lines_df)
        file_id_cols = zone.identify(feed, F.col("address"))
        files_df = _extract_headers(self._lines).select("*", *file_id_cols)
        if file_uris_df is not None:
            all_files_df = files_df.unionByName(
                file_uris_df.select(*file_id_cols), allowMissingColumns=True
            )
            files_df = first_per_key(all_files_df, ["file_path"], [F.desc("address")])
        if loaded_files_df is not None:
            files_df = files_df.join(
                loaded_files_df.select("file_path"), "file_path", "left_anti"
            )
        self.files = materialize(
            _with_load_timestamp(self._layouts(files_df), zone.arrivals)
        )
        self.file_count, self._layout_bytes, rejected_count, sample_file = (
            self.files.selectExpr(
                "count(*)",
                "sum(3 * octet_length(address) + octet_length(unknown_columns)"
                " + 4 * size(known_at) + 24 * size(unknown_at) + 128)",
                "count_if(status = 'rejected')",
                "min(file_name) FILTER (WHERE status = 'rejected')",
            ).first()
        )
        if rejected_count:
            log.warning(
                "%d file(s) rejected for an empty or repeated column name: %s, ...",
                rejected_count,
                sample_file,
            )

    def rows(self) -> DataFrame:
        """Parse each data line into string columns, adding `rescued_data`, `source_data` and `load_timestamp`.

        Empty and missing fields are null. `rescued_data` holds the raw line if its field count differs from
        the header's. Otherwise it holds the non-empty unknown columns as a JSON object, or null if there are none.
        """
        parsed_df = (
            self._lines.join(self._usable_layouts(), "address")
            .filter("line_id != header_id")
            .withColumn("fields", split_fields(F.col("line")))
        )
        unknown_sql = "map_filter(transform_values(unknown_at, (name, at) -> get(fields, at)), (name, v) -> v != '')"
        return parsed_df.selectExpr(
            *(
                f"nullif(get(fields, known_at[{i}]), '') AS `{name}`"
                for i, name in enumerate(self._columns)
            ),
            f"""CASE WHEN size(fields) != width THEN line
                     WHEN size(unknown_at) > 0 THEN nullif(to_json({unknown_sql}), '{{}}')
                END AS rescued_data""",
            "file_name AS source_data",
            "load_timestamp",
        )

    def _layouts(self, files_df: DataFrame) -> DataFrame:
        actual_names = F.col("names")
        expected_names = name_array(self._columns)

        def get_field_index(name: Column) -> Column:
            return (F.array_position(actual_names, name) - 1).cast("int")

        unknown_names = F.array_except(actual_names, expected_names)
        return files_df.select(
            "address",
            "file_path",
            "file_name",
            *validate_header(actual_names, expected_names),
            F.zeroifnull("data_lines").alias("data_lines"),
            "header_id",
            F.size(actual_names).alias("width"),
            F.transform(expected_names, get_field_index).alias("known_at"),
            F.map_from_arrays(
                unknown_names, F.transform(unknown_names, get_field_index)
            ).alias("unknown_at"),
        )

    def _usable_layouts(self) -> DataFrame:
        """Return the valid files' layouts, broadcast when small enough to avoid shuffling the lines."""
        valid_df = self.files.filter("status NOT IN ('rejected', 'empty')")
        return (
            F.broadcast(valid_df)
            if (self._layout_bytes or 0) <= BROADCAST_BYTES
            else valid_df
        )


def infer_columns(lines_df: DataFrame) -> list[str]:
    """Return the distinct column names from all valid headers, ordered by their most frequent position."""
    headers_df = _extract_headers(_with_line_ids(lines_df)).filter(
        is_valid_header(F.col("names"))
    )
    column_stats = (
        headers_df.select(F.posexplode("names").alias("position", "name"))
        .groupBy("name")
        .agg(
            F.mode("position", deterministic=True).alias("position"),
            F.count("*").alias("files"),
        )
        .orderBy("position", F.desc("files"), "name")
        .take(MAX_INFERRED_COLUMNS + 1)
    )
    if not 0 < len(column_stats) <= MAX_INFERRED_COLUMNS:
        raise ValueError(
            f"the landed headers must name 1 to {MAX_INFERRED_COLUMNS} columns to give a schema"
        )
    return [row.name for row in column_stats]


def _with_line_ids(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("line_id", F.monotonically_increasing_id())


def _extract_headers(indexed_lines_df: DataFrame) -> DataFrame:
    headers_df = indexed_lines_df.groupBy("address").agg(
        F.min(F.struct("block_start", "line_id", "line")).alias("header"),
        (F.count("*") - 1).alias("data_lines"),
    )
    return headers_df.withColumns(
        {
            "header_id": F.col("header.line_id"),
            "names": header_names(F.col("header.line")),
        }
    )


def _with_load_timestamp(
    files_df: DataFrame, arrivals_df: DataFrame | None
) -> DataFrame:
    if arrivals_df is None:
        return files_df.withColumn("load_timestamp", F.current_timestamp())
    latest_arrivals_df = arrivals_df.groupBy("file_name").agg(
        F.max("arrived_at").alias("load_timestamp")
    )
    joined_df = files_df.join(latest_arrivals_df, "file_name", "left")
    return joined_df.withColumn(
        "load_timestamp", F.coalesce("load_timestamp", F.current_timestamp())
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
