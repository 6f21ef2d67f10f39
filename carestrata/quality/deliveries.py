"""Audits of input that doesn't match the expected schema: header drift and rescued data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.feeds import FEEDS, Feed
from carestrata.functions.delimited import (
    first_line,
    validate_header,
    header_names,
    line_count,
    name_array,
)
from carestrata.functions.json_objects import parse_json_object

UNPARSED = "(unparsed)"


def detect_header_drift(archive: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Compare each archived file's header with its feed's expected columns, without loading the file."""
    expected_cols = F.coalesce(
        *(
            F.when(F.col("feed") == feed.name, name_array(feed.sources))
            for feed in feeds
        )
    )
    headers_df = archive.select(
        "file_name",
        "feed",
        header_names(first_line(F.col("content"))).alias("names"),
        F.greatest(line_count(F.col("content")) - 1, F.lit(0))
        .cast("bigint")
        .alias("data_lines"),
    )
    return headers_df.select(
        "file_name",
        "feed",
        *validate_header(F.col("names"), expected_cols),
        "data_lines",
    )


def summarize_rescued_fields(bronze: DataFrame) -> DataFrame:
    """Report counts and first and last load times per rescued field. Unparsed lines are grouped as `UNPARSED`."""
    rescued = F.col("rescued_data")
    field_names = F.coalesce(
        F.array_distinct(F.map_keys(parse_json_object(rescued))),
        F.array(F.lit(UNPARSED)),
    )
    return (
        bronze.filter(rescued.isNotNull())
        .select(
            F.explode(field_names).alias("field_name"), "source_data", "load_timestamp"
        )
        .groupBy("field_name")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_distinct("source_data").alias("file_count"),
            F.min("load_timestamp").alias("first_loaded"),
            F.max("load_timestamp").alias("last_loaded"),
        )
    )
