"""Input DataFrames for jobs, read or derived from a data folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.feeds import FEEDS, MEDICARE, PROVIDER, READMISSION, Feed
from carestrata.plans import gold
from carestrata.plans.silver import (
    get_current_rows,
    exclude_withdrawn_files,
    cast_to_silver_types,
)
from carestrata.sources.extracts import read_extract
from carestrata.sources.lakehouse import Lakehouse, Layer
from carestrata.sources.splits import read_in_small_splits
from carestrata.sources.tables import get_batch_folders, read_folders
from carestrata.streaming.ingest import read_stored_schema

Source = str | Lakehouse


class Dataset:
    """Access to a lakehouse (an instance or its root path) or a folder of extracts such as `raw_<feed>.parquet`.

    Stored silver and gold tables are read directly. Missing tables are derived from the upstream layer as part of
    each query plan, and nothing is written. If `stored_gold` is false, gold is always derived. If `loaded_before`
    is set, all tables are derived from the bronze rows loaded before that time.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        *,
        stored_gold: bool = True,
        loaded_before: datetime | None = None,
    ):
        self.spark = spark
        self.lake = (
            source if isinstance(source, Lakehouse) else Lakehouse.under(spark, source)
        )
        self.extracts_folder = (
            source.bronze.root.path if isinstance(source, Lakehouse) else source
        )
        self.loaded_before = loaded_before
        self._stored_gold = stored_gold
        self._supplied: dict[Feed, DataFrame] = {}

    def extract(self, name: str) -> DataFrame:
        """Read a non-feed table. If the layers have separate roots, it is read from the bronze root."""
        return read_extract(self.spark, self.extracts_folder, name)

    def bronze(self, feed: Feed) -> DataFrame:
        """Return the feed's bronze history, limited by `loaded_before` if set."""
        root = self.lake.bronze.root / feed.name
        if schema := read_stored_schema(root):
            df = read_folders(root, get_batch_folders(root).values(), schema)
        else:
            extract_name = f"raw_{feed.name}"
            df = read_in_small_splits(
                self.spark,
                lambda spark: read_extract(spark, self.extracts_folder, extract_name),
            )
        return (
            df.filter(F.col("load_timestamp") < self.loaded_before)
            if self.loaded_before
            else df
        )

    def standing(self, feed: Feed) -> DataFrame:
        """Return the feed's bronze history, excluding withdrawn files."""
        return exclude_withdrawn_files(self.lake.silver, feed, self.bronze(feed))

    def silver(self, feed: Feed) -> DataFrame:
        """Return the feed's hash and business columns, with one row per key."""
        existing_df = self._supplied.get(feed) or self._stored(
            self.lake.silver, feed.name
        )
        return (existing_df or get_current_rows(self.standing(feed), feed)).drop(
            feed.surrogate_column, *feed.lineage
        )

    def supply(self, feed: Feed, get_latest_rows: Callable[[], DataFrame]) -> None:
        """Set the feed's silver for later queries: the stored table, or else keyed rows from `get_latest_rows()`."""
        self._supplied[feed] = self._stored(
            self.lake.silver, feed.name
        ) or cast_to_silver_types(get_latest_rows(), feed)

    @cached_property
    def archive(self) -> DataFrame:
        """Landing files for the known feeds, with columns file_name, feed, arrived_at and content."""
        return self.extract("landing_files").filter(
            F.col("feed").isin([feed.name for feed in FEEDS])
        )

    @cached_property
    def readmissions(self) -> DataFrame:
        return self.silver(READMISSION)

    @cached_property
    def providers(self) -> DataFrame:
        return self.silver(PROVIDER)

    @cached_property
    def medicare(self) -> DataFrame:
        return self.silver(MEDICARE)

    @cached_property
    def county_years(self) -> DataFrame:
        return gold.county_years(self.medicare)

    @cached_property
    def results(self) -> DataFrame:
        fact_df = self._stored(self.lake.gold, "readmission_fact")
        return fact_df or gold.build_hospital_results(self.readmissions, self.providers)

    @cached_property
    def fact(self) -> DataFrame:
        return self._stored(
            self.lake.gold, "readmission_fact"
        ) or gold.readmission_fact(self.readmissions, self.providers, self.county_years)

    @cached_property
    def typed_counties(self) -> DataFrame:
        return self._stored(self.lake.gold, "county_year") or gold.with_county_types(
            self.county_years, self.providers
        )

    @cached_property
    def county_table(self) -> DataFrame:
        counties_df = self._stored(self.lake.gold, "county_year")
        return counties_df or gold.county_table(
            self.county_years, self.providers, self.readmissions
        )

    @cached_property
    def scorecard(self) -> DataFrame:
        return self._stored(
            self.lake.gold, "hospital_scorecard"
        ) or gold.build_hospital_scorecard(self.readmissions)

    def _stored(self, layer: Layer, table_name: str) -> DataFrame | None:
        use_stored = not self.loaded_before and (
            self._stored_gold or layer is not self.lake.gold
        )
        return layer.read(table_name) if use_stored and layer.has(table_name) else None


def union_feeds(
    build_df: Callable[[Feed], DataFrame],
    feeds: Iterable[Feed] = FEEDS,
    label: str = "feed",
) -> DataFrame:
    """Union the DataFrames built for each feed, prepending a `label` column with the feed name."""
    return reduce(
        DataFrame.unionByName,
        (build_df(feed).select(F.lit(feed.name).alias(label), "*") for feed in feeds),
    )
