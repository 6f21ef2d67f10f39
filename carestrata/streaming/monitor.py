"""Daily volume and data quality metrics for the bronze streams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carestrata.feeds import Feed
from carestrata.functions.instants import utc_date
from carestrata.plans.dataset import union_feeds
from carestrata.session import bind_to_session, clone_session
from carestrata.sources.lakehouse import Layer
from carestrata.sources.tables import SnapshotTable
from carestrata.streaming.triggers import start_available_now

# The source column in each feed that identifies the entity a row belongs to.
IDENTIFIER_COLUMNS = {
    "readmission": "facility_id",
    "provider": "prvdr_num",
    "medicare": "bene_geo_desc",
}

# Every batch commits every state store, and a few thousand daily rows don't need one store per cluster core.
_STATE_STORES = 4


def compute_daily_load_metrics(
    bronze_by_feed: Mapping[Feed, DataFrame], max_rescued_percent: float = 5
) -> DataFrame:
    """Count total, rescued and null-identifier rows by feed and UTC load day, for batch or streaming input."""

    def select_quality_columns(feed: Feed) -> DataFrame:
        is_unidentified = (
            feed.text(IDENTIFIER_COLUMNS[feed.name]).isNull().alias("is_unidentified")
        )
        return bronze_by_feed[feed].select(
            "load_timestamp", "rescued_data", is_unidentified
        )

    return (
        union_feeds(select_quality_columns, bronze_by_feed)
        .groupBy("feed", utc_date(F.col("load_timestamp")).alias("load_day"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.count("rescued_data").alias("rescued_rows"),
            F.count_if("is_unidentified").alias("unidentified_rows"),
            F.max("load_timestamp").alias("last_loaded"),
        )
        .withColumn(
            "needs_attention",
            F.col("rescued_rows") * 100 > F.col("raw_rows") * max_rescued_percent,
        )
    )


class LoadMonitor:
    """Maintains a table of `compute_daily_load_metrics` results.

    The state is just one row per feed and day, so there is no watermark and late rows are never dropped.
    """

    def __init__(
        self,
        layer: Layer,
        bronze_by_feed: Mapping[Feed, DataFrame],
        max_rescued_percent: float = 5,
    ):
        self._figures = compute_daily_load_metrics(bronze_by_feed, max_rescued_percent)
        self.table = layer.declare(SnapshotTable, "load_monitor", self._figures.schema)

    def start(self) -> StreamingQuery:
        stream_session = clone_session(
            self._figures.sparkSession,
            {"spark.sql.shuffle.partitions": str(_STATE_STORES)},
        )
        metrics_df = bind_to_session(self._figures, stream_session)
        return start_available_now(
            metrics_df, self.table, self._store, output_mode="complete"
        )

    def _store(self, metrics_df: DataFrame, batch_id: int) -> None:
        self.table.replace(metrics_df)
