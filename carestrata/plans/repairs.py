"""Maintenance operations for a populated lakehouse: adding a bronze column and withdrawing bad source files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.feeds import PROVIDER, READMISSION, Feed
from carestrata.functions.delimited import normal_name, normalize_name
from carestrata.functions.json_objects import parse_json_object, drop_json_keys
from carestrata.operators.columns import with_audit_columns
from carestrata.operators.joins import lookup_join
from carestrata.operators.sieve import KeyBloomFilter
from carestrata.plans import silver
from carestrata.plans.incremental import MergedSilver, get_merged_table_name
from carestrata.plans.run import declare_history_table
from carestrata.sources.lakehouse import Lakehouse
from carestrata.sources.scratch import stage_for_shuffle
from carestrata.sources.splits import read_in_small_splits
from carestrata.streaming.alerts import ExcessAlerts
from carestrata.streaming.current import ConditionTotals
from carestrata.streaming.ingest import delivered_columns, save_schema


def promote_column(lake: Lakehouse, feed: Feed, column_name: str) -> None:
    """Promote a rescued field to a bronze column for future loads, and backfill it for existing rows.

    Only batches containing the rescued field are rewritten, without a shuffle. The operation is idempotent:
    rerunning completes an interrupted promotion and is a no-op for a finished one.
    """
    if not column_name or column_name != normalize_name(column_name):
        raise ValueError(f"not a normalized column name: {column_name!r}")
    table = declare_history_table(lake, feed)
    if column_name not in delivered_columns(table.schema):
        save_schema(table.root, [*delivered_columns(table.schema), column_name])
        table = declare_history_table(lake, feed)
    if table.has_rewrite(column_name):
        return

    def is_promoted(key: Column) -> Column:
        return normal_name(key) == column_name

    rescued = F.col("rescued_data")
    batch = F.col(table.BATCH_COLUMN)
    entries = F.map_entries(F.when(rescued.contains("{"), parse_json_object(rescued)))
    promoted_entry = F.get(
        F.filter(entries, lambda entry: is_promoted(entry["key"])), 0
    )
    bronze = table.read().withColumn("_member", promoted_entry)
    affected_ids = [
        batch_id
        for (batch_id,) in bronze.filter("_member IS NOT NULL")
        .select(batch)
        .distinct()
        .collect()
    ]
    backfilled = bronze.filter(batch.isin(affected_ids)).withColumns(
        {
            column_name: F.coalesce(column_name, "_member.value"),
            "rescued_data": F.when(F.isnull("_member"), rescued).otherwise(
                drop_json_keys(rescued, is_promoted)
            ),
        }
    )
    table.rewrite(backfilled, column_name)


def withdraw_files(
    lake: Lakehouse, feed: Feed, files: DataFrame, current_rows: DataFrame | None = None
) -> DataFrame:
    """Permanently exclude source files from silver, and return the current rows with their source files.

    `files` is a single-column DataFrame of file names. Bronze is unchanged. The names are recorded first, so any
    later rebuild completes an interrupted withdrawal. Remaining rows keep their surrogate keys. The merged table,
    totals and alerts are also updated if they exist; their streams must not be running, and after an interruption
    the withdrawal must be rerun to update them.

    Silver doesn't track each row's source file, so all keys are recomputed unless the caller passes the stored
    `current_rows` of the present bronze history from which silver was built.
    """
    layer = lake.silver
    log_table = silver.get_withdrawals_table_name(feed)
    file_names = files.toDF("source_data").dropna()
    withdrawn_files = layer.replace(
        log_table,
        (
            file_names.union(layer.read(log_table))
            if layer.has(log_table)
            else file_names
        ).distinct(),
    )
    active_rows = silver.exclude_withdrawn_files(
        layer, feed, declare_history_table(lake, feed).read()
    )
    if current_rows is None:
        current_rows = stage_for_shuffle(
            silver.get_current_rows(active_rows, feed, packed=True)
        )
        silver.write_table(layer, feed, current_rows, stable_keys=True)
    else:
        current_rows = _repair_silver(lake, feed, current_rows, withdrawn_files)
    _repair_streamed_tables(lake, feed, withdrawn_files, active_rows)
    return current_rows


def _repair_silver(
    lake: Lakehouse, feed: Feed, current_rows: DataFrame, withdrawn_files: DataFrame
) -> DataFrame:
    """Recompute keys whose current row may come from a withdrawn file, and copy the other rows without a shuffle."""
    key = feed.hash_column
    table = silver.declare_table(lake.silver, feed, check_unique=True)
    removed = lookup_join(current_rows, withdrawn_files, ["source_data"], "left_semi")
    bloom_filter = KeyBloomFilter(removed, [key], removed.count())
    candidates, _ = bloom_filter.split(
        declare_history_table(lake, feed).read().withColumn(key, feed.key_hash)
    )
    restored = stage_for_shuffle(
        silver.get_current_rows(
            silver.exclude_withdrawn_files(lake.silver, feed, candidates),
            feed,
            packed=True,
        )
    )
    affected, unchanged = bloom_filter.split(
        read_in_small_splits(lake.spark, lambda spark: spark.read.table(table.name))
    )
    with_surrogate_keys = restored.join(
        affected.select(key, feed.surrogate_column), key, "left"
    )
    table.replace(
        with_audit_columns(
            unchanged.unionByName(with_surrogate_keys), f"bronze.{feed.name}"
        )
    )
    _, unchanged_current_rows = bloom_filter.split(current_rows)
    return unchanged_current_rows.unionByName(restored)


def _repair_streamed_tables(
    lake: Lakehouse, feed: Feed, withdrawn_files: DataFrame, active_rows: DataFrame
) -> None:
    is_readmission_feed = feed.name == READMISSION.name
    if is_readmission_feed and lake.gold.has(ConditionTotals.NAME):
        ConditionTotals(lake).withdraw(withdrawn_files, active_rows)
    elif lake.silver.has(get_merged_table_name(feed)):
        MergedSilver(lake.silver, feed).withdraw(withdrawn_files, active_rows)
    if is_readmission_feed and lake.gold.has(ExcessAlerts.NAME):
        ExcessAlerts(
            lake.gold, silver.declare_table(lake.silver, PROVIDER).read()
        ).retract_unfounded(active_rows)
