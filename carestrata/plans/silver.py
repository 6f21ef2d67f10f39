"""Transform a feed's bronze history into typed silver rows.

Only the key hash is computed before the single shuffle. Other columns are parsed after deduplication, and
only if the caller selects them.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.feeds.spec import Feed
from carestrata.functions.keys import key_to_hex
from carestrata.operators.columns import column, select_columns, with_audit_columns
from carestrata.operators.constraints import ConstraintViolation
from carestrata.operators.joins import lookup_join
from carestrata.operators.latest import latest_per_key
from carestrata.operators.sieve import KeyBloomFilter
from carestrata.operators.surrogate_keys import with_stable_keys, with_unique_keys
from carestrata.sources.lakehouse import Layer
from carestrata.sources.scratch import stage_for_shuffle
from carestrata.sources.tables import SnapshotTable

YEAR = "performance_year"


def add_key_hash(bronze: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Select the feed's raw bronze columns and add the business key hash. Fails if a column is missing."""
    names = list(dict.fromkeys([*feed.precedence, *feed.lineage, *extra_cols]))
    return select_columns(bronze.withColumns(feed.tie_values), names).select(
        "*", feed.key_hash
    )


def cast_to_silver_types(
    hashed_df: DataFrame, feed: Feed, *extra_cols: Column | str
) -> DataFrame:
    """Select the key hash, typed business columns and lineage. `extra_cols` are evaluated on the bronze columns."""
    return hashed_df.select(
        feed.hash_column, *feed.values.values(), *feed.lineage, *extra_cols
    )


def clean_rows(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Convert all bronze rows to the silver format without deduplicating."""
    return cast_to_silver_types(add_key_hash(bronze, feed), feed)


def get_current_rows(
    bronze: DataFrame, feed: Feed, *, packed: bool = False
) -> DataFrame:
    """Return the latest row per key, with its source file and load timestamp.

    `packed` uses binary hashes to sort and shuffle less data, but a join on the hash can't reuse the partitioning.
    """
    hashed_df = add_key_hash(bronze, feed)
    latest_df = (
        deduplicate_keyed_rows(hashed_df, feed)
        if packed
        else latest_per_key(hashed_df, [feed.hash_column], feed.precedence)
    )
    return cast_to_silver_types(latest_df, feed)


def deduplicate_per_load(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Keep the highest-precedence row per key and load timestamp."""
    keys = [feed.hash_column, "load_timestamp"]
    return cast_to_silver_types(
        latest_per_key(add_key_hash(bronze, feed), keys, feed.precedence), feed
    )


def deduplicate_keyed_rows(
    hashed_df: DataFrame, feed: Feed, *group_cols: str
) -> DataFrame:
    """Keep the latest row per key hash and `group_cols`. Hashes are shuffled as binary."""
    key = feed.hash_column
    packed_df = latest_per_key(
        hashed_df.withColumn(key, F.unhex(key)), [key, *group_cols], feed.precedence
    )
    return packed_df.withColumn(key, key_to_hex(F.col(key)))


def merge_latest_rows(
    existing_df: DataFrame | None, new_df: DataFrame, feed: Feed, *group_cols: str
) -> DataFrame:
    """Merge new hashed rows into the existing deduplicated rows, if any, using `deduplicate_keyed_rows`.

    Only existing rows whose key may be in `new_df` are compared. The result can be reread without a shuffle.
    """
    if existing_df is None:
        return stage_for_shuffle(deduplicate_keyed_rows(new_df, feed, *group_cols))
    candidates_df, unchanged_df = KeyBloomFilter(
        new_df, [feed.hash_column], new_df.count()
    ).split(existing_df)
    return unchanged_df.unionByName(
        stage_for_shuffle(
            deduplicate_keyed_rows(candidates_df.unionByName(new_df), feed, *group_cols)
        )
    )


def get_withdrawals_table_name(feed: Feed) -> str:
    """Return the name of the silver table that lists the feed's withdrawn files in `source_data`."""
    return f"{feed.name}_withdrawn"


def exclude_withdrawn_files(layer: Layer, feed: Feed, bronze: DataFrame) -> DataFrame:
    """Filter out bronze rows loaded from withdrawn files."""
    name = get_withdrawals_table_name(feed)
    return (
        lookup_join(bronze, layer.read(name), ["source_data"], "left_anti")
        if layer.has(name)
        else bronze
    )


def require_parseable(bronze: DataFrame, feed: Feed) -> None:
    """Raise `ConstraintViolation` if a strict column has an unparseable value, even in a superseded row."""
    if not feed.strict_fields:
        return
    lenient_feed = replace(feed, strict=False)
    counts = []
    for field in feed.strict_fields:
        raw_value = (
            feed.text(field.source)
            if field.source_type == "string"
            else column(field.source)
        )
        counts.append(
            F.count_if(
                raw_value.isNotNull() & lenient_feed.values[field.name].isNull()
            ).alias(field.name)
        )
    if failures := {
        name: count
        for name, count in bronze.agg(*counts).first().asDict().items()
        if count
    }:
        raise ConstraintViolation(
            f"feed {feed.name} is strict, but some cells are not readable: {failures}"
        )


def declare_table(
    layer: Layer, feed: Feed, *, name: str = "", check_unique: bool = False
) -> SnapshotTable:
    return layer.declare(
        SnapshotTable,
        name or feed.name,
        feed.silver_schema,
        required=(feed.surrogate_column, feed.hash_column),
        unique=(feed.surrogate_column,) if check_unique else (),
        partition_by=(YEAR,) if feed.types.get(YEAR) == "int" else (),
    )


def write_table(
    layer: Layer,
    feed: Feed,
    current_df: DataFrame,
    *,
    name: str = "",
    stable_keys: bool = False,
    at: datetime | None = None,
) -> DataFrame:
    """Overwrite the feed's silver table (or table `name`) with deduplicated rows and return the stored rows.

    Surrogate keys are regenerated unless `stable_keys` is set, which requires a join with the existing table.
    """
    table = declare_table(layer, feed, name=name, check_unique=stable_keys)
    if stable_keys:
        keyed_df = with_stable_keys(
            current_df, table.read(), feed.surrogate_column, feed.hash_column
        )
    else:
        keyed_df = with_unique_keys(current_df, feed.surrogate_column)
    return table.replace(with_audit_columns(keyed_df, f"bronze.{feed.name}", at))


def rebuild(
    layer: Layer,
    feed: Feed,
    bronze: DataFrame,
    *,
    stable_keys: bool = False,
    at: datetime | None = None,
) -> DataFrame:
    """Rebuild the silver table from the full bronze history, excluding withdrawn files."""
    active_df = exclude_withdrawn_files(layer, feed, bronze)
    require_parseable(active_df, feed)
    return write_table(
        layer,
        feed,
        get_current_rows(active_df, feed, packed=not stable_keys),
        stable_keys=stable_keys,
        at=at,
    )
