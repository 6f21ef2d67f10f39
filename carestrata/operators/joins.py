"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.sources.inline import create_inline_table

BROADCAST_BYTES = 64 << 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a lookup table on `join_keys` and the optional `where` condition, adding its non-key columns.

    Adaptive query execution (AQE) broadcasts a small lookup table and otherwise splits skewed partitions
    across tasks. It skips the split when an aggregation before or after the join reuses the join's
    shuffle. Also joining on the hash of the keys prevents that reuse, while filters on a key are still
    pushed down to both sides.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    equality_op = "<=>" if match_nulls else "="
    condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    dtypes = dict(df.dtypes)
    condition &= F.hash(*join_keys) == F.hash(
        *(F.col(alias).try_cast(dtypes[key]) for key, alias in key_aliases.items())
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        condition if where is None else condition & where,
        how,
    )
    return joined_df.drop(*key_aliases.values())


def attach_labels(
    df: DataFrame, code_col: str, labels: Mapping[str, str], label_col: str
) -> DataFrame:
    """Add `label_col` from a code-to-label mapping. Rows with an unmapped or null code get a null label."""
    lookup_df = create_inline_table(
        df.sparkSession, labels.items(), f"`{code_col}` string, `{label_col}` string"
    )
    size_bytes = sum(len(text.encode()) for pair in labels.items() for text in pair)
    return lookup_join(
        df,
        F.broadcast(lookup_df) if size_bytes <= BROADCAST_BYTES else lookup_df,
        [code_col],
    )
