"""Column cleaning transforms, each a single projection, for use with `DataFrame.transform`.

Only `select_columns` requires its columns to exist. The other transforms skip rules for missing columns, so one
rule set can serve several schemas. Names are matched exactly, regardless of the session's case sensitivity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.delimited import normalize_name
from carestrata.functions.keys import business_key
from carestrata.functions.parsing import DATE_FORMATS, parse_as
from carestrata.functions.text import apply_case_rule, null_if_token


def column(name: str) -> Column:
    """Reference a top-level column, even if its name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize all column names; raise if any normalized name is empty or duplicated."""
    normalized_names = [normalize_name(name) for name in df.columns]
    name_counts = Counter(normalized_names)
    if invalid_names := [
        old
        for old, new in zip(df.columns, normalized_names, strict=True)
        if not new or name_counts[new] > 1
    ]:
        raise ValueError(f"headers are empty or alike once normalized: {invalid_names}")
    return df.toDF(*normalized_names)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly the given columns, in order; raise if any is missing."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in columns if name not in existing_cols]:
        raise ValueError(f"missing columns: {missing_cols}")
    return df.select(*map(column, columns))


def apply_renames(name: str, renames: Mapping[str, str]) -> str:
    """Apply `renames` to a name in order. Renames chain: a -> b followed by b -> c maps a to c."""
    return reduce(
        lambda current, rule: rule[1] if current == rule[0] else current,
        renames.items(),
        name,
    )


def rename(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    return df.toDF(*(apply_renames(name, renames) for name in df.columns))


def clear_null_tokens(
    df: DataFrame, tokens: Collection[str], columns: Collection[str] | None = None
) -> DataFrame:
    """Replace exact matches of `tokens` with null in the given string columns (all of them by default)."""
    string_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and (columns is None or name in columns)
    ]
    return _transform_columns(
        df, string_cols, lambda name: null_if_token(column(name), tokens)
    )


def set_case(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Convert each column in `rules` to `upper`, `lower` or `proper` case."""
    return _transform_columns(
        df, rules, lambda name: apply_case_rule(column(name), rules[name])
    )


def cast_value(
    value: Column,
    from_type: str,
    to_type: str,
    *,
    date_formats: Sequence[str] = DATE_FORMATS,
    strict: bool = False,
) -> Column:
    """Cast a value to `to_type`. Strings are parsed, as are numbers like 20200701 when casting to date."""
    if from_type == to_type:
        return value
    if from_type == "string" or (
        to_type == "date" and not from_type.startswith("timestamp")
    ):
        return parse_as(
            value.cast("string"), to_type, date_formats=date_formats, strict=strict
        )
    return value.cast(to_type) if strict else value.try_cast(to_type)


def cast_columns(
    df: DataFrame,
    target_types: Mapping[str, str],
    *,
    date_formats: Sequence[str] = DATE_FORMATS,
    strict: bool = False,
) -> DataFrame:
    """Cast columns to their `target_types`. Invalid values become null, or fail the job if `strict`."""
    source_types = dict(df.dtypes)
    return _transform_columns(
        df,
        target_types,
        lambda name: cast_value(
            column(name),
            source_types[name],
            target_types[name],
            date_formats=date_formats,
            strict=strict,
        ),
    )


def with_business_key(
    df: DataFrame, name: str, key_cols: Sequence[str], *, unambiguous: bool = False
) -> DataFrame:
    return df.withColumn(
        name,
        business_key(
            [column(key_col) for key_col in key_cols], unambiguous=unambiguous
        ),
    )


def with_audit_columns(
    df: DataFrame, source: str, loaded_at: datetime | Column | None = None
) -> DataFrame:
    """Set `source_data` to the input location and `load_timestamp` to `loaded_at` (default: current time)."""
    load_timestamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    return df.withColumns(
        {"source_data": F.lit(source), "load_timestamp": load_timestamp}
    )


def _transform_columns(
    df: DataFrame, columns: Collection[str], build_expr: Callable[[str], Column]
) -> DataFrame:
    return df.select(
        *(
            build_expr(name).alias(name) if name in columns else column(name)
            for name in df.columns
        )
    )
