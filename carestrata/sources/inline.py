"""Embed configuration data, such as code lists or model parameters, as literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def array_literal(values: list, dtype: ArrayType | str) -> Column:
    """Build an array of strings, numbers or structs from a single JSON literal instead of one literal per element."""
    return F.from_json(F.lit(json.dumps(values)), dtype)


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings and numbers that can be read without starting a Python worker."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(array_literal(records, ArrayType(row_type)))
    )
