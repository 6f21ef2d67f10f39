"""Value-level audits of bronze data cleaning. Each audit is one scan that shuffles only aggregated counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.feeds import Feed, Field
from carestrata.functions.measures import finite_or_null, total
from carestrata.functions.parsing import NUMERIC_PATTERNS, parse_as, parse_date
from carestrata.sources.inline import create_inline_table


def count_null_tokens(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count null tokens per column, along with near matches that differ only in case or padding."""
    text = F.col("cell_text")
    normalized_tokens = sorted({token.strip(" ").lower() for token in feed.null_tokens})
    counts_df = (
        bronze.unpivot([], feed.sources, "column_name", "cell_text")
        .filter(F.lower(F.trim(text)).isin(normalized_tokens))
        .groupBy(
            "column_name", "cell_text", text.isin(*feed.null_tokens).alias("is_token")
        )
        .agg(F.count("*").alias("raw_rows"))
    )
    return counts_df.withColumn(
        "share_of_rows", F.col("raw_rows") / bronze.agg(F.count("*")).scalar()
    )


def count_numeric_parse_failures(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count missing, parsed and unparseable values per numeric column, and report the most frequent failure."""

    def build_parse_result(field: Field) -> Column:
        text = feed.text(field.source)
        failure = F.when(parse_as(text, field.dtype).isNull(), text).alias("failure")
        return F.struct(
            F.lit(field.source).alias("column_name"),
            text.isNull().alias("absent"),
            failure,
        )

    numeric_fields = [field for field in feed.fields if field.dtype in NUMERIC_PATTERNS]
    results_df = bronze.select(
        F.inline(F.array(*map(build_parse_result, numeric_fields)))
    )
    counts_df = results_df.groupBy("column_name", "absent", "failure").agg(
        F.count("*").alias("cells")
    )
    is_missing = F.col("absent")
    is_failure = F.isnotnull("failure")
    cell_count = F.col("cells")
    return (
        _add_placeholder_rows(counts_df, [field.source for field in numeric_fields])
        .groupBy("column_name")
        .agg(
            total(F.when(is_missing, cell_count)).alias("absent_rows"),
            total(F.when(~is_missing & ~is_failure, cell_count)).alias("parsed_rows"),
            total(F.when(is_failure, cell_count)).alias("failed_rows"),
            F.min_by(
                "failure", F.when(is_failure, F.struct(-cell_count, "failure"))
            ).alias("top_failure"),
        )
    )


def count_date_formats(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count the values in each date column by format, including missing and unparseable values."""
    date_cols = [field.source for field in feed.fields if field.dtype == "date"]
    counts_df = (
        bronze.unpivot([], date_cols, "column_name", "cell")
        .groupBy("column_name", "cell")
        .count()
    )
    text = feed.text("cell")
    format_label = F.when(text.isNull(), "absent")
    for date_format in feed.date_formats:
        format_label = format_label.when(
            parse_date(text, [date_format]).isNotNull(), date_format
        )
    return (
        counts_df.withColumn("day", parse_date(text, feed.date_formats))
        .groupBy("column_name", format_label.otherwise("unreadable").alias("date_form"))
        .agg(
            F.sum("count").alias("raw_rows"),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, and the min, max and mean of its finite numbers."""

    def build_stack_args(name: str, dtype: str) -> str:
        target_type = (
            "double"
            if dtype in ("float", "double")
            else "bigint" if dtype in NUMERIC_PATTERNS else "string"
        )
        casts = (
            f"CAST({name if sql_type == target_type else 'NULL'} AS {sql_type})"
            for sql_type in ("string", "bigint", "double")
        )
        return f"'{name}', {', '.join(casts)}"

    stack_args = ", ".join(build_stack_args(name, dtype) for name, dtype in df.dtypes)
    unpivoted_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, text, whole, real)"
    )
    counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("cells")
    )
    is_not_null = F.expr("text IS NOT NULL OR whole IS NOT NULL OR real IS NOT NULL")
    cell_count = F.col("cells")
    number = F.coalesce(F.col("whole").cast("double"), finite_or_null(F.col("real")))
    return (
        _add_placeholder_rows(counts_df, df.columns)
        .groupBy("column_name")
        .agg(
            total(cell_count).alias("row_count"),
            total(F.when(~is_not_null, cell_count)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            (
                F.sum(number * cell_count)
                / F.sum(F.when(number.isNotNull(), cell_count))
            ).alias("mean_value"),
        )
    )


def _add_placeholder_rows(counts_df: DataFrame, column_names: list[str]) -> DataFrame:
    """Add a placeholder row per column so that every column is reported even if the table is empty."""
    placeholders_df = create_inline_table(
        counts_df.sparkSession, zip(column_names), "column_name string"
    )
    return counts_df.unionByName(placeholders_df, allowMissingColumns=True)
