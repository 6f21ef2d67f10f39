from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from carestrata.operators import columns
from tests.made_up import at
from tests.support import collect_sorted_tuples


def test_normalize_headers_is_idempotent(spark):
    df = columns.normalize_headers(
        spark.sql("VALUES (1, 2, 3)").toDF(" Facility ID ", "Rate (%)", "Campus No.")
    )
    assert (
        df.columns
        == columns.normalize_headers(df).columns
        == ["facility_id", "rate", "campus_no"]
    )


@pytest.mark.parametrize(
    ("headers", "named"), [(["A B", "A-B"], "'A B', 'A-B'"), (["a", "%"], "'%'")]
)
def test_normalize_headers_error_lists_invalid_headers(spark, headers, named):
    with pytest.raises(ValueError, match=named):
        columns.normalize_headers(spark.sql("VALUES (1, 2)").toDF(*headers))


def test_selected_columns_must_exist(spark):
    df = spark.sql("VALUES (1, 2, 3)").toDF("a", "b.c", "d")
    assert collect_sorted_tuples(columns.select_columns(df, ["b.c", "a"])) == [(2, 1)]
    with pytest.raises(ValueError, match="missing columns: .'A'"):
        columns.select_columns(df, ["A"])


def test_renames_apply_in_order_and_skip_missing_columns(spark):
    df = spark.sql("VALUES (1, 2)").toDF("a", "x")
    assert columns.rename(df, {"a": "b", "b": "c", "z": "y", "X": "w"}).columns == [
        "c",
        "x",
    ]


def test_clear_null_tokens_only_affects_string_columns(spark):
    df = spark.sql("VALUES ('0', '0', 0)").toDF("a", "b", "c")
    assert collect_sorted_tuples(columns.clear_null_tokens(df, ["0"])) == [
        (None, None, 0)
    ]
    assert collect_sorted_tuples(
        columns.clear_null_tokens(df, ["0"], ["b", "absent"])
    ) == [("0", None, 0)]


def test_case_rules(spark):
    df = spark.sql("VALUES ('aB c', 'aB c', 'aB c', 'aB c')").toDF("a", "b", "c", "d")
    rules = {"a": "upper", "b": "lower", "c": "proper", "d": "wavy", "absent": "upper"}
    assert collect_sorted_tuples(columns.set_case(df, rules)) == [
        ("AB C", "ab c", "Ab C", "aB c")
    ]


def test_cast_columns_handles_mixed_types(spark):
    df = spark.sql("VALUES ('1.25', DATE '2020-07-01', 20200701, 7, 'x')").toDF(
        "a", "b", "c", "d", "e"
    )
    types = {
        "a": "decimal(4,2)",
        "b": "date",
        "c": "date",
        "d": "string",
        "e": "int",
        "absent": "int",
    }
    assert collect_sorted_tuples(columns.cast_columns(df, types)) == [
        (Decimal("1.25"), date(2020, 7, 1), date(2020, 7, 1), "7", None)
    ]


def test_audit_columns_overwrite_source_data_and_preserve_source_code(spark):
    df = spark.sql("VALUES ('provider', 'a.csv', now())").toDF(
        "source_code", "source_data", "load_timestamp"
    )
    result_df = columns.with_audit_columns(df, "bronze.provider", at(2030))
    assert collect_sorted_tuples(result_df) == [
        ("provider", "bronze.provider", at(2030))
    ]
