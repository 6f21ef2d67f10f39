from __future__ import annotations

import csv
import hashlib
import io
import math
import random
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from carestrata.functions import delimited, instants, keys, measures, parsing, text
from tests.made_up import at
from tests.support import settings


def apply_column_function(spark, function, values, dtype="string") -> list:
    df = spark.range(1).select(
        F.explode(F.array(*(F.lit(value).cast(dtype) for value in values))).alias(
            "cell"
        )
    )
    return df.select(function(F.col("cell"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("dtype", "cases"),
    [
        (
            "int",
            {
                "12": 12,
                " 12\t": 12,
                "+007": 7,
                "12.0": None,
                "1,234": None,
                "1e2": None,
                "2147483648": None,
            },
        ),
        (
            "int",
            {
                "": None,
                "-": None,
                "\x0112": None,
                "\xa012": None,
                "١٢": None,
                None: None,
            },
        ),
        ("bigint", {"2147483648": 2147483648, "9" * 20: None}),
        ("double", {"1e2": 100.0, ".5": 0.5, " 5. ": 5.0}),
        ("double", {" -INF ": -math.inf, "Infinity": math.inf, "1e400": math.inf}),
        (
            "double",
            {
                "15%": None,
                "1,05": None,
                "5d": None,
                "1.5F": None,
                "0x1p3": None,
                "-NaN": None,
                ".": None,
            },
        ),
        ("float", {"1.00000001": 1.0, "1e39": math.inf}),
        (
            "date",
            dict.fromkeys(["07/01/2020", "2020/07/01", "20200701"], date(2020, 7, 1)),
        ),
        (
            "date",
            dict.fromkeys(
                [
                    "2020-07-01",
                    "7/1/2020",
                    "02/30/2020",
                    " 20200701",
                    "20200701\n",
                    "00000101",
                ]
            ),
        ),
        ("boolean", {"true": True, "maybe": None}),
    ],
)
def test_parsing_is_consistent_across_ansi_modes(spark, ansi, dtype, cases):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(
            spark, lambda col: parsing.parse_as(col, dtype), cases
        ) == list(cases.values())


def test_strict_parsing_error_includes_invalid_value(spark):
    assert apply_column_function(
        spark, lambda col: parsing.parse_as(col, "int", strict=True), ["1", None]
    ) == [1, None]
    with pytest.raises(PySparkException, match="not readable as int: 1,234"):
        spark.range(1).select(
            parsing.parse_as(F.lit("1,234"), "int", strict=True)
        ).collect()


def test_custom_date_formats_are_tried_in_order(spark):
    formats = ["dd.MM.yyyy", "MM.dd.yyyy", "M/d/yyyy", "d MMM yyyy"]
    date_strings = ["02.03.2020", "02.13.2020", "7/1/2020", "5 Mar 2021", "02x03x2020"]
    expected_dates = [
        date(2020, 3, 2),
        date(2020, 2, 13),
        date(2020, 7, 1),
        date(2021, 3, 5),
        None,
    ]
    assert (
        apply_column_function(
            spark, lambda col: parsing.parse_date(col, formats), date_strings
        )
        == expected_dates
    )


def test_null_tokens_require_exact_match(spark):
    actual = apply_column_function(
        spark,
        lambda col: text.null_if_token(col, ["N/A", ""]),
        ["N/A", "n/a", " N/A", "", "N/A N/A"],
    )
    assert actual == [None, "n/a", " N/A", None, "N/A N/A"]


def test_proper_case_splits_words_only_on_ascii_spaces(spark):
    names = ["ST. MARY'S WINSTON-SALEM", "ÉCOLE\xa0DU  ÑU"]
    actual = apply_column_function(
        spark, lambda col: text.apply_case_rule(col, "proper"), names
    )
    assert actual == ["St. Mary's Winston-salem", "École\xa0du  Ñu"]


def test_normalizes_names_and_codes_for_comparison(spark):
    assert apply_column_function(
        spark, text.comparable_name, ["  a   é ", " ", "a\xa0b"]
    ) == ["A É", None, "A\xa0B"]
    assert apply_column_function(
        spark, text.comparable_code, [" 0010f ", "000", "0 1"]
    ) == ["10F", None, " 1"]


def test_business_keys_skip_nulls_unless_unambiguous(spark):
    df = spark.sql(
        "VALUES ('a', NULL, 'b'), ('a', 'b', NULL), ('a|b', NULL, NULL), (NULL, NULL, NULL)"
    )
    key_columns = [F.col(name) for name in df.columns]
    hashes_df = df.select(
        keys.business_key(key_columns), keys.business_key(key_columns, unambiguous=True)
    )
    default_hashes, unambiguous_hashes = zip(*hashes_df.collect(), strict=True)
    assert list(default_hashes) == [
        hashlib.md5(key).hexdigest() for key in (b"a|b", b"a|b", b"a|b", b"")
    ]
    assert len(set(unambiguous_hashes)) == 4


def test_split_fields_round_trips_csv_records(spark):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 5))
        ]
        for _ in range(150)
    ]
    records.append(['"x",' * 20_000, "end"])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        apply_column_function(
            spark, delimited.split_fields, buffer.getvalue().splitlines()
        )
        == records
    )


def test_header_normalization_matches_in_python_and_spark(spark):
    headers = [" Facility ID ", "Rate (%)", "A--B", "_rescued_data", "Größe", "%"]
    expected_names = ["facility_id", "rate", "a_b", "rescued_data", "gr_e", ""]
    assert [delimited.normalize_name(header) for header in headers] == expected_names
    assert apply_column_function(
        spark, delimited.header_names, [",".join(headers)]
    ) == [expected_names]


def test_dates_use_utc_regardless_of_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        utc_dates = apply_column_function(
            spark,
            instants.utc_date,
            [at(2019, 12, 31, 23), at(1969, 12, 31, 23)],
            "timestamp",
        )
        assert utc_dates == [date(2019, 12, 31), date(1969, 12, 31)]
        first_whole_days = apply_column_function(
            spark,
            instants.first_whole_day,
            [at(2020, 6, 30), at(2020, 6, 30, 1)],
            "timestamp",
        )
        assert first_whole_days == [date(2020, 6, 30), date(2020, 7, 1)]


def test_constant_input_has_null_correlation_and_zero_variance(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "0.1D AS flat", "double(id) AS rising", "IF(id = 0, 1D, NULL) AS lone"
    )
    constant, increasing, single_value = map(F.col, df.columns)
    actual = df.agg(
        measures.correlation(constant, increasing),
        measures.correlation(increasing, single_value),
        measures.slope(constant, increasing),
        measures.sample_variance(constant),
        measures.sample_variance(single_value),
        measures.weighted_mean(increasing, -constant),
    ).first()
    assert tuple(actual) == (None, None, None, 0.0, None, None)
