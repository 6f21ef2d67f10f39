from __future__ import annotations

import hashlib
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from carestrata.feeds import FEEDS, MEDICARE, PROVIDER, READMISSION, Feed
from carestrata.plans import silver
from carestrata.plans.dataset import Dataset
from tests.made_up import at, bronze
from tests.support import assert_same_rows, collect_records, collect_sorted_tuples


@pytest.mark.parametrize(
    ("feed", "delivered", "cleaned"),
    [
        (
            READMISSION,
            {"measure_name": "x READM-30-HIP-KNEE-HRRP"},
            {"condition_name": "Total Hip and/or Total Knee Arthroplasty"},
        ),
        (
            READMISSION,
            {"measure_name": "READM-30-HF-HRRP-V2-HRRP"},
            {"condition_code": "HF-HRRP-V2", "condition_name": None},
        ),
        (
            READMISSION,
            {"measure_name": "OTHER"},
            {"condition_code": "", "condition_name": None},
        ),
        (READMISSION, {"measure_name": "N/A"}, {"condition_code": None}),
        (READMISSION, {"end_date": "06/30/2023"}, {"performance_year": 2023}),
        (
            READMISSION,
            {"end_date": "2023/06/30"},
            {"performance_year": None, "end_date": date(2023, 6, 30)},
        ),
        (
            READMISSION,
            {"excess_readmission_ratio": "0.95"},
            {"is_excess_readmission": False},
        ),
        (
            READMISSION,
            {"excess_readmission_ratio": "1.00000001"},
            {"is_excess_readmission": None},
        ),
        (
            READMISSION,
            {"excess_readmission_ratio": "NaN"},
            {"is_excess_readmission": True},
        ),
        (
            READMISSION,
            {"footnote": "Too Few to Report", "state": "n/a"},
            {"footnote": None, "state_code": "n/a"},
        ),
        (
            READMISSION,
            {"facility_id": "01", "measure_name": "OTHER", "end_date": "20230630"},
            {"readmission_bk_hash": hashlib.md5(b"01||2023-06-30").hexdigest()},
        ),
        (
            PROVIDER,
            {"cbsa_urbn_rrl_ind": "002"},
            {"cbsa_urban_rural_ind": "002", "cbsa_urban_rural_ind_std": "R"},
        ),
        (
            PROVIDER,
            {"cbsa_urbn_rrl_ind": "N"},
            {"cbsa_urban_rural_ind": None, "cbsa_urban_rural_ind_std": "N"},
        ),
        (
            PROVIDER,
            {"zip_cd": "", "prvdr_num": "010001"},
            {"zip_code": "", "provider_number": "010001"},
        ),
        (
            MEDICARE,
            {"bene_geo_lvl": "COUNTY", "bene_geo_desc": "QA-Kel-Dor"},
            {"state_code": "QA", "county_name": "Kel"},
        ),
        (
            MEDICARE,
            {"bene_geo_lvl": "County", "bene_geo_desc": "Unknown"},
            {"state_code": "Unknown", "county_name": None},
        ),
        (
            MEDICARE,
            {"bene_geo_lvl": "state", "bene_geo_desc": "NA"},
            {"state_code": "NA", "geography_name": None},
        ),
        (
            MEDICARE,
            {"bene_geo_lvl": "County ", "bene_geo_desc": "QA-Kel"},
            {"state_code": None, "county_name": None},
        ),
    ],
)
def test_cleans_individual_values(spark, feed, delivered, cleaned):
    assert collect_records(
        silver.clean_rows(bronze(spark, feed, delivered), feed).select(*cleaned)
    ) == [cleaned]


def test_deduplication_orders_by_load_time_then_file_then_raw_text(spark):
    bronze_df = bronze(
        spark,
        PROVIDER,
        {
            "prvdr_num": "time",
            "fac_name": "loses",
            "source_data": "z.csv",
            "load_timestamp": at(2023),
        },
        {"prvdr_num": "time", "fac_name": "Wins"},
        {"prvdr_num": "file", "fac_name": "loses"},
        {"prvdr_num": "file", "fac_name": "Wins", "source_data": "b.csv"},
        {"prvdr_num": "text", "fac_name": "Loses"},
        {"prvdr_num": "text", "fac_name": "N/A"},
    )
    current_df = silver.get_current_rows(bronze_df, PROVIDER).select(
        "provider_number", "facility_name"
    )
    assert collect_sorted_tuples(current_df) == [
        ("file", "Wins"),
        ("text", None),
        ("time", "Wins"),
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_current_rows_are_unaffected_by_row_order_and_duplicates(
    spark, messy_dir, feed
):
    bronze_df = Dataset(spark, messy_dir).bronze(feed)
    shuffled_df = bronze_df.union(bronze_df).orderBy(F.rand(1)).repartition(5)
    assert_same_rows(
        collect_records(silver.get_current_rows(shuffled_df, feed)),
        collect_records(silver.get_current_rows(bronze_df, feed)),
    )


def test_missing_column_raises_error(spark):
    with pytest.raises(ValueError, match="footnote"):
        silver.get_current_rows(
            bronze(spark, READMISSION).drop("footnote"), READMISSION
        )


def test_unambiguous_key_and_strict_options(spark):
    only_start = {"start_date": "06/30/2020"}
    only_end = {"end_date": "06/30/2020"}
    bronze_df = bronze(
        spark, READMISSION, only_start, only_end | {"number_of_discharges": "1,2"}
    )
    assert silver.get_current_rows(bronze_df, READMISSION).count() == 1
    assert (
        silver.get_current_rows(
            bronze_df, replace(READMISSION, unambiguous_key=True)
        ).count()
        == 2
    )
    with pytest.raises(PySparkException, match="not readable as int: 1,2"):
        silver.clean_rows(bronze_df, replace(READMISSION, strict=True)).collect()


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"columns": ["a", "absent"]}, "missing columns"),
        ({"key": ["absent"]}, "key of feed"),
        ({"renames": {"b": "a"}}, "each silver column once"),
        ({"null_token": ["NA"]}, "unknown feed settings"),
    ],
)
def test_invalid_feed_config_is_rejected(spark, change, complaint):
    schema = spark.sql("SELECT '' AS a, '' AS b").schema
    with pytest.raises(ValueError, match=complaint):
        Feed.from_config(
            {"name": "extra", "columns": ["a", "b"], "key": ["a"]} | change, schema
        )


def test_builds_silver_table_from_feed_config(spark, lake):
    bronze_df = spark.sql("VALUES ('a', '1', 1), ('A', '2', 2), ('b', '-', 1)").toDF(
        "code", "amount", "sent"
    )
    config = {
        "name": "extra",
        "columns": ["code", "amount"],
        "key": ["code"],
        "recency": ["sent"],
    }
    feed = Feed.from_config(
        config | {"case_rules": {"code": "upper"}, "types": {"amount": "int"}},
        bronze_df.schema,
    )
    silver_df = silver.rebuild(lake.silver, feed, bronze_df, at=at(2030)).drop(
        "extra_sk", "extra_bk_hash"
    )
    assert collect_sorted_tuples(silver_df) == [
        ("A", 2, "bronze.extra", at(2030)),
        ("B", None, "bronze.extra", at(2030)),
    ]
