"""Check reports on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

import pyarrow as pa
import pytest

from carestrata.analytics import costs, hospitals
from carestrata.feeds import PROVIDER, READMISSION
from carestrata.history import spillover
from carestrata.models import rural_gap
from carestrata.plans.silver import get_current_rows
from carestrata.quality import links
from tests.made_up import SCHEMAS, at, bronze
from tests.support import collect_sorted_tuples

FACT_SCHEMA = (
    "facility_id string, performance_year int, condition_name string, number_of_discharges int, ratio double, "
    "area_type string, bed_count int, dual_eligible_pct double"
)


def make_active_hospitals_df(spark, *providers: tuple[str, str, str]):
    common_fields = {"prvdr_ctgry_cd": "01", "pgm_trmntn_cd": "00", "fips_state_cd": ""}
    rows = (
        common_fields
        | dict(
            zip(
                ("prvdr_num", "cbsa_urbn_rrl_ind", "fips_cnty_cd"),
                provider,
                strict=True,
            )
        )
        for provider in providers
    )
    return get_current_rows(bronze(spark, PROVIDER, *rows), PROVIDER)


def test_low_volume_hospital_is_compared_with_peer_group(spark):
    rows = [("small", 20, 1.25), ("small", 20, 1.75), ("large", 900, 1.0)]
    fact_df = spark.createDataFrame(
        [
            (facility_id, 2020, "Pneumonia", discharges, ratio, "rural", 9, 0.2)
            for facility_id, discharges, ratio in rows
        ],
        FACT_SCHEMA,
    )
    actual_df = hospitals.compute_peer_group_excess(fact_df).select(
        "facility_id", "national_excess", "peer_excess"
    )
    assert collect_sorted_tuples(actual_df) == [("large", 0, 0), ("small", 0.5, 0.25)]


def test_area_type_without_rated_hospitals_has_zero_coverage(spark):
    providers_df = make_active_hospitals_df(
        spark, ("1", "U", "a"), ("2", "U", "a"), ("3", "R", "b")
    )
    scorecard_df = spark.createDataFrame(
        [("1", 2020, 4), ("unregistered", 2021, 1)],
        "facility_id string, performance_year int, measure_count long",
    )
    assert collect_sorted_tuples(
        links.compute_reporting_coverage(scorecard_df, providers_df)
    ) == [
        (2020, "rural", 0, None, 1, 0),
        (2020, "urban", 1, 4, 2, 0.5),
        (2021, "rural", 0, None, 1, 0),
        (2021, "urban", 0, None, 2, 0),
    ]


def test_hospitals_with_null_bed_count_are_not_matched(spark):
    rows = [
        ("1", 1.5, "rural", None),
        ("2", 1.0, "urban", None),
        ("3", 1.25, "rural", 50),
        ("4", 1.0, "urban", 50),
    ]
    fact_df = spark.createDataFrame(
        [
            (facility_id, 2020, "Pneumonia", 30, *attributes, 0.2)
            for facility_id, *attributes in rows
        ],
        FACT_SCHEMA,
    )
    actual_df = rural_gap.matched_gap(fact_df).select(
        "matched_rural", "incomplete_rural", "incomplete_urban", "matched_gap"
    )
    assert collect_sorted_tuples(actual_df) == [(1, 1, 1, 0.25)]


def test_excess_costs_use_latest_payment_statement(spark):
    base_row = {
        "facility_id": "1",
        "predicted_readmission_rate": "15",
        "expected_readmission_rate": "10",
    }
    readmission_rows = (
        base_row
        | {
            "end_date": "06/30/2020",
            "measure_name": f"READM-30-{code}-HRRP",
            "number_of_discharges": discharges,
        }
        for code, discharges in (("HIP-KNEE", "100"), ("HF", "40"))
    )
    payment_rows = [
        (9, "1", 2020, "HIP-KNEE", 1, 1, 777, at(2021)),
        (1, "1", 2020, "HIP-KNEE", 1, 1, 888, at(2022)),
        (2, "1", 2020, "THA/TKA", 10, 4, 200_000, at(2022)),
        (3, "1", 2020, "HF", 5, 6, -50_000, at(2022)),
        (4, "2", 2020, "OTHER", None, None, None, at(2022)),
        (5, "3", 2020, None, 1, 1, 1, at(2022)),
    ]
    schema = SCHEMAS["hospital_payments"]
    payments_df = spark.createDataFrame(
        pa.table(list(zip(*payment_rows, strict=True)), schema=schema)
    )
    actual_df = costs.compute_excess_costs(
        get_current_rows(bronze(spark, READMISSION, *readmission_rows), READMISSION),
        payments_df,
    )
    assert collect_sorted_tuples(actual_df) == [
        ("1", 2020, 1500, 0.4, 7, 1000, 2),
        ("2", 2020, 0, None, 0, 0, 0),
    ]


def test_closure_effects_use_counties_that_retained_hospitals_as_controls(spark):
    rates_by_county = {
        "lost": (0.1, 0.2, 0.9, 0.4),
        "kept": (0.1, None, 0.9, 0.15),
        "unserved": (0.1, 0.1, 0.1, 0.9),
    }
    county_years_df = spark.createDataFrame(
        [
            (county, year, rate, None)
            for county, series in rates_by_county.items()
            for year, rate in enumerate(series, start=2018)
        ],
        "county_code string, performance_year int, acute_readmission_pct double, "
        "er_visits_per_1000_beneficiaries double",
    )
    closures_df = spark.createDataFrame(
        [("lost", 2020)] * 2 + [("unknown", 2020)],
        "county_code string, closure_year int",
    )
    providers_df = make_active_hospitals_df(
        spark, ("1", "R", "lost"), ("2", "R", "kept")
    )
    visits, readmissions = collect_sorted_tuples(
        spillover.estimate_closure_effects(closures_df, county_years_df, providers_df)
    )
    assert visits == (
        "lost",
        2020,
        "er_visits",
        2,
        None,
        None,
        None,
        0,
        None,
        None,
        None,
    )
    assert readmissions[2:] == pytest.approx(
        ("readmission_rate", 2, 0.15, 0.4, 0.25, 1, 0.05, 0.2, 0.2)
    )
