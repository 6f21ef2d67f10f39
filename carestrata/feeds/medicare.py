"""Medicare spending feed: one row per year, geography (county, state or national) and age level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.feeds.spec import Derived, Feed, Field
from carestrata.functions.text import equals_ignore_case

# Source values for the age levels and the national geography level.
ALL_AGES = "All"
UNDER_65 = "<65"
AGE_65_PLUS = ">=65"
NATIONAL_LEVEL = "National"


def is_county(level: Column) -> Column:
    return equals_ignore_case(level, "county")


def is_state(level: Column) -> Column:
    return equals_ignore_case(level, "state")


def state_of(level: Column, description: Column) -> Column:
    """Extract the state from a state row or from a county row's `<state>-<county>` description."""
    return F.when(is_county(level), F.substring_index(description, "-", 1)).when(
        is_state(level), description
    )


def county_of(level: Column, description: Column, *, whole: bool = False) -> Column:
    """Extract the county from `<state>-<county>`, truncating it at its first hyphen unless `whole` is set."""
    return F.when(
        is_county(level), F.get(F.split(description, "-", 2 if whole else 3), 1)
    )


_GEOGRAPHY_COLUMNS = ("bene_geo_lvl", "bene_geo_desc")

MEDICARE = Feed(
    name="medicare",
    columns=(
        Field("year", "performance_year", "int"),
        Field("bene_geo_lvl", "geography_level"),
        Field("bene_geo_desc", "geography_name"),
        Field("bene_geo_cd", "geography_code"),
        Derived("state_code", "string", state_of, _GEOGRAPHY_COLUMNS, sees_tokens=True),
        Derived(
            "county_name", "string", county_of, _GEOGRAPHY_COLUMNS, sees_tokens=True
        ),
        Field("bene_age_lvl", "beneficiary_age_level"),
        Field("benes_total_cnt", "total_beneficiaries", "bigint"),
        Field("benes_ffs_cnt", "ffs_beneficiaries_count", "bigint"),
        Field("bene_dual_pct", "dual_eligible_pct", "double"),
        Field("bene_feml_pct", "female_beneficiary_pct", "double"),
        Field("bene_male_pct", "male_beneficiary_pct", "double"),
        Field("bene_race_wht_pct", "white_beneficiary_pct", "double"),
        Field("bene_race_black_pct", "black_beneficiary_pct", "double"),
        Field("bene_race_hspnc_pct", "hispanic_beneficiary_pct", "double"),
        Field("bene_race_othr_pct", "other_race_beneficiary_pct", "double"),
        Field("acute_hosp_readmsn_cnt", "acute_readmission_count", "bigint"),
        Field("acute_hosp_readmsn_pct", "acute_readmission_pct", "double"),
        Field("tot_mdcr_pymt_pc", "medicare_payment_per_capita", "double"),
        Field(
            "tot_mdcr_stdzd_pymt_pc",
            "standardized_medicare_payment_per_capita",
            "double",
        ),
        Field("er_visits_per_1000_benes", "er_visits_per_1000_beneficiaries", "double"),
    ),
    key=("performance_year", "geography_name", "beneficiary_age_level"),
    key_year=r"\A(20\d\d)\|",
    # Source placeholders for missing or suppressed values.
    null_tokens=("NA", "N/A", "NULL", "null", "", " ", "*"),
)
