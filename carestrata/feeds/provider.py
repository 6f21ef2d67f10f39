"""Provider registry feed: one row per provider number, sourced from yearly extracts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.feeds.spec import Derived, Feed, Field
from carestrata.functions.text import map_code_to_label

# Registry codes: numeric and letter urban/rural indicators, hospital category and active participation status.
NUMERIC_INDICATORS = {"001": "U", "002": "R"}
AREA_TYPES = {"U": "urban", "R": "rural"}
HOSPITAL_CATEGORY = "01"
ACTIVE_STATUS_CODE = "00"


def standard_indicator(indicator: Column) -> Column:
    """Standardize the urban/rural indicator to its letter code, leaving unrecognized values unchanged."""
    return F.coalesce(map_code_to_label(indicator, NUMERIC_INDICATORS), indicator)


def area_type(indicator: Column) -> Column:
    """Map a standardized indicator to `urban`, `rural` or `unknown`."""
    return F.coalesce(map_code_to_label(indicator, AREA_TYPES), F.lit("unknown"))


def is_active_hospital() -> Column:
    return (F.col("provider_category_code") == HOSPITAL_CATEGORY) & (
        F.col("program_termination_code") == ACTIVE_STATUS_CODE
    )


def county_code() -> Column:
    """Build a silver provider's county FIPS code in the format used by the spending feed."""
    return F.concat("fips_state_code", "fips_county_code").alias("county_code")


PROVIDER = Feed(
    name="provider",
    columns=(
        Field("prvdr_num", "provider_number"),
        Field("fac_name", "facility_name"),
        Field("city_name", "city_name"),
        Field("state_cd", "state_code"),
        Field("zip_cd", "zip_code"),
        Field("fips_state_cd", "fips_state_code"),
        Field("fips_cnty_cd", "fips_county_code"),
        Field("cbsa_cd", "cbsa_code"),
        Field("cbsa_urbn_rrl_ind", "cbsa_urban_rural_ind"),
        Derived(
            "cbsa_urban_rural_ind_std",
            "string",
            standard_indicator,
            ("cbsa_urbn_rrl_ind",),
            sees_tokens=True,
        ),
        Field("prvdr_ctgry_cd", "provider_category_code"),
        Field("prvdr_ctgry_sbtyp_cd", "provider_category_subtype_code"),
        Field("gnrl_fac_type_cd", "general_facility_type_code"),
        Field("bed_cnt", "bed_count", "int"),
        Field("crtfd_bed_cnt", "certified_bed_count", "int"),
        Field("crtfctn_dt", "certification_date", "date"),
        Field("orgnl_prtcptn_dt", "original_participation_date", "date"),
        Field("pgm_trmntn_cd", "program_termination_code"),
    ),
    key=("provider_number",),
    # Source placeholders for missing values.
    null_tokens=("NA", "N/A", "N"),
)

# Variant with uppercase codes and proper-case names. Provider numbers differing only in case share a key.
CASE_NORMALIZED_PROVIDER = replace(
    PROVIDER,
    case_rules={
        "provider_number": "upper",
        "cbsa_urban_rural_ind": "upper",
        **{name: "upper" for name in PROVIDER.types if name.endswith("_code")},
        "facility_name": "proper",
        "city_name": "proper",
    },
)
