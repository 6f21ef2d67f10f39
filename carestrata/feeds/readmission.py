"""Hospital readmission results: one row per hospital, condition and reporting period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.feeds.spec import Derived, Feed, Field
from carestrata.functions.parsing import parse_as, parse_date
from carestrata.functions.text import map_code_to_label

# Measure names encode the follow-up period in days and the condition, e.g. READM-30-HF-HRRP.
MEASURE_PATTERN = r"READM-\d+-(.*)-HRRP"

# Conditions covered by the readmission programme. Hip/knee has both a legacy and a current code.
CONDITION_NAMES = {
    "AMI": "Acute Myocardial Infarction",
    "COPD": "Chronic Obstructive Pulmonary Disease",
    "HF": "Heart Failure",
    "PN": "Pneumonia",
    "CABG": "Coronary Artery Bypass Graft Surgery",
    "THA/TKA": "Total Hip and/or Total Knee Arthroplasty",
    "HIP-KNEE": "Total Hip and/or Total Knee Arthroplasty",
}


def condition_code(measure_name: Column) -> Column:
    """Extract the condition code from a measure name, or an empty string if the pattern doesn't match."""
    return F.regexp_extract(measure_name, MEASURE_PATTERN, 1)


def condition_name(measure_name: Column) -> Column:
    return map_code_to_label(condition_code(measure_name), CONDITION_NAMES)


def period_year(end_date: Column, formats: Sequence[str] = ("MM/dd/yyyy",)) -> Column:
    """Return the year of the period's end date. By default, only the publisher's date format is parsed."""
    return F.year(parse_date(end_date, formats))


def exceeds_expectation(ratio: Column) -> Column:
    """Check whether the ratio exceeds 1. Return null at exactly 1, where the hospital performs as expected."""
    return F.nullif(ratio, F.lit(1)) > 1


def excess_flag(ratio_text: Column) -> Column:
    """Apply `exceeds_expectation` to the ratio as a 32-bit float, matching silver. NaN counts as above 1."""
    return exceeds_expectation(parse_as(ratio_text, "float"))


READMISSION = Feed(
    name="readmission",
    columns=(
        Field("facility_name", "facility_name"),
        Field("facility_id", "facility_id"),
        Field("state", "state_code"),
        Field("measure_name", "measure_name"),
        Field("number_of_discharges", "number_of_discharges", "int"),
        Field("footnote", "footnote"),
        Field("excess_readmission_ratio", "excess_readmission_ratio", "float"),
        Field("predicted_readmission_rate", "predicted_readmission_rate", "float"),
        Field("expected_readmission_rate", "expected_readmission_rate", "float"),
        Field("number_of_readmissions", "number_of_readmissions", "int"),
        Field("start_date", "start_date", "date"),
        Field("end_date", "end_date", "date"),
        Derived("condition_code", "string", condition_code, ("measure_name",)),
        Derived("condition_name", "string", condition_name, ("measure_name",)),
        Derived("performance_year", "int", period_year, ("end_date",)),
        Derived(
            "is_excess_readmission",
            "boolean",
            excess_flag,
            ("excess_readmission_ratio",),
        ),
    ),
    layout=(
        "facility_id",
        "facility_name",
        "state_code",
        "measure_name",
        "start_date",
        "end_date",
        "condition_name",
        "condition_code",
        "performance_year",
        "number_of_discharges",
        "number_of_readmissions",
        "excess_readmission_ratio",
        "predicted_readmission_rate",
        "expected_readmission_rate",
        "is_excess_readmission",
        "footnote",
    ),
    key=("facility_id", "condition_code", "start_date", "end_date"),
    key_year=r"(20\d\d)-\d\d-\d\d\z",
    # Source placeholders for missing or suppressed values.
    null_tokens=("NA", "N/A", "", "Too Few to Report"),
)
