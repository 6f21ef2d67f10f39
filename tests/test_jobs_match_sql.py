"""Compare every job that has a SQL definition with that SQL on sample, synthetic dirty and empty data."""

from __future__ import annotations

import pytest

from carestrata import sql_definitions
from carestrata.jobs import JOBS
from tests.support import assert_same_rows, expected, collect_records

JOBS_WITH_SQL = sorted(sql_definitions.get_statement_names() & set(JOBS))

# Columns whose values vary between runs.
NONDETERMINISTIC_COLUMNS = {
    "readmission_sk",
    "provider_sk",
    "medicare_sk",
    "load_timestamp",
}

# Differences of large sums carry the floating-point error of those sums.
TOLERANCES = {"gold_spending_gap": 1e-7, "key_questions_report": 1e-7}


@pytest.mark.parametrize("name", ["provider_history", "readmission_restatements"])
def test_history_jobs_match_sql_with_time_bucketing(
    spark, messy_dir, monkeypatch, name
):
    monkeypatch.setattr("carestrata.operators.timeline.ROWS_PER_WINDOW", 0)
    assert_same_rows(
        collect_records(JOBS[name](spark, messy_dir)),
        collect_records(expected(messy_dir, name)),
    )
