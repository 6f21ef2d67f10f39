"""Side tables outside the main bronze-to-gold pipeline: provider history, strict load, sketches and model errors."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.feeds import MEDICARE, PROVIDER, READMISSION, Feed
from carestrata.history import providers
from carestrata.models import prediction
from carestrata.operators.latest import latest_per_key
from carestrata.plans import silver
from carestrata.plans.dataset import Dataset
from carestrata.plans.run import run_concurrently
from carestrata.quality import quarantine, sketches
from carestrata.sources.lakehouse import Lakehouse

_MODELS = {
    # Only model errors are published, so blank the key hash to avoid carrying it through the joins.
    "excess_risk_model": lambda dataset: prediction.predict_excess_risk(
        dataset.fact.withColumn(READMISSION.hash_column, F.lit(""))
    ),
    "next_year_ratio_forecast": lambda dataset: prediction.forecast_ratios(
        dataset.scorecard
    ),
    "county_rate_imputation": lambda dataset: prediction.impute_rates(
        dataset.county_years
    ),
}


@dataclass
class PublicationState:
    """Intermediate results of a publish run, covering rows loaded before `loaded_before` (all rows if None)."""

    loaded_before: datetime | None = None
    results: quarantine.ValidatedRows = field(default_factory=quarantine.ValidatedRows)
    provider_loads: DataFrame | None = None
    regions: DataFrame | None = None


def publish(
    dataset: Dataset, lake: Lakehouse, previous_state: PublicationState | None = None
) -> PublicationState:
    """Rebuild and overwrite all side tables from the dataset. The tables share a single shuffle per feed.

    `previous_state` is the result of publishing the same source with an earlier cutoff. It is updated in place, so
    only rows loaded since then are validated and ranked; every table and model is still built from all rows.
    """
    lake.create()
    state = (
        previous_state
        if previous_state and previous_state.loaded_before
        else PublicationState()
    )

    def get_new_rows(feed: Feed) -> DataFrame:
        is_processed = F.col("load_timestamp") < F.lit(state.loaded_before)
        return dataset.standing(feed).filter(~is_processed.eqNullSafe(True))

    def publish_history() -> None:
        keyed = silver.add_key_hash(get_new_rows(PROVIDER), PROVIDER)
        loads = state.provider_loads = silver.merge_latest_rows(
            state.provider_loads, keyed, PROVIDER, "load_timestamp"
        )
        versions = providers.build_version_history(
            dataset.standing(PROVIDER), silver.cast_to_silver_types(loads, PROVIDER)
        )
        lake.silver.replace("provider_history", versions)
        dataset.supply(
            PROVIDER,
            lambda: latest_per_key(loads, [PROVIDER.hash_column], ["load_timestamp"]),
        )

    def run_strict_load() -> None:
        quarantine.load_with_quarantine(
            lake.silver, get_new_rows(READMISSION), state.results
        )
        dataset.supply(READMISSION, state.results.lenient_winners)

    def merge_regions() -> DataFrame:
        state.regions = silver.merge_latest_rows(
            state.regions,
            silver.add_key_hash(get_new_rows(MEDICARE), MEDICARE),
            MEDICARE,
        )
        return state.regions

    def publish_sketches() -> None:
        lake.gold.replace(
            "facility_summaries",
            sketches.build_hll_sketches(dataset.bronze(READMISSION)),
        )

    def publish_model_errors(model: str) -> None:
        _MODELS[model](dataset).report(lake.gold, model)

    run_concurrently(
        lake.spark,
        [
            publish_history,
            run_strict_load,
            partial(dataset.supply, MEDICARE, merge_regions),
            publish_sketches,
        ],
    )
    run_concurrently(
        lake.spark, [partial(publish_model_errors, model) for model in _MODELS]
    )
    state.loaded_before = dataset.loaded_before
    return state


def count_side_table_rows(lake: Lakehouse, count_column: str) -> DataFrame:
    """Return each side table's `table_name`, its qualified name in `stored_as` and its row count in `count_column`."""
    layers = {
        **dict.fromkeys(
            ["provider_history", quarantine.LOADED_TABLE, quarantine.QUARANTINE_TABLE],
            lake.silver,
        ),
        **dict.fromkeys(
            ["facility_summaries", *(f"{model}_errors" for model in _MODELS)], lake.gold
        ),
    }

    def count_rows(table: str) -> DataFrame:
        qualified_name = f"{layers[table].database}.{table}"
        labels = F.lit(table).alias("table_name"), F.lit(qualified_name).alias(
            "stored_as"
        )
        return lake.spark.table(qualified_name).agg(
            *labels, F.count("*").alias(count_column)
        )

    return reduce(DataFrame.union, map(count_rows, layers))
