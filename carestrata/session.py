"""SparkSession helpers and the default configuration that the jobs are tuned for."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # This acts as the minimum split size, so the 4 MB default would assign several row groups to one core.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in a cloned session; these two settings let it reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results don't depend on these settings, so any other session works too."""
    builder = SparkSession.builder.appName("carestrata").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides that are isolated from other queries."""
    clone = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if clone.conf.get(key, None) != value
    }
    for key, value in (inherited | dict(overrides)).items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            clone.conf.set(key, value)
    return clone


def bind_to_session(df: DataFrame, target_session: SparkSession) -> DataFrame:
    """Return a DataFrame with the same logical plan, bound to `target_session`."""
    spark = df.sparkSession
    view_name = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
