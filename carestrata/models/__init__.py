"""Statistical models. Row-level work runs in Spark; only aggregates and parameters are collected to the driver."""
