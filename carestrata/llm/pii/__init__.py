"""Replace PII and secrets with surrogates using only built-in Spark functions."""
