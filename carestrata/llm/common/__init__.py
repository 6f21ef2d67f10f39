"""Shared utilities for the text operators: batch execution, ragged arrays, tokenization and row filters."""
