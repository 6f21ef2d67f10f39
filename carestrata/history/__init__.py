"""Analysis of bronze load history: record versions, corrections, closures and identity resolution."""
