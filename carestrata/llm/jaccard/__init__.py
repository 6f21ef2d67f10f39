"""Near-duplicate detection using an exact Jaccard similarity join on word n-gram sets."""
