"""Language identification from text, markup and URL."""
