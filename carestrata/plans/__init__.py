"""Bronze-to-silver and silver-to-gold transformations, and the pipeline that loads files through all three layers."""
