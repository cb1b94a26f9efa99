"""Silver tables and the reports built from the panel tables."""
