"""Column expressions and column-set helpers shared by many jobs."""
