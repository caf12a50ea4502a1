"""DataFrame -> DataFrame building blocks: statistics, catalog lookups, credits,
rating cells, scoring, ALS and SVD."""
