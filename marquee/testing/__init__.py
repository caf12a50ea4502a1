"""Helpers to check queries: DuckDB reference runs and order-free result comparison."""
