"""Run reference SQL in DuckDB and compare its rows with a Spark result.

Rows are compared as multisets: both sides are normalised (arrays become
tuples, floats are compared with a relative tolerance) and sorted.
"""

from __future__ import annotations

import math
import os

import pandas as pd

INPUT_TABLES = (
    "rating_lines", "movie_lines", "link_lines", "credits", "rating_requests",
    "als_user_factors", "als_item_factors", "svd_user_factors", "svd_item_factors",
)


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    """Run ``sql`` with every input table of ``folder`` registered as a view."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, tuple):
        return (1, tuple(_key(v) for v in value))
    if isinstance(value, (int, float)):
        return (2, float(value))
    return (3, str(value))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    records = pdf[columns].astype(object).where(pdf[columns].notna(), None).values.tolist()
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def compare(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """``None`` when both frames hold the same rows, else a short description."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in ref_pdf.columns]
    if missing:
        return f"reference lacks columns {missing}"
    a, b = rows_of(spark_pdf, cols), rows_of(ref_pdf, cols)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y, rel):
            return f"row {i} differs: {x} vs {y}"
    return None
