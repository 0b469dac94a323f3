"""Helpers for the DuckDB restatements kept beside each job as a self-check.

The statements run over the same Parquet tables registered as views under
their table names; they restate what a job returns without Spark.
"""

from __future__ import annotations


def half_up_sql(total: str, count: str, digits: int = 1) -> str:
    """SQL for ``total / count`` rounded half away from zero, in exact integer arithmetic.

    ``total`` is a decimal with 6 fractional digits; NULL when ``count`` is 0.
    """
    scaled = f"CAST(abs({total}) * 1000000 AS HUGEINT)"
    unit = 10 ** (6 - digits)
    count = f"CAST({count} AS HUGEINT)"
    return (f"CASE WHEN {count} > 0 THEN sign({total}) * "
            f"CAST(({scaled} * 2 + {unit} * {count}) // (2 * {unit} * {count}) AS DOUBLE) / {10 ** digits} END")


#: Observed level rows with their UTC timestamp, the base of most report statements.
OBSERVED_LEVELS_SQL = (
    "SELECT f.*, timezone('UTC', f.measured_at) AS ts, CAST(timezone('UTC', f.measured_at) AS DATE) AS day "
    "FROM fact_readings f WHERE f.proces_type = 'meting' AND f.grootheid = 'WATHTE'"
)
