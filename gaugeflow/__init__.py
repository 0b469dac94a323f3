"""gaugeflow: river-gauge time series on Spark.

Ingests 10-minute water level and discharge readings (nested JSON payloads and
landed CSV), conforms them into a Parquet star schema, loads them
idempotently, audits data quality, searches station catalogues and computes
the hydrological reports (monthly rollups, threshold exceedance, alarm-level
days, year-over-year changes) as composable DataFrame operators.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]
