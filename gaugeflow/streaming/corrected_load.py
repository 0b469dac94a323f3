"""Fact load in which later fetches correct the warehouse.

Landed files are read as a stream and every accepted row is kept (see
``continuous_load``), since files may arrive in any order.  ``publish_corrections``
then settles each reading on its latest delivery and writes the facts, together
with each value that was replaced and the file that replaced it, as one load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import warehouse as wh
from gaugeflow.plans.raw import CONFORM_READINGS_SQL
from gaugeflow.sources.loads import finish_load, finished_loads, read_loads, write_load
from gaugeflow.streaming.continuous_load import ACCEPTED_SCHEMA

#: Schema of the published facts and of the values they replaced.
CORRECTED_SCHEMA = f"{ACCEPTED_SCHEMA}, changes bigint"
REPLACED_SCHEMA = ("replaced array<struct<replaced_value: decimal(18,6), new_value: decimal(18,6), ingest_file: string, "
                   "ingest_line: bigint>>")


def publish_corrections(spark: SparkSession, deliveries: str, loaded: DataFrame, warehouse: str) -> DataFrame:
    """Write the facts as all deliveries so far leave them, in place of those published before; returns them.

    ``deliveries`` is the store of a stream started with ``accept=accepted_rows``, ``loaded`` the facts it corrects.
    Repeated deliveries change nothing.  A stop before the end leaves the facts published before.
    """
    accepted = read_loads(spark, deliveries, "accepted", ACCEPTED_SCHEMA).drop("load")
    before = finished_loads(spark, warehouse)
    version = f"version-{int(before[-1].split('-')[1]) + 1 if before else 0:06d}"
    write_load(wh.corrected_facts(accepted, loaded), warehouse, "fact_readings", version)
    corrected = spark.read.schema(f"{CORRECTED_SCHEMA}, {REPLACED_SCHEMA}").parquet(f"{warehouse}/fact_readings/load={version}")
    write_load(wh.replaced_values(corrected), warehouse, "replaced_values", version)
    finish_load(spark, warehouse, version, replaces=tuple(before))
    return read_loads(spark, warehouse, "fact_readings", CORRECTED_SCHEMA).drop("load")


#: The corrected facts, restated for DuckDB.
CORRECTED_LOAD_SQL = f"""
WITH c AS ({CONFORM_READINGS_SQL}),
h AS (SELECT d.station_id, c.date_id, c.measured_at, c.value_cm, c.grootheid, c.proces_type, c.hoedanigheid, c.quality_code,
             c.status, CAST(year(timezone('UTC', c.measured_at)) AS INTEGER) AS year, c.source_file, c.line_no
      FROM c JOIN dim_station d ON d.code = c.station_code
      WHERE c.measured_at IS NOT NULL AND c.date_id BETWEEN 20230101 AND 20261231
        AND c.hoedanigheid IN ('NAP', 'NVT') AND c.proces_type IS NOT NULL AND c.grootheid <> ''
      UNION ALL SELECT *, NULL, NULL FROM fact_readings),
o AS (SELECT *, row_number() OVER up > 1 AND value_cm IS DISTINCT FROM lag(value_cm) OVER up AS changed,
             row_number() OVER (PARTITION BY station_id, measured_at, proces_type, grootheid
                                ORDER BY source_file DESC NULLS LAST, line_no DESC) AS back
      FROM h WINDOW up AS (PARTITION BY station_id, measured_at, proces_type, grootheid ORDER BY source_file NULLS FIRST, line_no)),
n AS (SELECT station_id, measured_at, proces_type, grootheid, count(*) FILTER (changed) AS changes FROM o GROUP BY ALL)
SELECT o.station_id, date_id, measured_at, value_cm, grootheid, proces_type, hoedanigheid, quality_code, status, year, changes
FROM o JOIN n USING (station_id, measured_at, proces_type, grootheid) WHERE back = 1
"""
