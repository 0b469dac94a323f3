"""Jobs over a warehouse folder: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is a folder holding one Parquet table per name (``fact_readings``,
``dim_station``, ``readings_raw`` ...).  Each job reads only the tables it
needs and states its result as a lazy DataFrame; jobs with side effects
(loads, snapshots, dimension versions) write under a fresh folder below the
cluster's checkpoint folder and return the rows they wrote.
"""
