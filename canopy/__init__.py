"""canopy: a star-schema warehouse for a plant-care app, built on Spark DataFrames.

The library turns a snapshot of the app's operational tables into a typed raw layer, a
cleansed staged layer, eleven dimensions and two facts, and loads them into a warehouse.
Every step is a DataFrame transformation, so Catalyst plans it and the cluster runs it:

* ``canopy.functions`` - column functions (HTML cleaning, name normalisation, time parsing).
* ``canopy.operators`` - table operators (cleansing, deduplication, profiling, joins, counts).
* ``canopy.sources`` / ``canopy.sinks`` - Parquet folders, CSV, JDBC and warehouse loads.
* ``canopy.plans`` - the layer builders, star-schema builders and the full refresh.
* ``canopy.streaming`` - incremental ingestion of watering events.
* ``canopy.jobs`` - ready-to-run jobs taking ``(spark, source_dir)``.
* ``canopy.runs`` - side-by-side table writes and the one-retry rule of the refresh.
* ``canopy.reference_sql`` - SQL stating what each job returns, which the tests run on DuckDB.
"""

from canopy.session import DEFAULT_NOW, build_session

__all__ = ["DEFAULT_NOW", "build_session"]
