"""airlake: indoor air-quality sensor data on Spark.

Turns hourly history API responses and delivered LoRaWAN messages into a raw
table and a clean per-minute time series, keeps the device catalogue and the
deployment spreadsheet as tables, and joins every reading to where its sensor
was at the time, with CO2 above baseline, daily area and zone statistics and
rolling zone CO2.

Layout:

- ``functions``: column expressions (time parsing, London time, header
  normalisation, UK dates, validation predicates).
- ``sources``: readers with explicit schemas, JSON envelope parsing, the
  response archive and CSV export.
- ``operators``: DataFrame -> DataFrame steps (raw rows, minute rollup, joins,
  windows, rule checks, table writes).
- ``plans``: the named jobs and reports, each a function of
  ``(spark, source_dir)`` that returns a DataFrame.
- ``streaming``: Structured Streaming forms of the ingest jobs.
"""

__version__ = "0.1.0"
