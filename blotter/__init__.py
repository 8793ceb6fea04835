"""Blotter: cleaning, auditing and reporting on police complaint records with Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``blotter.sources``   readers for the complaint tables, CSV deliveries and lookup lists
* ``blotter.functions`` Column expressions for the validation rules (blank, integer, number, date, time)
* ``blotter.operators`` checks, the per-cell audit, code dictionaries, repair, cleaning and reports
* ``blotter.streaming`` the incremental ingest of delivered CSV lines
* ``blotter.plans``     ready-made jobs of ``(spark, data_dir)`` that read the tables and run an operator
"""

__version__ = "0.1.0"
