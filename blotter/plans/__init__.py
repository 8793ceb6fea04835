"""Ready-made jobs: each reads the tables in a data folder and returns a DataFrame.

Every job is a function ``job(spark, data_dir)``. ``data_dir`` holds one Parquet file per
table (``complaints.parquet``, ``precincts.parquet`` and so on).
"""
