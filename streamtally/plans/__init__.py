"""Named jobs over a folder of landed tables.

Each job takes ``(spark, folder)`` — the folder holding ``<table>.parquet``
files — plus keyword parameters with the defaults of the deployed jobs, and
returns a DataFrame. Jobs that write tables or publish messages do so below
``spark.checkpoint.dir`` and return what they wrote.
"""
