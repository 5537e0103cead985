"""Reports over a folder of named Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a lazy DataFrame.
"""
