"""End-to-end jobs over an input folder.

Each job is a function ``(spark, root)`` that reads its tables from ``root``
(``<root>/<table>.parquet``), writes whatever it maintains under a fresh
folder in the cluster's shared folder, and returns the result as a DataFrame.
"""
