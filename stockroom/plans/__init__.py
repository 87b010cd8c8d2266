"""Jobs: each reads a data folder of export tables and composes operators.

Every public job takes ``(spark, data_dir)`` and returns a DataFrame; jobs
that publish tables also take an optional output folder.
"""
