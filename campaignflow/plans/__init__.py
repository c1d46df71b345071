"""Batch jobs built from the operators. Each ``*_job(spark, warehouse)`` reads the warehouse
tables under ``warehouse`` and returns its result as a DataFrame."""
