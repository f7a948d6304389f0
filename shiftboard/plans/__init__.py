"""Batch jobs: functions of (spark, tables_folder) returning a DataFrame."""
