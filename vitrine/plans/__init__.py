"""Batch jobs for the collection data.

A job is a function that takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables
also take a ``warehouse``; if it is omitted, they use a new scratch warehouse and leave existing tables untouched.

A ``.sql`` file named after a job is an independent reference implementation in DuckDB SQL. The tests compare
each job's output against it.
"""
