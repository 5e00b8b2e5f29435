"""Predefined queries, each taking a Spark session and a folder of survey tables.

A query that runs a job writes the job's output to a new temporary folder, which lasts for the lifetime
of the Spark application. To keep that output, call the job in `waveloom.plans` or
`waveloom.streaming` with your own output folder.

The `*_sql` modules contain the equivalent queries in DuckDB SQL; the tests compare the results.
"""
